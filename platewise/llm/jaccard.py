"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Count shingle frequencies across the corpus. Two similar sets must share one of their rarest shingles (the prefix
   filter of Chaudhuri, Ganti and Kaushik, 2006), so a document whose prefix shingles are all unique to it is pruned.
   In the smaller set, that shingle must be in the *leading* prefix, about half as long (Xiao et al., 2008).
2. Deduplicate identical sets to one representative. Each shingle in some set's leading prefix maps to one
   *neighbourhood*, a blocking key derived from the set with the most shared prefix shingles among those that have it
   in their prefix. A set is assigned only to the neighbourhoods of its own prefix shingles. This groups near-duplicates
   together without transitively merging texts that merely quote one another. Pages that share a template but have too
   much unique content to be similar have no leading shingle in common, so they are never paired.
3. Partition each neighbourhood into bands by set size, so that similar sets fall in the same or adjacent bands. Split
   each band into tiles of bounded weight and pair count. Only then are the sets shuffled, directly to their tiles.
4. Within a tile, hash each set to a bitmap. The Hamming distance between two bitmaps gives an upper bound on the
   overlap (Sandes, Teodoro and Melo, 2020), and only pairs that pass this filter are intersected as sorted arrays.

No step introduces false negatives. Shingles are compared by their 64-bit fingerprints.
"""

from array import array
from dataclasses import dataclass
from hashlib import blake2b
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from platewise.llm.blocks import (
    REQUEST_SCHEMA,
    Blocks,
    Routes,
    process_frequency_requests,
    build_frequency_requests,
    fetch_stored_column,
    joined,
)
from platewise.llm.components import find_connected_components
from platewise.llm.tables import count_members, id_and_text, join_skewed_groups
from platewise.llm.texts import CHUNK_BYTES, WordBatch, sizes_to_offsets, fingerprints
from platewise.placement import Workspace, materialize, short_lived_results

PROFILE_SCHEMA = (
    "block long, row long, doc_id long, n_shingles long, "
    "digest binary, rarest array<long>, n_leading long, shingles binary"
)
LINK_SCHEMA = "doc_a long, doc_b long, n_common long, n_either long"
BAND_KEY = ["neighbourhood", "band"]
BITS_PER_SHINGLE = 4
# Per-document overhead added to the shingle count, so that tiles of very small documents are also bounded in size.
ROW_WEIGHT = 128
# A band's partitions target the minimum set count until there are `EVEN_PARTS` of them, then grow up to the maximum.
FEWEST_PART_SETS = 64
MOST_PART_SETS = 2048
EVEN_PARTS = 32


class JaccardResult(NamedTuple):
    """`members` holds each row's `doc_id`, `n_shingles` and `representative` (the smallest id with an identical set).

    `pairs` holds each pair of similar representatives once, with `doc_a` < `doc_b`, along with the intersection size
    `n_common` and the union size `n_either`.
    """

    members: DataFrame
    pairs: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A document's set holds its distinct n-grams of
    `shingle_words` words, or its whole word sequence if that is shorter. Text is never truncated.
    `tile_shingles` and `block_bytes` limit per-task memory use and do not affect results.

    A null, empty or blank text has an empty set and never matches. Rows with a null id never match either, and have a
    null representative and component. Each input row produces one output row; rows with the same id are a single node
    and so share a component. Columns other than `doc_id` and `text` are ignored. Empty input produces no rows.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_shingles: int = 2_000_000
    block_bytes: int = CHUNK_BYTES

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and percent must be above 0 and at most 100"
            )

    def links(self, docs: DataFrame) -> JaccardResult:
        """Find all similar pairs. Exact duplicates are listed as members of their representative, not as pairs."""
        output_workspace = Workspace(docs.sparkSession)
        with short_lived_results(docs.sparkSession), Workspace(
            docs.sparkSession
        ) as workspace:
            profiles, representatives, assignments = self._prepare(docs, workspace)
            tiles = self._grid(assignments.withColumn("settled", ~col("host")))
            members = profiles.join(
                representatives.select("row", "representative"), "row", "left"
            ).select(
                "doc_id",
                "n_shingles",
                coalesce("representative", "doc_id").alias("representative"),
            )
            pairs = self._compare(tiles, profiles, every_pair=True).distinct()
            return JaccardResult(
                output_workspace.store(members), output_workspace.store(pairs)
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component).

        Documents already known to be connected are not compared, so the cost of a large near-duplicate cluster is
        roughly linear rather than quadratic. In a large band, adjacent partitions are compared first; after that, only
        documents outside the band's largest component need to be compared with all the others.
        """
        output_workspace = Workspace(docs.sparkSession)
        with short_lived_results(docs.sparkSession), Workspace(
            docs.sparkSession
        ) as workspace:
            profiles, representatives, assignments = self._prepare(docs, workspace)

            def merge_components(known_edges: DataFrame, tiles: DataFrame) -> DataFrame:
                new_edges = self._compare(tiles, profiles, every_pair=False).select(
                    "doc_a", "doc_b"
                )
                return find_connected_components(new_edges.union(known_edges)).toDF(
                    "doc_id", "root"
                )

            roots = merge_components(
                representatives.select("doc_id", "representative"),
                _build_adjacent_tiles(assignments),
            )
            large_band_rows = assignments.where("parts > 2")
            if not large_band_rows.isEmpty():
                roots = merge_components(
                    roots, self._grid(_mark_skippable_sets(large_band_rows, roots))
                )
            labelled = profiles.join(roots, "doc_id", "left")
            return output_workspace.store(
                labelled.select(
                    "doc_id",
                    "n_shingles",
                    coalesce("root", "doc_id").alias("component_id"),
                )
            )

    def _prepare(
        self, docs: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the profiles of all rows, the representative of each candidate row, and the band assignments."""
        with Workspace(docs.sparkSession) as temp_workspace:
            blocks = Blocks(
                docs.select(*id_and_text()), temp_workspace, self.block_bytes
            )
            routes = blocks.routes
            requests = blocks.apply(
                lambda block, _: self._count(block, routes), None, REQUEST_SCHEMA
            )
            responses = process_frequency_requests(requests, routes)
            profiles = blocks.shelve(
                blocks.apply(self._profile, responses, PROFILE_SCHEMA), workspace
            )
        candidates = profiles.where("digest IS NOT NULL").select(
            "digest", "row", "doc_id"
        )
        first_doc = F.min(struct("doc_id", "row"))
        digest_groups = candidates.groupBy("digest").agg(
            first_doc["doc_id"].alias("representative"),
            first_doc["row"].alias("first_row"),
            count_members(),
        )
        representatives = materialize(
            join_skewed_groups(candidates, digest_groups, "digest").drop("digest")
        )
        deduplicated = profiles.where("digest IS NOT NULL").join(
            representatives.where("row = first_row"), "row", "left_semi"
        )
        return (
            profiles,
            representatives,
            materialize(self._seats(_explode_neighbourhoods(deduplicated))),
        )

    def _shingles(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's sorted distinct shingles and its sorted distinct (document index, shingle index) pairs."""
        words = WordBatch(pc.ascii_lower(docs["text"]))
        word_hashes = words.hashes()
        length = self.shingle_words
        shingle_hashes = [
            fingerprints(word_hashes, words.window_starts(length), length)
        ]
        doc_indices = [
            np.repeat(np.arange(len(docs)), np.maximum(words.counts - length + 1, 0))
        ]
        for n_words in range(1, length):
            doc_indices.append(np.flatnonzero(words.counts == n_words))
            shingle_hashes.append(
                fingerprints(word_hashes, words.bounds[doc_indices[-1]], n_words)
            )
        distinct_shingles, shingle_indices = np.unique(
            np.concatenate(shingle_hashes), return_inverse=True
        )
        pairs = np.sort(np.concatenate(doc_indices) << 32 | shingle_indices)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return distinct_shingles, pairs >> 32, pairs & 0xFFFFFFFF

    def _count(self, docs: pa.Table, routes: Routes) -> pa.Table:
        distinct_shingles, _, shingle_indices = self._shingles(docs)
        return build_frequency_requests(
            docs, routes, distinct_shingles, np.bincount(shingle_indices)
        )

    def _profile(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute each set's size and, for candidate sets, also keep the shingles and the shared prefix shingles.

        The shared prefix shingles are stored in `rarest`; the first `n_leading` of them are in the leading prefix.
        """
        distinct_shingles, doc_indices, shingle_indices = self._shingles(docs)
        frequency = np.frombuffer(joined(responses["values"]), np.uint8)[
            shingle_indices
        ]
        sizes = np.bincount(doc_indices, minlength=len(docs))
        n_unshared = np.bincount(doc_indices[frequency == 0], minlength=len(docs))
        prefix_len = sizes * (100 - self.percent) // 100 + 1
        leading_len = sizes * (100 - self.percent) // (100 + self.percent) + 1
        offsets = sizes_to_offsets(sizes)
        digests, rarest, shingles = ([None] * len(docs) for _ in range(3))
        for doc in np.flatnonzero(
            (n_unshared < prefix_len)
            & (sizes > 0)
            & docs["doc_id"].is_valid().to_numpy()
        ):
            doc_slice = slice(offsets[doc], offsets[doc + 1])
            values = distinct_shingles[shingle_indices[doc_slice]]
            shingles[doc] = values.tobytes()
            digests[doc] = blake2b(shingles[doc], digest_size=16).digest()
            rarest[doc] = values[
                np.argsort(frequency[doc_slice], kind="stable")[
                    n_unshared[doc] : prefix_len[doc]
                ]
            ].view(np.int64)
        return pa.table(
            {
                "block": docs["block"],
                "row": docs["row"],
                "doc_id": docs["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "rarest": pa.array(rarest, pa.list_(pa.int64())),
                "n_leading": np.maximum(leading_len - n_unshared, 0),
                "shingles": pa.array(shingles, pa.binary()),
            }
        )

    def _seats(self, members: DataFrame) -> DataFrame:
        """Assign each set to its own size band and the one below, dropping bands with no candidate pairs.

        A pair is compared in the band of its smaller set, the `host`. Only a set with a leading shingle in the
        neighbourhood (`leads`) can be a host, and two non-host sets never need to be compared.
        """
        # Bands are slightly wider than the maximum size ratio of similar sets, so rounding cannot skip a band.
        size_band = floor(F.log("n_shingles") / log(100.1 / self.percent))
        assignments = members.withColumn(
            "home", explode(F.array(lit(True), lit(False)))
        )
        assignments = assignments.withColumn(
            "band", when(col("home"), size_band).otherwise(size_band - 1)
        )
        assignments = assignments.withColumn("host", col("home") & col("leads")).drop(
            "home", "leads"
        )
        bands = assignments.groupBy(*BAND_KEY).agg(
            self._parts(lit(True)).alias("parts"),
            bool_or("host").alias("is_inhabited"),
            count_members(),
        )
        return join_skewed_groups(
            assignments,
            bands.where("is_inhabited AND members > 1").drop("is_inhabited"),
            *BAND_KEY,
        )

    def _parts(self, condition: Column) -> Column:
        """Return the partition count for a band's sets matching `condition`, so that any two partitions fit a tile."""
        n_sets = count_if(condition)
        weight = F.sum(when(condition, col("n_shingles") + ROW_WEIGHT).otherwise(0))
        parts_by_count = greatest(
            least(ceil(n_sets / FEWEST_PART_SETS), lit(EVEN_PARTS)),
            ceil(n_sets / MOST_PART_SETS),
        )
        return least(
            greatest(ceil(2 * weight / self.tile_shingles), parts_by_count), n_sets
        )

    def _grid(self, assignments: DataFrame) -> DataFrame:
        """Build tiles that compare each pair of sets in a band once, skipping pairs where both are `settled`."""
        is_skippable = col("settled")
        active_parts = col("loose_parts")
        skippable_parts = col("settled_parts")
        part = col("part")
        bands = assignments.groupBy(*BAND_KEY).agg(
            self._parts(~is_skippable).alias("loose_parts"),
            self._parts(is_skippable).alias("settled_parts"),
            count_members(),
        )
        return (
            join_skewed_groups(assignments, bands.where(active_parts > 0), *BAND_KEY)
            .withColumn(
                "part",
                when(
                    is_skippable, active_parts + _hash_partition_id(skippable_parts)
                ).otherwise(_hash_partition_id(active_parts)),
            )
            .withColumn(
                "other",
                explode(
                    sequence(
                        lit(0),
                        when(is_skippable, active_parts).otherwise(
                            active_parts + skippable_parts
                        )
                        - 1,
                    )
                ),
            )
            .withColumns({"low": least(part, "other"), "high": greatest(part, "other")})
        )

    def _compare(
        self, tiles: DataFrame, profiles: DataFrame, every_pair: bool
    ) -> DataFrame:
        tile_assignments = collect_list(
            struct(*BAND_KEY, "low", "high", "part", "host")
        ).alias("places")
        with_shingles = fetch_stored_column(
            tiles.groupBy("block", "row", "doc_id").agg(tile_assignments),
            profiles,
            "shingles",
        )
        tile_rows = with_shingles.select("row", "doc_id", "shingles", inline("places"))
        return tile_rows.groupBy(*BAND_KEY, "low", "high").applyInArrow(
            lambda tile: _find_pairs_in_tile(tile, self.percent, every_pair),
            LINK_SCHEMA,
        )


def _explode_neighbourhoods(profiles: DataFrame) -> DataFrame:
    """Return one row per set and `neighbourhood` of its prefix shingles, with `leads` true if any of them is leading."""
    doc_cols = ["block", "row", "doc_id", "n_shingles"]
    # Pack the priority into one long so that the max is cheap to compute. A collision merges the two neighbourhoods.
    priority = expr(
        "shiftleft(least(size(rarest), 1000000L), 43) + shiftrightunsigned(xxhash64(row), 21)"
    )
    postings = profiles.select(
        *doc_cols,
        "n_leading",
        priority.alias("standing"),
        posexplode("rarest").alias("place", "shingle"),
    ).withColumn("leads", col("place") < col("n_leading"))
    shingles = postings.groupBy("shingle").agg(
        F.max("standing").alias("neighbourhood"),
        bool_or("leads").alias("leads"),
        count_members(),
    )
    assigned = join_skewed_groups(
        postings, shingles.where("leads AND members > 1").drop("leads"), "shingle"
    )
    return materialize(
        assigned.groupBy(*doc_cols, "neighbourhood").agg(
            bool_or("leads").alias("leads")
        )
    )


def _hash_partition_id(n_partitions: Column) -> Column:
    return pmod(xxhash64("row"), n_partitions)


def _build_adjacent_tiles(assignments: DataFrame) -> DataFrame:
    """Build a tile for each pair of adjacent partitions in a band. A band of one or two partitions is a single tile."""
    part = col("part")
    first_tile = greatest(part - 1, lit(0))
    last_tile = greatest(least(part, col("parts") - 2), lit(0))
    partitioned = assignments.withColumn("part", _hash_partition_id(col("parts")))
    return partitioned.withColumn(
        "low", explode(sequence(first_tile, last_tile))
    ).withColumn("high", col("low"))


def _mark_skippable_sets(assignments: DataFrame, roots: DataFrame) -> DataFrame:
    """Flag sets that need no mutual comparison: each band's largest component or its non-hosts, whichever is larger."""
    labelled = assignments.join(roots, "doc_id", "left").withColumn(
        "root", coalesce("root", "doc_id")
    )
    sizes = labelled.groupBy(*BAND_KEY, "root").agg(
        count("*").alias("sets"), count_if(~col("host")).alias("guests")
    )
    largest_component = when(
        F.max("sets") >= F.sum("guests"), F.max(struct("sets", "root"))["root"]
    )
    bands = sizes.groupBy(*BAND_KEY).agg(
        largest_component.alias("largest"), F.sum("sets").alias("members")
    )
    is_skippable = coalesce(col("root") == col("largest"), ~col("host"))
    return materialize(
        join_skewed_groups(labelled, bands, *BAND_KEY).withColumn(
            "settled", is_skippable
        )
    )


def bitmap_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap (a row of 64-bit words) per set, in which each member toggles the bit it hashes to.

    Common members cancel out, so the Hamming distance of two bitmaps is at most the sets' symmetric difference size.
    """
    sizes = [len(members) for members in sets]
    width = max(sizes) * BITS_PER_SHINGLE // 64 + 1
    members = np.concatenate(sets)
    word_indices = np.repeat(np.arange(len(sets)) * width, sizes) + (
        (members >> 6) % width
    ).astype(np.int64)
    bitmaps = np.zeros(len(sets) * width, np.uint64)
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (members & 63))
    return bitmaps.reshape(len(sets), width)


def _find_pairs_in_tile(tile: pa.Table, percent: int, every_pair: bool) -> pa.Table:
    """Return all similar pairs in a tile, or only a spanning forest of them if `every_pair` is false."""
    # The spanning forest depends on row order, so sort to keep task retries deterministic.
    tile = tile.sort_by("row")
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_numpy()
    ]
    ids, part, is_host = (tile[name].to_numpy() for name in ("doc_id", "part", "host"))
    compare_within_parts = tile["low"][0] == tile["high"][0]
    sizes = np.array([len(members) for members in sets])
    bitmaps = bitmap_signatures(sets)
    component_ids, pairs = ids.copy(), array("q")
    for i in range(1, len(sets)):
        should_compare = (is_host[:i] | is_host[i]) & (
            compare_within_parts | (part[:i] != part[i])
        )
        candidates = np.flatnonzero(
            should_compare & (component_ids[:i] != component_ids[i])
        )
        size_sums = sizes[candidates] + sizes[i]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (size_sums - hamming_distances) // 2,
            np.minimum(sizes[candidates], sizes[i]),
        )
        passes_filter = 100 * max_overlap >= percent * (size_sums - max_overlap)
        pending = candidates[passes_filter][
            np.argsort(hamming_distances[passes_filter])
        ]
        while len(pending):
            j, pending = pending[0], pending[1:]
            intersection_size = np.count_nonzero(
                sets[i].take(sets[i].searchsorted(sets[j]), mode="clip") == sets[j]
            )
            union_size = sizes[i] + sizes[j] - intersection_size
            if 100 * intersection_size >= percent * union_size:
                pairs.extend([*sorted((ids[i], ids[j])), intersection_size, union_size])
                if not every_pair:
                    component_ids[component_ids == component_ids[i]] = component_ids[j]
                    pending = pending[component_ids[pending] != component_ids[j]]
    return pa.table(
        list(np.array(pairs, np.int64).reshape(-1, 4).T),
        ["doc_a", "doc_b", "n_common", "n_either"],
    )
