"""Pack tokenised documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the packing plan is computed from the length histogram, which has at
most `capacity` entries regardless of corpus size. Any two pieces can therefore share a sequence, and the result does
not depend on partitioning. Spark then ranks the pieces within each length and joins them to their placements.
"""

import os
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from platewise.llm.segments import TOKEN_DTYPE, SegmentEncoder, read_tokenizer
from platewise.llm.tables import (
    PassthroughColumns,
    GroupRowNumberer,
    id_and_text,
    add_package_to_workers,
    rehash_duplicate_keys,
)
from platewise.llm.texts import (
    to_binary_array,
    sizes_to_offsets,
    in_chunks,
    concat_ranges,
)
from platewise.placement import Workspace, create_local_df

TEXTS_PER_CALL = 32
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each text in full, append `end_id`, and split it into pieces of `capacity` tokens plus a remainder.

    Returns one row per piece with `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian uint32).
    `by_word` encodes each distinct word only once; enable it if the tokenizer is compatible with `SegmentEncoder`.

    A null or empty text produces one piece containing only the end id. Duplicate rows and rows with a null id are
    processed normally. Columns other than `doc_id` and `text` are ignored. Empty input returns no rows.
    """
    definition = read_tokenizer(tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in in_chunks(batches):
            ids, doc_offsets = _get_encoder(definition, by_word)(chunk["text"])
            ids = np.insert(ids, doc_offsets[1:], end_id)
            doc_offsets = doc_offsets + np.arange(len(doc_offsets))
            counts = (np.diff(doc_offsets) + capacity - 1) // capacity
            doc_idx = np.repeat(np.arange(len(chunk)), counts)
            piece_idx = concat_ranges(np.zeros_like(counts), counts)
            piece_offsets = np.append(
                doc_offsets[doc_idx] + piece_idx * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(ids, piece_offsets),
                }
            )

    add_package_to_workers(docs.sparkSession)
    return docs.select(*id_and_text()).mapInArrow(tokenize_batches, PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, heuristically minimising the number of sequences.

    Requires `doc_id`, `piece` and `length`. A hash of the first two breaks ties between pieces of equal length. Each
    duplicate row gets its own placement, and heavily duplicated rows are spread across tasks. Offsets are contiguous
    from 0. Both outputs are null if the length is null, below 1 or above `capacity`. Other columns pass through unless
    they clash with an output column. Empty input returns no rows.
    """
    passthrough = PassthroughColumns(
        pieces, "doc_id", "piece", "length", "sequence_id", "offset"
    )
    input_df = pieces.select("doc_id", "piece", "length", *passthrough.stowed())
    stored = Workspace(pieces.sparkSession).store(input_df)
    stored = rehash_duplicate_keys(
        stored.withColumn("key", xxhash64("doc_id", "piece"))
    )
    is_valid = coalesce(col("length").between(1, capacity), lit(False))
    counts = [0] * (capacity + 1)
    for length, count in stored.where(is_valid).groupBy("length").count().collect():
        counts[length] = count
    placements = create_local_df(
        pieces.sparkSession, _generate_placements(counts), PLACEMENT_SCHEMA
    )
    local_rank = col("rank") - col("first_rank")
    packed = (
        GroupRowNumberer(stored.where(is_valid), "length", counts, col("key"))
        .apply(stored.where(is_valid), "rank", "doc_id", "piece")
        .join(broadcast(placements), "length")
        .where("first_rank <= rank AND rank < end_rank")
        .withColumn(
            "sequence_id",
            col("first_sequence")
            + call_function("div", local_rank, col("per_sequence")),
        )
        .withColumn(
            "offset",
            col("first_offset") + local_rank % col("per_sequence") * col("length"),
        )
    )
    all_pieces = packed.unionByName(stored.where(~is_valid), allowMissingColumns=True)
    return all_pieces.select(
        "doc_id", "piece", "length", *passthrough.restored(), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per `sequence_id`, with its `ids` and the `offsets` and `doc_ids` of its pieces."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id")))
    return (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(
            expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
            sorted_pieces.alias("pieces"),
        )
        .selectExpr(
            "sequence_id", "ids", "pieces.offset AS offsets", "pieces.doc_id AS doc_ids"
        )
    )


def minimum_slack_patterns(counts: list[int]) -> Iterator[tuple[Counter, int]]:
    """Bin-pack `counts[length]` pieces of each length, yielding each bin pattern and its repeat count.

    Each bin is seeded with the longest remaining piece, since it must be placed anyway (Fleszar and Hindi, 2002), and
    filled with the combination that leaves the least slack. The pattern stays optimal until one of its lengths runs
    short, so all its repeats are applied at once. Each pattern leaves some length with less than half its pieces, and
    with fewer than fit in a bin, so there are fewer than three patterns per unit of capacity regardless of the counts.
    """
    capacity = len(counts) - 1
    remaining = list(counts)
    for longest in range(capacity, 0, -1):
        while remaining[longest]:
            remaining[longest] -= 1
            pattern = solve_subset_sum(remaining, capacity - longest) + Counter(
                [longest]
            )
            remaining[longest] += 1
            repeats = min(
                remaining[length] // per_bin for length, per_bin in pattern.items()
            )
            for length, per_bin in pattern.items():
                remaining[length] -= per_bin * repeats
            yield pattern, repeats


def solve_subset_sum(available: list[int], target: int) -> Counter:
    """Return the multiset of lengths with the largest sum not exceeding `target`, preferring longer lengths.

    `reachable` is a bitset in which bit `s` is set if the lengths seen so far can sum to `s`. The copies of each length
    are added in groups of 1, 2, 4 and so on (binary splitting), which can be combined to form any count.
    """
    reachable = 1
    target_mask = (2 << target) - 1
    steps = []
    for length in range(target, 0, -1):
        copies = min(available[length], target // length)
        group_size = 1
        while copies:
            group_size = min(group_size, copies)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & target_mask
            copies = copies - group_size
            group_size = 2 * group_size
        if reachable >> target:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _generate_placements(counts: list[int]) -> Iterator[tuple]:
    """Yield one `PLACEMENT_SCHEMA` row per pattern and length, mapping a range of piece ranks to sequences."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in minimum_slack_patterns(counts):
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + per_bin * repeats, per_bin, sequence_id, offset
            next_rank[length] += per_bin * repeats
            offset += per_bin * length
        sequence_id += repeats


@lru_cache(maxsize=1)
def _get_encoder(
    definition: str, by_word: bool
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return the encoder, cached per worker process. Parallelism defaults to off because each worker has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_each(texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), TEXTS_PER_CALL):
            encodings = tokenizer.encode_batch_fast(
                texts[start : start + TEXTS_PER_CALL], add_special_tokens=False
            )
            yield from (encoding.ids for encoding in encodings)

    def encode_full_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = list(encode_each(texts.fill_null("").to_pylist()))
        return np.fromiter(chain.from_iterable(encoded), TOKEN_DTYPE), sizes_to_offsets(
            np.array([len(ids) for ids in encoded])
        )

    return SegmentEncoder(encode_each).encode if by_word else encode_full_texts
