"""Find restaurants with similar reviews: approximate nearest neighbours by cosine similarity, in linear time.

Restaurants are sorted so that likely neighbours are close together, then split into fixed-size blocks. Each block
takes one matrix multiplication and yields only each member's top matches. Blocks are assigned by position, so
neither a common term nor many identical profiles can skew their size.

The search runs in two passes. The first groups restaurants by their highest-weighted terms. The second groups each
restaurant with its matches from the first, because a neighbour's neighbour is often an even closer match.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    sort_array,
    sqrt,
    stack,
    struct,
)

from platewise.functions.scores import round_score
from platewise.operators.features import unpack_sparse_vector
from platewise.operators.ordering import top_per_group, with_position
from platewise.placement import materialize

KEY_TERMS = 8
BLOCK_SIZE = 768
# Every restaurant is also compared with this many of the most reviewed restaurants. Their broad profiles are often the
# best match for a restaurant with no distinctive term, and they ensure that every restaurant gets enough neighbours.
ANCHORS = 256
_MATCH_SCHEMA = "restaurant string, restaurant_term long, neighbour string, neighbour_term long, similarity double"


def build_profiles(vectors: DataFrame) -> DataFrame:
    """Sum `features` per restaurant into term `indices` and `weights`, by descending weight, and their L2 norm (`length`)."""
    entries = vectors.select(
        "restaurant",
        inline(arrays_zip(*unpack_sparse_vector(col("features")))).alias("index", "x"),
    )
    term_weights = entries.groupBy("restaurant", "index").agg(
        F.sum("x").alias("weight")
    )
    profiles = term_weights.groupBy("restaurant").agg(
        sort_array(collect_list(struct("weight", "index")), asc=False).alias("entries"),
        sqrt(F.sum(col("weight") * col("weight"))).alias("length"),
    )
    return profiles.select(
        "restaurant",
        col("entries.index").alias("indices"),
        col("entries.weight").alias("weights"),
        "length",
    )


def find_nearest_restaurants(
    vectors: DataFrame,
    dimensions: int,
    k: int = 5,
    block_size: int = BLOCK_SIZE,
    anchors: int = ANCHORS,
    key_terms: int = KEY_TERMS,
) -> DataFrame:
    """Find `k` neighbours for each restaurant with a non-zero profile, with their `position` and exact `similarity`.

    Each restaurant is indexed by its top `key_terms` terms, and compared with the `block_size` entries in each of its
    blocks and the `anchors` most reviewed restaurants. The search is therefore exact for up to `anchors` restaurants.
    Beyond that it may miss a closer neighbour; increasing any of the three improves recall at a proportional cost.
    """
    profiles = materialize(build_profiles(vectors))
    most_reviewed = profiles.orderBy(desc("length"), "restaurant").limit(
        max(anchors, k + 1)
    )
    broadcast_anchors = vectors.sparkSession.sparkContext.broadcast(
        most_reviewed.toArrow()
    )
    search_block = _make_block_search(broadcast_anchors, dimensions, k + 1)

    def find_matches(blocking_keys: DataFrame) -> DataFrame:
        numbered = with_position(blocking_keys, [], blocking_keys.columns, "place")
        blocks = numbered.select(
            "restaurant", floor((col("place") - 1) / block_size).alias("block")
        )
        return (
            blocks.join(profiles, "restaurant")
            .groupBy("block")
            .applyInArrow(search_block, _MATCH_SCHEMA)
        )

    initial_matches = materialize(
        _select_top_k_matches(
            find_matches(_block_by_top_terms(profiles, key_terms)), k
        ).drop("position")
    )
    refined_matches = _select_top_k_matches(
        initial_matches.unionByName(
            find_matches(_block_by_shared_neighbour(initial_matches))
        ),
        k,
    )
    return refined_matches.select("restaurant", "position", "neighbour", "similarity")


def _block_by_top_terms(profiles: DataFrame, key_terms: int) -> DataFrame:
    """Emit a blocking key for each of a restaurant's highest-weighted terms. Column order defines the sort order."""
    top_terms = F.slice(arrays_zip("indices", "weights"), 1, key_terms)
    return profiles.select(
        inline(top_terms).alias("term", "weight"), "length", "restaurant"
    ).select("term", (col("weight") / col("length")).alias("share"), "restaurant")


def _block_by_shared_neighbour(matches: DataFrame) -> DataFrame:
    """Emit both restaurants of every match, keyed by each of the two. Column order defines the sort order."""
    centres = stack(
        lit(2), "restaurant_term", "restaurant", "neighbour_term", "neighbour"
    ).alias("term", "centre")
    pairs = matches.select(centres, array("restaurant", "neighbour").alias("ends"))
    return pairs.select(
        "term", "centre", explode("ends").alias("restaurant")
    ).distinct()


def _select_top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    pairs = (
        matches.where(col("restaurant") != col("neighbour"))
        .groupBy(*matches.drop("similarity").columns)
        .agg(round_score(F.max("similarity")).alias("similarity"))
    )
    return top_per_group(
        pairs, ["restaurant"], [desc("similarity"), "neighbour"], k, "position"
    )


def _make_block_search(
    anchors: Broadcast, dimensions: int, max_matches: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that finds each block member's top `max_matches` among members and anchors, including itself."""

    def to_normalized_matrix(profiles: pa.Table) -> np.ndarray:
        indices, weights = (
            profiles[column].combine_chunks() for column in ("indices", "weights")
        )
        matrix = np.zeros((profiles.num_rows, dimensions))
        matrix[
            indices.value_parent_indices().to_numpy(), indices.flatten().to_numpy()
        ] = weights.flatten().to_numpy()
        return matrix / profiles["length"].to_numpy()[:, None]

    def search_block(members: pa.Table) -> pa.Table:
        schema = anchors.value.schema
        candidates = pa.concat_tables(
            [members.select(schema.names).cast(schema), anchors.value]
        )
        names, first_indices = np.unique(
            candidates["restaurant"].to_numpy(), return_index=True
        )
        matrix = to_normalized_matrix(candidates.take(first_indices))
        is_member = first_indices < members.num_rows
        similarities = matrix[is_member] @ matrix.T
        num_matches = min(max_matches, len(names))
        top_indices = np.argpartition(-similarities, num_matches - 1, axis=1)[
            :, :num_matches
        ]
        top_term = matrix.argmax(axis=1)
        return pa.table(
            {
                "restaurant": names[is_member].repeat(num_matches),
                "restaurant_term": top_term[is_member].repeat(num_matches),
                "neighbour": names[top_indices.ravel()],
                "neighbour_term": top_term[top_indices.ravel()],
                "similarity": np.take_along_axis(
                    similarities, top_indices, axis=1
                ).ravel(),
            }
        )

    return search_block
