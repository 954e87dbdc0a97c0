"""Approximate nearest neighbour search using collision-counting LSH (Gan et al., 2012; Huang et al., 2015).

Each block of vectors is projected onto many random directions and stored as one sorted array per projection. For a
given radius, a vector collides with a query on a projection if it falls in a window centred on the projected query.
Vectors within the radius collide on most projections and distant ones on fewer, so exact distances are computed only
for those that reach a collision threshold. Widening the windows replaces rehashing at a larger radius.

Most blocks contain nothing near a given query, but a block cannot determine that locally. The search therefore runs in
two passes. First, each block generates candidates by widening the windows until a few vectors reach the threshold,
without computing exact distances. The best candidates overall are reranked by exact distance, which gives each query a
single radius that contains k vectors. Second, every block is searched with that radius.
"""

from math import erf, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    exists,
    first,
    lit,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from platewise.llm.vectors import TopK, Search, Tiling, Vectors, deduplicate_vectors
from platewise.operators.ordering import top_per_group
from platewise.placement import store

# Window half-width as a multiple of the radius, and the (min, max) radius growth factor per step.
BUCKET_WIDTH = 1.5
RADIUS_GROWTH = (1.15, 4.0)
# Initial radius, as a fraction of the median distance from the block's centre.
INITIAL_RADIUS = 1 / 32
# A query's radius is found by computing exact distances for this many times k candidates.
SHORTLIST_FACTOR = 3
# Count collisions by enumerating members if the windows cover less than this fraction of a block, else by comparing ranks.
NARROW = 0.1
# Pad windows by this fraction of the query's projections, so that rounding error cannot exclude an identical vector.
SAFETY_MARGIN = 1e-12


def nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    projections: int = 96,
    tolerance: float = 1.5,
    block_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate `k` nearest neighbours.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the exact Euclidean distance.

    Every row is indexed. The collision threshold is `tolerance` standard deviations below the expected count for a
    vector at the k-th distance, so by default the k-th neighbour is found with probability above 0.93, and nearer ones
    with higher probability. More `projections` leave fewer false positives to check. There is no cap on candidates.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own id. Ties are
    broken by the smaller id, and if there are fewer than `k` candidates, all are returned. Only vectors of the same
    dimension are compared, and rows are deduplicated by id, keeping the smallest vector. A row is dropped if its id is
    null, or if its vector is null, empty, zero, contains a null or has a non-finite norm. If either input is empty, so
    is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_valid = (4 * _squared_norm(col("embedding")) < np.inf) & exists(
        "embedding", lambda x: x != 0
    )
    query_vectors, item_vectors = (
        store(deduplicate_vectors(df, "double", is_valid)) for df in (queries, items)
    )
    tiling = Tiling(query_vectors, item_vectors, block_rows)

    def build_candidate_search(block: Vectors) -> Search:
        index = CollisionIndex(block, projections, tolerance, seed)
        return lambda batch: index.scout(Vectors.of(batch), k)

    def build_radius_search(block: Vectors) -> Search:
        index = CollisionIndex(block, projections, tolerance, seed)

        def search_within_radius(batch: pa.Table) -> pa.Table:
            top_k = index.search(
                Vectors.of(batch),
                k,
                batch["radius"].to_numpy(),
                batch["known"].to_numpy(),
            )
            return pa.table(list(top_k.best()), ["query_id", "vec_id", "score"])

        return search_within_radius

    candidates = tiling.meet(
        query_vectors,
        item_vectors,
        build_candidate_search,
        "query_id long, vec_id long, estimate double",
    )
    by_estimate = ["estimate", xxhash64("query_id", "vec_id")]
    shortlist = top_per_group(
        candidates, ["query_id"], by_estimate, SHORTLIST_FACTOR * k, "place"
    )
    queries_with_radius = _with_radius(query_vectors, item_vectors, shortlist, k)
    matches = tiling.meet(
        queries_with_radius,
        item_vectors,
        build_radius_search,
        "query_id long, vec_id long, score double",
    )
    nearest = top_per_group(matches, ["query_id"], ["score", "vec_id"], k, "rank")
    return nearest.select("query_id", "rank", "vec_id", "score")


def _with_radius(
    query_vectors: DataFrame, item_vectors: DataFrame, shortlist: DataFrame, k: int
) -> DataFrame:
    """Return each query with the ids of its `k` nearest candidates (`known`) and the `radius` that contains them.

    Every block returns at least `k` candidates or all it has, so a query with fewer than `k` has no others to find.
    """
    queries = query_vectors.toDF("query_id", "query").hint("merge")
    pairs = shortlist.join(item_vectors.hint("merge"), "vec_id").join(
        queries, "query_id"
    )
    diffs = zip_with("query", "embedding", lambda one, other: one - other)
    distances = collect_list(
        struct(F.sqrt(_squared_norm(diffs)).alias("distance"), "vec_id")
    )
    nearest = F.slice(sort_array(distances), 1, k)
    return pairs.groupBy(col("query_id").alias("vec_id")).agg(
        first("query").alias("embedding"),
        array_max(nearest["distance"]).alias("radius"),
        nearest["vec_id"].alias("known"),
    )


class CollisionIndex:
    """Collision-counting LSH index over one block of vectors. Ids must be in ascending order."""

    def __init__(self, items: Vectors, projections: int, tolerance: float, seed: int):
        self._items, n_items = items, len(items.ids)
        self._lines = _lines(items.values.shape[1], projections, seed)
        projected = self._lines @ items.values.T
        self._members = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, self._members, axis=1)
        self._ranks = np.empty(projected.shape, np.min_scalar_type(n_items))
        np.put_along_axis(self._ranks, self._members, np.arange(n_items), axis=1)
        collision_prob = erf(BUCKET_WIDTH / sqrt(2))
        self._threshold = max(
            1,
            int(
                projections * collision_prob
                - tolerance * sqrt(projections * collision_prob * (1 - collision_prob))
            ),
        )
        # Lookup table from collision count to the distance, in radii, at which that count is expected.
        collision_rates = (np.arange(projections + 1) + 0.5) / (projections + 1)
        self._suggested = BUCKET_WIDTH / np.array(
            [NormalDist().inv_cdf((1 + rate) / 2) for rate in collision_rates]
        )
        centre_dists = np.linalg.norm(
            items.values - np.median(items.values, axis=0), axis=1
        )
        self._first_radius = (
            INITIAL_RADIUS * np.median(centre_dists[centre_dists > 0])
            if centre_dists.any()
            else 1.0
        )

    def scout(self, queries: Vectors, k: int) -> pa.Table:
        """Widen each query's windows until `k` other vectors reach the threshold, and return the best candidates.

        A vector's distance is estimated from its collision count at the radius where it first reached the threshold.
        """
        centres = queries.values @ self._lines.T
        n_items = len(self._items.ids)
        estimates = np.full((len(centres), n_items), np.inf)
        radii = np.full(len(centres), self._first_radius)
        kth = n_items - min(k + 1, n_items)
        active = np.arange(len(centres))
        while len(active):
            kth_collisions = np.zeros(len(centres), int)
            for query_idx, collisions in zip(
                active, self._collisions(centres[active], radii[active])
            ):
                candidates = np.flatnonzero(collisions >= self._threshold)
                new_candidates = candidates[estimates[query_idx, candidates] == np.inf]
                estimates[query_idx, new_candidates] = (
                    radii[query_idx] * self._suggested[collisions[new_candidates]]
                )
                kth_collisions[query_idx] = np.partition(collisions, kth)[kth]
            radii *= np.clip(
                self._suggested[kth_collisions] / self._suggested[self._threshold],
                *RADIUS_GROWTH
            )
            active = active[kth_collisions[active] < self._threshold]
        estimates[queries.ids[:, None] == self._items.ids] = np.inf
        shortlist = np.argpartition(estimates, min(2 * k, n_items) - 1, axis=1)[
            :, : 2 * k
        ]
        query_idx, shortlist_idx = np.nonzero(
            np.take_along_axis(estimates, shortlist, axis=1) < np.inf
        )
        item_idx = shortlist[query_idx, shortlist_idx]
        columns = [
            queries.ids[query_idx],
            self._items.ids[item_idx],
            estimates[query_idx, item_idx],
        ]
        return pa.table(columns, ["query_id", "vec_id", "estimate"])

    def search(
        self, queries: Vectors, k: int, radii: np.ndarray, known_ids: np.ndarray
    ) -> TopK:
        """Rank by exact distance the vectors that reach the threshold at each query's radius or are in `known_ids`."""
        top_k = TopK(queries, self._items, k, _euclidean_distances)
        ids = self._items.ids
        candidates = []
        for neighbour_ids, collisions in zip(
            known_ids, self._collisions(queries.values @ self._lines.T, radii)
        ):
            positions = ids.searchsorted(neighbour_ids).clip(max=len(ids) - 1)
            collisions[positions[ids[positions] == neighbour_ids]] = self._threshold
            candidates.append(np.flatnonzero(collisions >= self._threshold))
        top_k.offer(
            np.arange(len(candidates)).repeat(list(map(len, candidates))),
            np.concatenate(candidates),
        )
        return top_k

    def _collisions(self, centres: np.ndarray, radii: np.ndarray):
        """For each query, yield the number of projections on which each vector falls in the query's window."""
        half_width = (
            BUCKET_WIDTH * radii + SAFETY_MARGIN * np.abs(centres).max(axis=1)
        )[:, None]
        for low, high in zip(
            self._positions(centres - half_width, "left"),
            self._positions(centres + half_width, "right"),
        ):
            if (high - low).sum() < NARROW * self._ranks.size:
                hits = [
                    members[start:end]
                    for members, start, end in zip(
                        self._members, low.tolist(), high.tolist()
                    )
                ]
                yield np.bincount(np.concatenate(hits), minlength=len(self._items.ids))
            else:
                # Ranks are unsigned, so those below the window wrap around and fail the upper-bound check.
                in_window = self._ranks - low[:, None] < (high - low)[:, None]
                yield in_window.view(np.uint8).sum(
                    axis=0, dtype=np.min_scalar_type(len(low))
                ).astype(np.int32)

    def _positions(self, values: np.ndarray, side: str) -> np.ndarray:
        """Return the insertion index of each query's value in each sorted projection."""
        positions = [
            projection.searchsorted(bounds, side)
            for projection, bounds in zip(self._sorted, values.T)
        ]
        return np.column_stack(positions).astype(self._ranks.dtype)


def _lines(dimension: int, count: int, seed: int) -> np.ndarray:
    """Generate Gaussian directions, orthogonalised in groups to reduce collision-count variance. Each stays Gaussian."""
    rng = np.random.default_rng(seed)
    group_size = min(dimension, count)
    bases = [
        np.linalg.qr(rng.standard_normal((dimension, group_size))).Q.T
        for _ in range(0, count, group_size)
    ]
    return np.vstack(bases)[:count] * np.sqrt(rng.chisquare(dimension, (count, 1)))


def _euclidean_distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    diffs = one - other
    return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))


def _squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm: null if any component is null, and infinity or NaN if any is non-finite."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)
