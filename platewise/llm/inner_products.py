"""Exact top-k inner product search using norm ordering and SVD-based pruning (Li, Chan, Yiu and Mamoulis, 2017).

Each block of vectors is scanned in descending norm order, and a query terminates early once the product of the two
norms falls below its k-th best score. The block is also rotated onto its singular vectors, which concentrates most of
each inner product in the leading coordinates. Their partial sum, plus the Cauchy-Schwarz bound on the residual, prunes
most pairs. Only the remaining candidates are scored in full, using integer arithmetic.
"""

from fractions import Fraction
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, forall
from pyspark.sql.types import IntegralType

from platewise.llm.vectors import (
    TopK,
    Search,
    Tiling,
    Vectors,
    as_doubles,
    deduplicate_vectors,
)
from platewise.operators.ordering import top_per_group

# Fraction of a block's energy (sum of squared singular values) captured by the leading coordinates.
LEADING_ENERGY = 0.8
# Bounds are padded by this fraction of the product of the two norms, which far exceeds any rounding error.
SAFETY_MARGIN = 1e-9
MAX_STRIDE = 1024
# Values below this are safe in int64. Larger values fall back to Python's arbitrary-precision integers.
MAX_SAFE_INTEGER = 2.0**62
# Bounds for a vector with a larger component could overflow a double, so its norm is treated as infinite.
MAX_SAFE_COMPONENT = 1e100
# Wide enough to encode the inner product of any two vectors of doubles.
_SCORE_BYTES = 280


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int = 5,
    block_rows: int = 16_384,
    scale: int = 1,
) -> DataFrame:
    """Return the top `k` integer inner products per query as `query_id`, `rank` (from 1), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Each component x is quantized to
    floor(scale * x). Ranks are exact for components of any magnitude, but `score` is null if it overflows 64 bits.

    A query never matches its own id. Ties are broken by the smaller id, and all candidates are returned if there are
    fewer than `k`. Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the smallest
    vector. A row is dropped if its id is null, or if its vector is null, empty or has a null or non-finite component.
    The result is empty if either input is empty.
    """
    if k < 1 or scale.bit_count() != 1 or not 0 < scale <= 1 << 32:
        raise ValueError(
            "k must be at least 1, and the scale a power of two up to 2**32, which scales exactly"
        )

    def clean_vectors(df: DataFrame) -> DataFrame:
        is_integral = isinstance(
            df.select("embedding").schema[0].dataType.elementType, IntegralType
        )
        is_finite = forall(
            "embedding", lambda value: F.abs(value.cast("double")) < np.inf
        )
        return deduplicate_vectors(df, "long" if is_integral else "double", is_finite)

    def build_search(block: Vectors) -> Search:
        index = NormSortedIndex(_quantize(block, scale))
        return lambda query_batch: _encode_scores(
            index.search(_quantize(Vectors.of(query_batch), scale), k)
        )

    schema = "query_id long, vec_id long, score long, rough double, beyond binary"
    candidates = Tiling(queries, items, block_rows).meet(
        clean_vectors(queries), clean_vectors(items), build_search, schema
    )
    is_positive_overflow = col("score").isNull() & (col("rough") > 0)
    order = [
        desc("rough"),
        is_positive_overflow.desc(),
        desc_nulls_last("score"),
        desc("beyond"),
        "vec_id",
    ]
    return top_per_group(candidates, ["query_id"], order, k, "rank").select(
        "query_id", "rank", "vec_id", "score"
    )


class NormSortedIndex:
    def __init__(self, items: Vectors):
        values, _ = _to_safe_doubles(items.values)
        # The small Gram matrix has the same right singular vectors as the block, and always yields a complete basis.
        self._rotation, energy, _ = np.linalg.svd(values.T @ values, hermitian=True)
        self._leading = (
            np.searchsorted(np.cumsum(energy), LEADING_ENERGY * energy.sum()) + 1
        )
        parts = self._split(items.values)
        order = np.argsort(-parts[0], kind="stable")
        self._items = Vectors(items.ids[order], items.values[order])
        self._norms, self._heads, self._residuals = (part[order] for part in parts)

    def _split(
        self, int_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's norm, leading rotated coordinates and residual norm."""
        values, is_oversized = _to_safe_doubles(int_vectors)
        heads, tails = np.hsplit(values @ self._rotation, [self._leading])
        norms = np.where(is_oversized, np.inf, np.linalg.norm(values, axis=1))
        return norms, np.ascontiguousarray(heads), np.linalg.norm(tails, axis=1)

    def search(self, queries: Vectors, k: int) -> TopK:
        norms, heads, residuals = self._split(queries.values)

        def get_max_scores(start: int) -> np.ndarray:
            """Return each query's score upper bound for items from `start` on. Zero times an infinite norm is zero."""
            is_positive = (norms > 0) & (self._norms[start] > 0)
            return np.multiply(
                norms, self._norms[start], out=np.zeros_like(norms), where=is_positive
            )

        top_k = TopK(
            queries,
            self._items,
            k,
            (
                _negative_inner_products
                if get_max_scores(0).max() < MAX_SAFE_INTEGER
                else _negative_inner_products_bigint
            ),
        )
        start = 0
        while start < len(self._norms):
            max_scores = get_max_scores(start)
            thresholds = -top_k.worst - SAFETY_MARGIN * max_scores
            active = np.flatnonzero(max_scores >= thresholds)
            if not len(active):
                break
            # Start with small batches to tighten the thresholds before evaluating many pairs.
            batch = slice(start, start + min(max(start, k + 1), MAX_STRIDE))
            bounds = heads[active] @ self._heads[batch].T + np.outer(
                residuals[active], self._residuals[batch]
            )
            query_idx, item_idx = np.nonzero(bounds >= thresholds[active, None])
            top_k.offer(active[query_idx], start + item_idx)
            start = batch.stop
        return top_k


def _quantize(vectors: Vectors, scale: int) -> Vectors:
    if np.abs(vectors.values.astype(float)).max() < MAX_SAFE_INTEGER / scale:
        return vectors._replace(values=(vectors.values * scale // 1).astype(np.int64))
    quantize_exact = np.frompyfunc(lambda value: floor(Fraction(value) * scale), 1, 1)
    return vectors._replace(values=quantize_exact(vectors.values))


def _to_safe_doubles(int_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert vectors to doubles, zeroing any that could overflow. Return the values and a mask of the zeroed rows."""
    values = as_doubles(int_vectors)
    is_oversized = np.abs(values).max(axis=1) > MAX_SAFE_COMPONENT
    values[is_oversized] = 0
    return values, is_oversized


def _negative_inner_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return -np.einsum("ij,ij->i", one, other)


def _negative_inner_products_bigint(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return _negative_inner_products(one.astype(object), other.astype(object))


def _encode_scores(top_k: TopK) -> pa.Table:
    """Encode scores as `score` (int64 if it fits), `rough` (double) and, on overflow, `beyond` (sortable bytes)."""
    query_ids, item_ids, costs = top_k.best()
    scores = (-costs).tolist()
    offset = 1 << 8 * _SCORE_BYTES - 1
    overflow_bytes = [
        (
            None
            if -(2**63) <= score < 2**63
            else (score + offset).to_bytes(_SCORE_BYTES, "big")
        )
        for score in scores
    ]
    int64_scores = pa.array(
        [
            None if overflow else score
            for score, overflow in zip(scores, overflow_bytes)
        ],
        pa.int64(),
    )
    columns = [
        query_ids,
        item_ids,
        int64_scores,
        as_doubles(-costs),
        pa.array(overflow_bytes, pa.binary()),
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "rough", "beyond"])
