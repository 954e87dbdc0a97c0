"""Ridge regression on sparse rows, using the preconditioned conjugate gradient method.

Each iteration is one pass over the persisted rows, and collects only vectors with one value per feature to the driver.
The normal equations are never formed, so the cost of a row is linear in its feature count, not quadratic. Unlike
MLlib's solvers, this one has an error bound: each weight's error is at most the residual norm divided by the penalty.

Frequent, correlated features would need more iterations as the row count grows, because the penalty does less to
condition the system. The preconditioner therefore solves the submatrix for a bounded number of them directly in every
iteration.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platewise.placement import coalesce_for_iteration, store

MAX_ITERATIONS = 1000
ROWS_PER_BLOCK = 32
BLOCKS_PER_BATCH = 256
# The Gram submatrix is worth an extra pass once a feature's sum of squares reaches this multiple of the penalty.
# Neither that threshold nor the number of common features affects accuracy.
WEAK_PENALTY_RATIO, COMMON_FEATURES = 100, 1024
_PACKED_DTYPES = {
    "targets": np.float64,
    "sizes": np.int32,
    "indices": np.int32,
    "values": np.float64,
}


def fit_ridge(
    training_df: DataFrame, features: int, penalty: float, tolerance: float = 0.002
) -> np.ndarray:
    """Fit weights that minimise the sum of squared errors plus `penalty` times their squared L2 norm, with no intercept.

    Each row has a `target` and two arrays: its feature `indices`, all less than `features`, and their `values`.
    Values with a duplicate index are summed. Every weight is within `tolerance` of the exact solution.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be above 0")
    blocks = store(_packed(training_df))
    blocks = coalesce_for_iteration(blocks, blocks.count() * ROWS_PER_BLOCK)

    def apply_normal_matrix(vector: np.ndarray) -> np.ndarray:
        broadcast_vector = training_df.sparkSession.sparkContext.broadcast(vector)

        def predict(
            _: np.ndarray, row: np.ndarray, index: np.ndarray, value: np.ndarray
        ) -> np.ndarray:
            return np.bincount(row, value * broadcast_vector.value[index])[row]

        product = _feature_sums(blocks, features, predict)
        broadcast_vector.destroy()
        return product + penalty * vector

    precondition = _build_preconditioner(blocks, features, penalty)
    residual = _feature_sums(
        blocks, features, lambda targets, row, index, value: targets[row]
    )
    weights = np.zeros(features)
    direction = precondition(residual)
    for _ in range(MAX_ITERATIONS):
        if np.linalg.norm(residual) <= tolerance * penalty:
            return weights
        matvec = apply_normal_matrix(direction)
        residual_dot = residual @ precondition(residual)
        step_size = residual_dot / (direction @ matvec)
        weights = weights + step_size * direction
        residual = residual - step_size * matvec
        direction = (
            precondition(residual)
            + residual @ precondition(residual) / residual_dot * direction
        )
    raise ArithmeticError(
        f"no fit within {tolerance} after {MAX_ITERATIONS} passes; raise the penalty or the tolerance"
    )


def _packed(df: DataFrame) -> DataFrame:
    """Pack rows into binary blocks, which Spark passes to a task without per-value serialisation."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, row_offsets = batch["indices"].value_lengths(), np.arange(
                ROWS_PER_BLOCK, len(batch), ROWS_PER_BLOCK
            )
            entry_offsets = np.cumsum(sizes.to_numpy())[row_offsets - 1]
            columns = [
                np.split(column.to_numpy(), row_offsets)
                for column in (batch["target"], sizes)
            ]
            columns += [
                np.split(batch[name].flatten().to_numpy(), entry_offsets)
                for name in ("indices", "values")
            ]
            blocks = [
                [block.astype(dtype).tobytes() for block in column]
                for column, dtype in zip(columns, _PACKED_DTYPES.values())
            ]
            yield pa.record_batch(dict(zip(_PACKED_DTYPES, blocks)))

    return df.select("target", "indices", "values").mapInArrow(
        pack, ", ".join(f"{name} binary" for name in _PACKED_DTYPES)
    )


def _build_preconditioner(
    blocks: DataFrame, features: int, penalty: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an approximate solver for the normal equations that keeps off-diagonal terms only between common features."""
    diagonal = (
        _feature_sums(blocks, features, lambda targets, row, index, value: value)
        + penalty
    )
    if diagonal.max(initial=0) < WEAK_PENALTY_RATIO * penalty:
        return lambda residual: residual / diagonal
    common_indices = np.argsort(-diagonal, kind="stable")[:COMMON_FEATURES]
    eigenvalues, eigenvectors = np.linalg.eigh(
        _compute_gram_matrix(blocks, features, common_indices), UPLO="U"
    )
    inverse = eigenvectors / (eigenvalues.clip(0) + penalty) @ eigenvectors.T

    def precondition(residual: np.ndarray) -> np.ndarray:
        result = residual / diagonal
        result[common_indices] = inverse @ residual[common_indices]
        return result

    return precondition


def _compute_gram_matrix(
    blocks: DataFrame, features: int, selected_indices: np.ndarray
) -> np.ndarray:
    """Compute the upper triangle of the Gram matrix for the selected features."""
    size = len(selected_indices)

    def accumulate_products(
        sums: np.ndarray,
        _: np.ndarray,
        row: np.ndarray,
        index: np.ndarray,
        value: np.ndarray,
    ) -> None:
        feature_to_col = np.full(features, -1, np.int32)
        feature_to_col[selected_indices] = np.arange(size)
        col = feature_to_col[index]
        flat_indices, inverse_indices = np.unique(
            (row * size + col)[col >= 0], return_inverse=True
        )
        (row, col), value = np.divmod(flat_indices, size), np.bincount(
            inverse_indices, value[col >= 0]
        )
        left = np.arange(len(flat_indices))
        row_end = row.searchsorted(row, "right")
        offset = 0
        while len(left := left[left + offset < row_end[left]]):
            np.add.at(
                sums,
                col[left] * size + col[left + offset],
                value[left] * value[left + offset],
            )
            offset += 1

    return _sums(blocks, size * size, accumulate_products).reshape(size, size)


def _feature_sums(
    blocks: DataFrame, features: int, factor: Callable[..., np.ndarray]
) -> np.ndarray:
    """Sum each feature's values, weighted by `factor`.

    `factor` receives the targets for a batch of rows, and the row, feature index and value of every entry in the batch.
    """

    def accumulate(
        sums: np.ndarray,
        targets: np.ndarray,
        row: np.ndarray,
        index: np.ndarray,
        value: np.ndarray,
    ) -> None:
        np.add.at(sums, index, value * factor(targets, row, index, value))

    return _sums(blocks, features, accumulate)


def _sums(blocks: DataFrame, size: int, accumulate: Callable[..., None]) -> np.ndarray:
    """Aggregate the blocks in one pass: `accumulate` updates one array per partition, and Spark sums the arrays."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            for start in range(0, len(batch), BLOCKS_PER_BATCH):
                chunk = batch.slice(start, BLOCKS_PER_BATCH)
                buffers = (
                    b"".join(chunk[name].to_numpy(zero_copy_only=False))
                    for name in _PACKED_DTYPES
                )
                targets, sizes, index, value = map(
                    np.frombuffer, buffers, _PACKED_DTYPES.values()
                )
                accumulate(
                    sums,
                    targets,
                    np.arange(len(sizes)).repeat(sizes),
                    index.astype(np.intp),
                    value,
                )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch({"index": nonzero_indices, "part": sums[nonzero_indices]})

    totals = (
        blocks.mapInArrow(sum_partition, "index long, part double")
        .groupBy("index")
        .sum("part")
        .toArrow()
    )
    result = np.zeros(size)
    result[totals[0].to_numpy()] = totals[1].to_numpy()
    return result
