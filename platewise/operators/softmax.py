"""Fit several multinomial logistic regression models at once on large sparse data, using preconditioned L-BFGS.

The rows are written once as packed blocks, and nothing is cached. Each pass computes the loss and gradient of every
model that has not yet converged, so all cross-validation folds share one scan per step. The feature Gram matrix is
computed once and used to precondition the steps, which eliminates most passes. Every pass uses all rows, and the
driver collects only aggregates whose size depends on the number of features.
"""

from collections import deque
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platewise.functions.batches import sent_whole
from platewise.placement import Workspace, coalesce_for_iteration

# Each task holds one value per pair of features: 50 MB at most.
MAX_FEATURES = 2500
# After a few warm-up passes the full Hessian is computed, unless it is too large. This affects only convergence speed.
ROUGH_PASSES, MAX_WEIGHTS_MEASURED = 4, 1500
# Spark sends a worker 10,000 blocks per batch. At six bytes per entry that is about 8 MB, regardless of partition size.
ENTRIES_PER_BLOCK, BLOCKS_AT_A_TIME = 128, 400
HISTORY_SIZE = 20
SUFFICIENT_DECREASE = 1e-4
_PACKED_DTYPES = {
    "labels": np.uint8,
    "sizes": np.uint16,
    "indices": np.uint16,
    "values": np.float32,
}


class Problem(NamedTuple):
    """One model's objective: the weighted log-loss of the rows in `parts`, plus `penalty` / 2 times the squared L2
    norm of its feature weights. `label_weights` has entries for exactly the labels that occur in those rows.
    """

    parts: Collection[int]
    label_weights: dict[int, float]
    penalty: float
    rows: int


def fit_softmax(
    rows: DataFrame,
    vectors_of: Callable[[pa.Array], pa.Array],
    features: int,
    problems: Sequence[Problem],
    tolerance: float,
    max_passes: int,
) -> list[tuple[np.ndarray, int]]:
    """Return each problem's fitted weights (one row per label, intercept last) and the number of passes used.

    Each row has a `part`, a `label` code and an `input`, which `vectors_of` converts to a sparse vector of ascending
    `indices` and their `values`. A model has converged when the next step would change the logits by less than
    `tolerance`, measured as a root mean square with each row weighted by the curvature of its loss.
    """
    width = features + 1
    with Workspace(rows.sparkSession) as workspace:
        blocks = workspace.store(_packed(rows, vectors_of, features))
        blocks = coalesce_for_iteration(
            blocks, sum(problem.rows for problem in problems)
        )
        (gram_matrix,) = _compute_gram_matrices(
            blocks, width, 1, lambda part, labels, *_: np.ones((1, len(labels)))
        )
        # `np.linalg.inv` and `solve` can deadlock in OpenBLAS once a process has forked, as PySpark's driver has.
        gram_eigen = np.linalg.eigh(gram_matrix / gram_matrix[-1, -1])
        searches = [_Search(problem, gram_eigen, tolerance) for problem in problems]
        while unconverged := [
            search
            for search in searches
            if not search.settled and search.passes < max_passes
        ]:
            if unconverged[0].passes == ROUGH_PASSES:
                _compute_hessians(blocks, unconverged, width)
            for search, sums in zip(unconverged, _losses(blocks, unconverged, width)):
                search.advance(*sums)
    return [(search.basis @ search.point, search.passes) for search in searches]


class _Search:
    """L-BFGS state for one model. Weights sum to 0 across labels, so they use a `basis` with one fewer dimension."""

    def __init__(
        self,
        problem: Problem,
        gram_eigen: tuple[np.ndarray, np.ndarray],
        tolerance: float,
    ):
        self._variances, self._directions = gram_eigen
        num_labels = len(problem.label_weights)
        width = len(self._variances)
        self.problem = problem
        self.passes = 0
        self.settled = False
        self.basis = np.linalg.qr(np.eye(num_labels) - 1 / num_labels).Q[:, :-1]
        self.point, self.step = np.zeros((2, num_labels - 1, width))
        self._penalties = np.append(np.full(width - 1, problem.penalty), 0)
        self._loss, self._gradient, self._goal = (
            np.inf,
            np.zeros_like(self.point),
            tolerance**2 * problem.rows,
        )
        self._history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=HISTORY_SIZE)
        self.measured: tuple[np.ndarray, np.ndarray] | None = None

    def steer_by(self, hessian_eigen: tuple[np.ndarray, np.ndarray]) -> None:
        """Restart L-BFGS, preconditioned by the mean per-row Hessian, given as eigenvalues and eigenvectors."""
        self.measured = hessian_eigen
        self._history.clear()
        self.step = -self._solved(self._gradient)

    def advance(self, loss: float, gradient: np.ndarray, curvature: np.ndarray) -> None:
        """Given the aggregates at `point + step`, either accept the step and compute the next one, or backtrack."""
        self.passes += 1
        trial = self.point + self.step
        loss = loss + np.sum(self._penalties * trial**2) / 2
        gradient = gradient + self._penalties * trial
        if not loss <= self._loss + SUFFICIENT_DECREASE * np.vdot(
            self._gradient, self.step
        ):
            self.step = self.step / 3
            return
        if np.vdot(self.step, gradient - self._gradient) > 0:
            self._history.append((self.step, gradient - self._gradient))
        self.point, self._loss, self._gradient, self._curvature = (
            trial,
            loss,
            gradient,
            curvature,
        )
        self.step = -self._solved(gradient)
        self.settled = abs(np.vdot(gradient, self.step)) <= self._goal

    def _solved(self, gradient: np.ndarray) -> np.ndarray:
        """Apply the approximate inverse Hessian to the gradient using the L-BFGS two-loop recursion."""
        alphas = []
        for step, grad_delta in reversed(self._history):
            alphas.append(np.vdot(step, gradient) / np.vdot(step, grad_delta))
            gradient = gradient - alphas[-1] * grad_delta
        result = self._roughly_solved(gradient)
        for step, grad_delta in self._history:
            result = (
                result
                + (
                    alphas.pop()
                    - np.vdot(grad_delta, result) / np.vdot(step, grad_delta)
                )
                * step
            )
        return result

    def _roughly_solved(self, gradient: np.ndarray) -> np.ndarray:
        """Apply the preconditioner. Without a `measured` Hessian, assume that all rows have the same curvature."""
        if self.measured:
            eigenvalues, eigenvectors = self.measured
            divisors = eigenvalues.clip(0) * self.problem.rows + self.problem.penalty
            return (
                eigenvectors @ (gradient.ravel() @ eigenvectors / divisors)
            ).reshape(gradient.shape)
        eigenvalues, eigenvectors = np.linalg.eigh(self._curvature)
        divisors = np.outer(eigenvalues, self._variances).clip(0) + self.problem.penalty
        return (
            eigenvectors
            @ (eigenvectors.T @ gradient @ self._directions / divisors)
            @ self._directions.T
        )


def _packed(
    rows: DataFrame, vectors_of: Callable[[pa.Array], pa.Array], features: int
) -> DataFrame:
    """Pack rows into binary blocks, one part per block, appending a constant feature of 1 for the intercept."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].to_numpy()
            all_vectors = vectors_of(batch["input"])
            for part in np.unique(parts):
                vectors = all_vectors.filter(parts == part)
                labels = batch["label"].to_numpy()[parts == part]
                sizes = vectors.field("indices").value_lengths().to_numpy()
                indices = np.insert(
                    vectors.field("indices").flatten().to_numpy(),
                    sizes.cumsum(),
                    features,
                )
                values = np.insert(
                    vectors.field("values").flatten().to_numpy(), sizes.cumsum(), 1
                )
                row_bounds, entry_bounds = _compute_block_bounds(sizes + 1)
                fields = [
                    (labels, row_bounds),
                    (sizes + 1, row_bounds),
                    (indices, entry_bounds),
                    (values, entry_bounds),
                ]
                columns = {"part": np.full(len(row_bounds) - 1, part, np.int32)}
                for (name, dtype), (array, bounds) in zip(
                    _PACKED_DTYPES.items(), fields
                ):
                    buffers = [
                        (bounds * np.dtype(dtype).itemsize).astype(np.int32),
                        array.astype(dtype),
                    ]
                    columns[name] = pa.Array.from_buffers(
                        pa.binary(),
                        len(bounds) - 1,
                        [None, *map(pa.py_buffer, buffers)],
                    )
                yield pa.record_batch(columns)

    schema = ", ".join(["part int", *(f"{name} binary" for name in _PACKED_DTYPES)])
    return rows.select("part", "label", "input").mapInArrow(pack_batches, schema)


@sent_whole
def _compute_block_bounds(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and entry bounds of blocks of about `ENTRIES_PER_BLOCK` entries. Rows are never split."""
    offsets = np.append(0, sizes.cumsum())
    row_bounds = np.append(
        np.flatnonzero(np.diff(offsets[:-1] // ENTRIES_PER_BLOCK, prepend=-1)),
        len(sizes),
    )
    return row_bounds, offsets[row_bounds]


@sent_whole
def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the part, labels, row sizes, feature indices and feature values for chunks of a few thousand rows."""
    for batch in batches:
        for start in range(0, len(batch), BLOCKS_AT_A_TIME):
            chunk = batch.slice(start, BLOCKS_AT_A_TIME)
            parts, columns = chunk["part"].to_numpy(), [
                chunk[name].to_numpy(zero_copy_only=False) for name in _PACKED_DTYPES
            ]
            for part in np.unique(parts).tolist():
                buffers = (b"".join(column[parts == part]) for column in columns)
                *int_arrays, values = map(
                    np.frombuffer, buffers, _PACKED_DTYPES.values()
                )
                yield part, *(
                    array.astype(np.intp) for array in int_arrays
                ), values.astype(float)


def _compute_gram_matrices(
    blocks: DataFrame,
    width: int,
    count: int,
    weight_fn: Callable[..., Sequence[np.ndarray]],
) -> np.ndarray:
    """Compute `count` weighted Gram matrices of the features, using the row weights returned by `weight_fn`."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((count, width * width))
        for part, labels, sizes, indices, values in _unpack_batches(batches):
            weighted = [
                weights.repeat(sizes) * values
                for weights in weight_fn(part, labels, sizes, indices, values)
            ]
            left = np.arange(len(indices))
            row_end = sizes.cumsum().repeat(sizes)
            offset = 0
            while weighted and len(left := left[left + offset < row_end[left]]):
                flat_indices = indices[left] * width + indices[offset:][left]
                right_values = values[offset:][left]
                for gram_matrix, weighted_values in zip(sums, weighted):
                    # NumPy takes a much slower path for an unpickled dtype, so the view restores the built-in one.
                    np.add.at(
                        gram_matrix,
                        flat_indices,
                        (weighted_values[left] * right_values).view(np.float64),
                    )
                offset += 1
        return sums.ravel()

    upper_triangles = _summed(
        blocks, count * width * width, aggregate_partition
    ).reshape(count, width, width)
    return upper_triangles + np.triu(upper_triangles, 1).mT


def _compute_hessians(
    blocks: DataFrame, searches: Sequence[_Search], width: int
) -> None:
    """Precondition the searches with a full Hessian of the loss. Searches with equal label weights share one."""
    reference, basis = searches[0], searches[0].basis
    group = [
        search
        for search in searches
        if search.problem.label_weights == reference.problem.label_weights
    ]
    parts, evaluate, (left, right) = (
        set(reference.problem.parts),
        _judge(reference),
        np.tril_indices(len(reference.point)),
    )

    def compute_row_curvatures(part: int, *rows: np.ndarray) -> Sequence[np.ndarray]:
        if part not in parts:
            return []
        _, weights, _, probs, expected = evaluate(*rows)
        second_moments = np.einsum("lp,lr->pr", basis[:, left] * basis[:, right], probs)
        return (second_moments - expected[left] * expected[right]) * weights

    if reference.point.size <= MAX_WEIGHTS_MEASURED:
        lower = np.zeros(reference.point.shape * 2)
        lower[left, :, right] = (
            _compute_gram_matrices(blocks, width, len(left), compute_row_curvatures)
            / reference.problem.rows
        )
        hessian_eigen = np.linalg.eigh(lower.reshape(reference.point.size, -1))
        for search in group:
            search.steer_by(hessian_eigen)
    if remaining := [search for search in searches if search not in group]:
        _compute_hessians(blocks, remaining, width)


def _judge(search: _Search) -> Callable[..., tuple]:
    """Build a function that evaluates unpacked rows at the trial point.

    It returns each row's label index, weight, loss, class probabilities and expected basis row.
    """
    codes, label_weights = map(
        np.array, zip(*sorted(search.problem.label_weights.items()))
    )
    basis = search.basis
    trial = search.point + search.step

    def evaluate(
        labels: np.ndarray, sizes: np.ndarray, indices: np.ndarray, values: np.ndarray
    ) -> tuple:
        label_indices = codes.searchsorted(labels)
        starts = sizes.cumsum() - sizes
        logits = np.einsum(
            "la,ar->lr",
            basis,
            [np.add.reduceat(coef.take(indices) * values, starts) for coef in trial],
        )
        logits -= logits.max(axis=0)
        exp_logits = np.exp(logits)
        total = exp_logits.sum(axis=0)
        losses = np.log(total) - logits[label_indices, np.arange(len(label_indices))]
        probs = exp_logits / total
        return (
            label_indices,
            label_weights[label_indices],
            losses,
            probs,
            np.einsum("la,lr->ar", basis, probs),
        )

    return evaluate


def _losses(
    blocks: DataFrame, searches: Sequence[_Search], width: int
) -> Iterator[tuple]:
    """Yield each model's loss, gradient and curvature at its trial point, summed over the rows in a single pass."""
    models = [
        (set(search.problem.parts), search.basis, _judge(search)) for search in searches
    ]
    max_dims = max(len(search.point) for search in searches)
    shape = (len(models), 1 + max_dims * (width + max_dims))

    def split_sums(
        sums: np.ndarray, num_dims: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        loss, gradient, curvature, _ = np.split(
            sums, np.cumsum([1, num_dims * width, num_dims * num_dims])
        )
        return (
            loss,
            gradient.reshape(num_dims, width),
            curvature.reshape(num_dims, num_dims),
        )

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(shape)
        for part, labels, sizes, indices, values in _unpack_batches(batches):
            row_indices = np.arange(len(sizes)).repeat(sizes)
            for model_sums, (parts, basis, evaluate) in zip(sums, models):
                if part not in parts:
                    continue
                label_indices, weights, losses, probs, expected = evaluate(
                    labels, sizes, indices, values
                )
                loss, gradient, curvature = split_sums(model_sums, len(expected))
                loss += np.sum(weights * losses)
                for gradient_row, residuals in zip(
                    gradient, (expected - basis.T.take(label_indices, axis=1)) * weights
                ):
                    gradient_row += np.bincount(
                        indices, residuals.take(row_indices) * values, width
                    )
                curvature += basis.T * (probs * weights).sum(axis=1) @ basis
                curvature -= np.einsum("ar,br->ab", expected * weights, expected)
        return sums.ravel()

    for search, model_sums in zip(
        searches, _summed(blocks, np.prod(shape), aggregate_partition).reshape(shape)
    ):
        (loss,), gradient, curvature = split_sums(model_sums, len(search.point))
        yield loss, gradient, curvature


def _summed(
    blocks: DataFrame,
    size: int,
    add_up: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
) -> np.ndarray:
    """Sum the arrays that `add_up` returns for each partition. The executors reduce them in fixed-size chunks."""
    chunk_size = 1 << 16

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = add_up(batches)
        for start in range(0, size, chunk_size):
            yield pa.record_batch(
                {"start": [start], "sums": [sums[start : start + chunk_size].tobytes()]}
            )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, sums in zip(batch["start"].to_pylist(), batch["sums"]):
                totals[start] = totals.get(start, 0) + np.frombuffer(sums.as_buffer())
        for start, sums in totals.items():
            yield pa.record_batch({"start": [start], "sums": [sums.tobytes()]})

    schema = "start long, sums binary"
    merged = (
        blocks.mapInArrow(compute_partial_sums, schema)
        .repartition("start")
        .mapInArrow(merge_sums, schema)
        .toArrow()
    )
    return np.frombuffer(b"".join(merged.sort_by("start")["sums"].to_pylist()))
