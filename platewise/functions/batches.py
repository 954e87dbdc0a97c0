"""Flat-array representation of a batch's tokens, for vectorized processing on executors."""

import inspect
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

Code = TypeVar("Code")
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)
# Tokenization needs many times the input size in memory, and Spark sends batches of up to 64 MB.
MAX_SLICE_BYTES = 2 << 20


def sent_whole(code: Code) -> Code:
    """Register the module of a function or class for pickling by value, so executors need not import this package."""
    cloudpickle.register_pickle_by_value(inspect.getmodule(code))
    return code


@sent_whole
def slices(*columns: Rows) -> Iterator[tuple[Rows, ...]]:
    """Yield the columns in row order, in slices of at most `MAX_SLICE_BYTES`. An oversized row gets its own slice."""
    mid = len(columns[0]) // 2
    if mid and sum(column.nbytes for column in columns) > MAX_SLICE_BYTES:
        yield from slices(*(column[:mid] for column in columns))
        yield from slices(*(column[mid:] for column in columns))
    else:
        yield columns


@sent_whole
def by_slices(per_row: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """Apply `per_row`, which returns one value per row, to each of the `slices` and concatenate the results."""
    return pa.concat_arrays([per_row(*chunk) for chunk in slices(*columns)])


@sent_whole
class TokenBatch:
    """The flattened tokens of a batch of rows. Row `i` spans the token indices `bounds[i]:bounds[i + 1]`.

    Tokens are dictionary-encoded: `which` holds each token's index into `spellings`, and `row` its row index.
    """

    def __init__(self, token_lists: pa.Array):
        encoded = token_lists.flatten().cast(pa.string()).dictionary_encode()
        self.spellings = encoded.dictionary
        self.which = encoded.indices.to_numpy()
        self.rows = len(token_lists)
        self.bounds = token_lists.offsets.to_numpy() - token_lists.offsets[0].as_py()
        self.row = np.arange(self.rows).repeat(np.diff(self.bounds))

    def chain(self, row_indices: np.ndarray, offsets: np.ndarray) -> None:
        """Regroup in place, so that new row `i` concatenates the old rows `row_indices[offsets[i]:offsets[i + 1]]`."""
        sizes = np.diff(self.bounds)[row_indices]
        starts = np.append(0, sizes.cumsum())
        self.which = self.which[
            np.arange(starts[-1])
            + (self.bounds[row_indices] - starts[:-1]).repeat(sizes)
        ]
        self.rows, self.bounds = len(offsets) - 1, starts[offsets]
        self.row = np.arange(self.rows).repeat(np.diff(self.bounds))

    def lists(self, at: np.ndarray, values: pa.Array) -> pa.Array:
        """Group `values` into one list per row. `at` holds their token indices, in ascending order."""
        return pa.ListArray.from_arrays(
            at.searchsorted(self.bounds).astype(np.int32), values
        )

    def sums(self, at: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        """Like `lists`, but sum each row's values from left to right. Count the tokens if `values` is omitted."""
        return np.bincount(self.row[at], values, self.rows).astype(float)


@sent_whole
def has_field(entries: pa.Array, name: str) -> np.ndarray:
    """Return a boolean mask that is true where both the struct and the named field are non-null."""
    return pc.struct_field(entries, name).is_valid().to_numpy(zero_copy_only=False)


@sent_whole
def field(entries: pa.Array, name: str, default: float | bool) -> np.ndarray:
    """Extract a field from each struct, using `default` where the struct or the field is null."""
    return (
        pc.struct_field(entries, name).fill_null(default).to_numpy(zero_copy_only=False)
    )


@sent_whole
def structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
