"""Vectorized utilities for processing text batches within a task: byte buffers, tokenization and fingerprints."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from platewise.llm.tables import valid_text

CHUNK_BYTES = 4 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 64

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunk_ranges(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into consecutive slices of about `limit` bytes, each exceeding it by at most its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(texts)])]


def in_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks bounded by the byte size of `text`."""
    for batch in batches:
        for row_slice in chunk_ranges(batch["text"], limit):
            yield batch[row_slice]


def map_text_chunks(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to the `text` column chunk by chunk, using an Arrow UDF."""

    @arrow_udf(return_type)
    def apply_to_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in chunk_ranges(texts)]
        )

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF twice.
    return apply_to_chunks.asNondeterministic()(valid_text())


def to_utf8_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `values` at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the indices of all ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def runs(mask: np.ndarray, boundaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values, split at `boundaries`."""
    current = np.append(mask, False)
    previous = np.append(False, mask)
    continues_run = current & previous
    continues_run[boundaries] = False
    return np.flatnonzero(current ^ continues_run), np.flatnonzero(
        previous ^ continues_run
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, tab, LF, VT, FF and CR."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


class WordBatch:
    """A batch of texts tokenized on ASCII whitespace, with words indexed consecutively across texts.

    `starts` and `ends` are byte offsets into `data`. Text `i` has the word indices `[bounds[i], bounds[i + 1])`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.byte_bounds = to_utf8_buffers(texts)
        self.starts, self.ends = runs(~is_space(self.data), self.byte_bounds)
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word over all of its bytes, in 8-byte lanes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_lane(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return mix64(uint64_view[starts] & _LOW_BYTES[np.minimum(ends - starts, 8)])

        sizes = self.ends - self.starts
        hashes = hash_lane(self.starts, self.ends) + sizes.view(np.uint64) * _STEP
        long_word_indices = np.flatnonzero(sizes > 8)
        num_extra_lanes = (sizes[long_word_indices] - 1) >> 3
        word_indices = np.repeat(long_word_indices, num_extra_lanes)
        lane_indices = concat_ranges(np.ones_like(num_extra_lanes), num_extra_lanes)
        tail_hashes = mix64(
            hash_lane(
                self.starts[word_indices] + 8 * lane_indices, self.ends[word_indices]
            )
            + lane_indices.view(np.uint64) * _STEP
        )
        hashes[long_word_indices] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(num_extra_lanes)[:-1]
        )
        return mix64(hashes)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))


def fingerprints(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Compute a 64-bit hash of the window of `length` words at each start index."""
    result = np.full(len(starts), length, np.uint64)
    for offset in range(length):
        result *= _STEP
        result += word_hashes[offset:][starts]
    return mix64(result)
