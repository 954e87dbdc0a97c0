"""Find periodic runs of words in text using online square detection (based on Kosolobov, 2015).

A *square* is a word sequence that occurs twice in a row. Its first half always contains a complete block whose length
is a power of two, aligned to that length and over a quarter as long as the half. Each such block therefore gets a
*catcher*, which checks whether the block recurs two to four block lengths later. Appending a word advances one
comparison between the text's suffix and each active catcher, two per length. A match determines a period and is
extended in both directions. Overlapping squares with the same period merge into a *run*, which is emitted at the first
mismatching word.

Comparisons use rolling hashes, which can give false positives but no false negatives. Runs are then verified word by
word, so results are exact. A text of n words takes about n log n array steps, however repetitive it is.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from platewise.llm.tables import PassthroughColumns, add_package_to_workers
from platewise.llm.texts import (
    WordBatch,
    to_binary_array,
    sizes_to_offsets,
    map_text_chunks,
    is_space,
    mix64,
)

WORDS_PER_BATCH = 1 << 17
_HASH_BASE = np.uint64(0xD1342543DE82EF95)
_RESULT_SCHEMA = "text string, n_words long, n_dropped long, runs array<struct<start: long, length: long, period: long>>"


def collapse_runs(docs: DataFrame, repeats: int = 4, min_words: int = 6) -> DataFrame:
    """Collapse each run in `text` to its first period, and add `runs`, `n_words` and `n_dropped`.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a `start`, a `length` and a
    minimal `period`, spans at least `min_words` words and `repeats` periods, and cannot be extended. Runs may overlap
    or nest, and are sorted by start, then period. A word is dropped, along with its preceding whitespace, if it lies in
    any run after that run's first period. A text without runs is unchanged.

    Null texts stay null; null, empty and blank texts have no words. There is no limit on text length or period.
    Duplicate rows are preserved, empty input returns no rows, and other columns pass through unless they clash with an
    output column. No shuffle is required.
    """
    if repeats < 2:
        raise ValueError("a run needs at least two repeats")
    add_package_to_workers(docs.sparkSession)
    passthrough = PassthroughColumns(docs, "text", "n_words", "n_dropped", "runs")
    collapsed = map_text_chunks(
        partial(_collapse_batch, repeats=repeats, min_words=min_words), _RESULT_SCHEMA
    )
    return docs.select(*passthrough.stowed(), collapsed.alias("found")).select(
        *passthrough.restored(), "found.*"
    )


class OnlineRunDetector:
    """Incrementally detects runs in a sequence of up to `capacity` integers.

    `runs` maps the `(start, end)` of each run terminated so far to its period. Appending words individually or in
    batches gives the same result. A *match* is an array column `(start, end, period)`, meaning that each word in
    `[start, end)` recurs one period later.
    """

    def __init__(self, capacity: int, max_period: int, repeats: int, min_words: int):
        self.runs: dict[tuple[int, int], int] = {}
        self._max_period = max_period
        self._repeats = repeats
        self._min_words = min_words
        self._words = np.empty(capacity, np.int32)
        self._size = 0
        self._powers = np.append(np.uint64(1), np.full(capacity, _HASH_BASE).cumprod())
        self._sums = np.zeros(capacity + 1, np.uint64)
        self._unbroken = np.empty((3, 0), np.int64)

    def append(self, words: np.ndarray) -> None:
        """Append words and record any runs they terminate."""
        old_size = self._size
        new_size = self._size + len(words)
        self._words[old_size:new_size], self._size = words, new_size
        terms = mix64(words.astype(np.uint64)) * self._powers[old_size:new_size]
        self._sums[old_size + 1 : new_size + 1] = self._sums[old_size] + terms.cumsum()

        lengths = [
            1 << level for level in range((self._max_period + 1).bit_length() - 1)
        ]
        matches = np.hstack(
            [self._unbroken, *(self._caught(length, old_size) for length in lengths)]
        )
        start, end, period = matches
        start -= self._reach(start, period, room=start, forwards=False)
        end += self._reach(end, period, room=new_size - period - end, forwards=True)
        is_terminated = end + period < new_size
        self._unbroken = np.unique(matches[:, ~is_terminated], axis=1)
        candidates = matches[:, is_terminated & self._is_run(start, end, period)]
        for match in candidates[:, candidates[2].argsort()].T.tolist():
            self._confirm(*match)

    def _caught(self, length: int, old_size: int) -> np.ndarray:
        """Find blocks of `length` words that recur in a suffix ending after `old_size`, merging adjacent matches."""
        keys = [np.empty(0, np.int64)]
        last = self._size - length
        for min_period in (2 * length - 1, 3 * length - 1):
            first = max(old_size - length + 1, min_period)
            if first <= last:
                block_offset = (first - min_period) % length
                leading_words = self._words[
                    first - min_period - block_offset : last - min_period + 1 : length
                ]
                expected = leading_words.repeat(length)[block_offset:][
                    : last + 1 - first
                ]
                suffix_start = first + np.flatnonzero(
                    self._words[first : last + 1] == expected
                )
                block_start = (suffix_start - min_period) // length * length
                period = suffix_start - block_start
                keys.append(
                    (period << 32 | block_start)[
                        self._recurs(block_start, length, period)
                    ]
                )
        keys = np.sort(np.concatenate(keys))
        first_keys = keys[np.diff(keys, prepend=0) != length]
        last_keys = keys[np.diff(keys, append=0) != length]
        return np.array(
            [
                first_keys & 0xFFFFFFFF,
                (last_keys & 0xFFFFFFFF) + length,
                first_keys >> 32,
            ]
        )

    def _recurs(
        self, start: np.ndarray, length: np.ndarray | int, period: np.ndarray
    ) -> np.ndarray:
        sums, shifted = self._sums, start + period
        return (sums[start + length] - sums[start]) * self._powers[period] == sums[
            shifted + length
        ] - sums[shifted]

    def _reach(
        self, boundary: np.ndarray, period: np.ndarray, room: np.ndarray, forwards: bool
    ) -> np.ndarray:
        """Return how far each match extends past `boundary`. Strides double on a match and halve on a mismatch."""
        extension = np.zeros_like(boundary)
        stride = np.ones_like(boundary)
        active = np.arange(len(boundary))
        while len(active):
            stride = np.minimum(stride, room[active] - extension[active])
            start = boundary[active] + (
                extension[active] if forwards else -extension[active] - stride
            )
            is_match = self._recurs(start, stride, period[active])
            extension[active] += stride * is_match
            stride = np.where(is_match, 2 * stride, stride // 2)
            active = active[stride > 0]
            stride = stride[stride > 0]
        return extension

    def _is_run(self, start, end, period):
        return (end + period - start >= self._min_words) & (
            end - start >= (self._repeats - 1) * period
        )

    def _confirm(self, start: int, end: int, period: int) -> None:
        """Verify a match word by word and record its runs. Keep the smallest period, since its multiples also match."""
        if self.runs.get((start, end + period), period + 1) <= period:
            return
        mismatches = start + np.flatnonzero(
            self._words[start:end] != self._words[start + period : end + period]
        )
        for left, right in pairwise([start - 1, *mismatches.tolist(), end]):
            if self._is_run(left + 1, right, period):
                span = (left + 1, right + period)
                self.runs[span] = min(period, self.runs.get(span, period))


def _collapse_batch(texts: pa.Array, repeats: int, min_words: int) -> pa.Array:
    words = WordBatch(texts)
    word_bytes = to_binary_array(
        words.data[~is_space(words.data)], sizes_to_offsets(words.ends - words.starts)
    )
    # Append a unique sentinel to each text so that no square can cross a text boundary.
    text_ids = np.arange(len(texts))
    stream = np.insert(
        word_bytes.dictionary_encode().indices.to_numpy(),
        words.bounds[1:],
        -1 - text_ids,
    )
    detector = OnlineRunDetector(
        len(stream), int(words.counts.max()) // repeats, repeats, min_words
    )
    for first in range(0, len(stream), WORDS_PER_BATCH):
        detector.append(stream[first : first + WORDS_PER_BATCH])

    sorted_runs = sorted(
        (start, period, end) for (start, end), period in detector.runs.items()
    )
    start, period, end = np.array(sorted_runs, np.int64).reshape(-1, 3).T
    row_idx = np.searchsorted(words.bounds[1:] + text_ids, start)
    start, end = start - row_idx, end - row_idx
    is_dropped_word = np.zeros(len(words), bool)
    is_dropped_byte = np.zeros(len(words.data), bool)
    for first, stop in zip((start + period).tolist(), end.tolist()):
        is_dropped_word[first:stop] = is_dropped_byte[
            words.ends[first - 1] : words.ends[stop - 1]
        ] = True
    collapsed = to_binary_array(
        words.data[~is_dropped_byte],
        words.byte_bounds
        - np.flatnonzero(is_dropped_byte).searchsorted(words.byte_bounds),
    )
    runs = pa.StructArray.from_arrays(
        [start - words.bounds[row_idx], end - start, period],
        ["start", "length", "period"],
    )
    fields = {
        "text": pc.if_else(texts.is_valid(), collapsed.cast(pa.string()), None),
        "n_words": words.counts,
        "n_dropped": np.diff(
            np.flatnonzero(is_dropped_word).searchsorted(words.bounds)
        ),
        "runs": pa.ListArray.from_arrays(
            row_idx.searchsorted(np.arange(len(texts) + 1)).astype(np.int32), runs
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))
