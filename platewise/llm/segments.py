"""Tokenise a corpus by encoding each distinct word once and caching the result."""

import os
import string
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewise.llm.texts import (
    to_binary_array,
    sizes_to_offsets,
    is_space,
    concat_ranges,
    to_utf8_buffers,
)

TOKEN_DTYPE = np.dtype("<u4")
MAX_REMEMBERED_BYTES = 64 << 20

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*,.:;?'))
# Flags the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_MULTIBYTE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_ENCODED_SCHEMA = pa.schema({"segment": pa.binary(), "ids": pa.list_(pa.uint32())})


def read_tokenizer(path: str) -> str:
    """Return the contents of a tokenizer file. Relative paths are resolved against `TOKENIZER_DIR`."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


def is_one_segment(text: str) -> bool:
    return len(_find_segment_boundaries(*to_utf8_buffers(pa.array([text])))) <= 2


class SegmentEncoder:
    """Splits texts at word ends and encodes each distinct segment once.

    Results are exact for any tokenizer whose tokens never span from a word into the following whitespace, or from a
    letter into punctuation. Token ids for a few million segments are cached across calls; when the cache is full,
    entries not used by the latest call are evicted.
    """

    def __init__(self, encode_each: Callable[[list[str]], Iterable[list[int]]]):
        self._encode_each = encode_each
        self._known = _ENCODED_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Null texts are treated as empty."""
        data, text_offsets = to_utf8_buffers(texts)
        boundaries = _find_segment_boundaries(data, text_offsets)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._look_up(segments.dictionary)
        token_offsets = encoded.offsets.to_numpy()
        indices = segments.indices.to_numpy()
        sizes = np.diff(token_offsets)[indices]
        ids = encoded.values.to_numpy().astype(TOKEN_DTYPE, copy=False)[
            concat_ranges(token_offsets[indices], sizes)
        ]
        # Workers are reused across tasks, and Arrow would otherwise retain the memory allocated for its hash tables.
        pa.default_memory_pool().release_unused()
        return ids, sizes_to_offsets(sizes)[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, distinct_segments: pa.Array) -> pa.ListArray:
        cache_hits = self._known.filter(
            pc.is_in(self._known["segment"], distinct_segments)
        )
        cache_misses = distinct_segments.filter(
            pc.invert(pc.is_in(distinct_segments, cache_hits["segment"]))
        )
        ids = self._encode_each(
            cache_misses.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        new_entries = pa.table(
            [cache_misses, pa.array(ids, _ENCODED_SCHEMA.field("ids").type)],
            schema=_ENCODED_SCHEMA,
        )
        batch_entries = pa.concat_tables([cache_hits, new_entries]).combine_chunks()
        if len(new_entries):
            is_full = self._known.nbytes > MAX_REMEMBERED_BYTES
            self._known = (
                batch_entries
                if is_full
                else pa.concat_tables([self._known, new_entries]).combine_chunks()
            )
        return (
            batch_entries["ids"]
            .combine_chunks()
            .take(pc.index_in(distinct_segments, batch_entries["segment"]))
        )


def _find_segment_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the segment boundaries.

    Splits at each text offset, at punctuation after a letter, and at ASCII whitespace after a character that is
    definitely not whitespace.
    """
    is_whitespace = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] > is_whitespace[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte[_MAY_BE_MULTIBYTE_SPACE[data[after_multibyte - 2]]]] = (
        False
    )
    punctuation_idx = np.flatnonzero(_IS_PUNCTUATION.take(data))
    is_boundary[punctuation_idx] = _IS_LETTER[data[punctuation_idx - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
