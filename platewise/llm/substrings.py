"""Cross-document passage deduplication using level-wise window doubling.

A word window can be a duplicate only if both of its halves are. All short windows are counted first, then only the
duplicates are extended to twice the length and recounted, until no candidates remain or the target length is reached.
The halves may overlap in the last step. Most of the corpus is pruned at the first level, where a window costs five
bytes. Only candidates that pass every level are shuffled with their full fingerprint and document ID.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from platewise.llm.blocks import (
    REQUEST_SCHEMA,
    Blocks,
    Routes,
    process_requests,
    process_frequency_requests,
    ask,
    build_frequency_requests,
    joined,
    build_loopback_message,
)
from platewise.llm.tables import PassthroughColumns, id_and_text
from platewise.llm.texts import (
    CHUNK_BYTES,
    WordBatch,
    to_binary_array,
    sizes_to_offsets,
    fingerprints,
    concat_ranges,
    runs,
)
from platewise.placement import Workspace, materialize

RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    first_length: int = 4,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and matched exactly, using 64-bit fingerprints of whole windows.
    Duplicates are detected on the original input, so the first document containing a passage keeps all its
    occurrences. `first_length` and `block_bytes` affect performance only.

    Every input row is returned with the remaining `text`, the original `n_words`, `n_removed`, and the `removed`
    word index ranges (zero-based, end exclusive). Each word is removed with its trailing whitespace; the rest of the
    text is unchanged. Other columns are preserved unless their names collide with an output column.

    Null text stays null and, like empty text, has no words. Texts are never truncated. Rows with the same ID are not
    deduplicated against each other. Rows with a null ID are left unchanged and excluded from matching. Empty input
    returns no rows.
    """
    if window < 1 or first_length < 1:
        raise ValueError("windows must have at least one word")
    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    passthrough = PassthroughColumns(docs, *result_schema.names)
    blocks = Blocks(
        docs.select(*id_and_text(), *passthrough.stowed()),
        Workspace(docs.sparkSession),
        block_bytes,
    )
    routes, level, answers = blocks.routes, None, None
    for length in doubling_lengths(first_length, window):
        prev_level = level
        level = _Level(length, is_last=length == window)
        requests_df = blocks.apply(
            partial(_request_candidate_windows, prev_level, level, routes),
            answers,
            REQUEST_SCHEMA,
        )
        responses_df = (
            process_requests(requests_df, routes, 8, _seen_earlier)
            if level.is_last
            else process_frequency_requests(requests_df, routes)
        )
        answers = materialize(responses_df)
        if level.is_last or answers.where("hits > 0").isEmpty():
            break
    schema = StructType(
        [*result_schema, *(blocks.rows.schema[name] for name in passthrough.names)]
    )
    deduplicated_df = blocks.apply(
        partial(_remove_duplicate_windows, level, list(passthrough.names)),
        answers,
        schema,
        *passthrough.names
    )
    return deduplicated_df.select(
        "doc_id", "text", *passthrough.restored(), *result_schema.names[2:]
    )


def doubling_lengths(first: int, last: int) -> list[int]:
    return [last] if first >= last else [first, *doubling_lengths(2 * first, last)]


@dataclass(frozen=True)
class _Level:
    length: int
    is_last: bool


class _Windows:
    """A block's candidate windows of one length. `which` maps each to its index in the `distinct` fingerprints."""

    def __init__(self, word_hashes: np.ndarray, is_start: np.ndarray, length: int):
        self.starts = np.flatnonzero(is_start)
        self.distinct, self.which = np.unique(
            fingerprints(word_hashes, self.starts, length), return_inverse=True
        )

    def owners(self, docs: pa.Table, words: WordBatch) -> np.ndarray:
        return np.repeat(docs["doc_id"].fill_null(0).to_numpy(), words.counts)[
            self.starts
        ]


def _decode_responses(
    word_hashes: np.ndarray, level: _Level, answers: pa.Table
) -> tuple[_Windows, np.ndarray]:
    """Rebuild a block's requested windows from its loopback message and return them with a mask of the hits."""
    start_bitmap, responses = (
        np.frombuffer(joined(part), np.uint8)
        for part in (answers["values"][:1], answers["values"][1:])
    )
    windows = _Windows(
        word_hashes, np.unpackbits(start_bitmap).view(bool), level.length
    )
    return windows, responses[windows.which] > 0


def _request_candidate_windows(
    shorter: _Level | None,
    level: _Level,
    routes: Routes,
    docs: pa.Table,
    answers: pa.Table | None,
) -> pa.Table:
    """Build requests for a block's windows whose halves are both duplicates, or for all windows at the first level."""
    words = WordBatch(docs["text"])
    word_hashes = words.hashes()
    is_start = np.zeros(len(words), bool)
    is_start[words.window_starts(level.length)] = True
    if shorter is None:
        is_start &= np.repeat(docs["doc_id"].is_valid().to_numpy(), words.counts)
    else:
        prev_windows, is_duplicate = _decode_responses(word_hashes, shorter, answers)
        offset = level.length - shorter.length
        is_duplicate_start = np.zeros(len(words) + offset, bool)
        is_duplicate_start[prev_windows.starts[is_duplicate]] = True
        is_start &= is_duplicate_start[:-offset] & is_duplicate_start[offset:]
    windows = _Windows(word_hashes, is_start, level.length)
    if level.is_last:
        min_doc_ids = _min_by_group(windows.owners(docs, words), windows.which)
        requests = ask(docs, routes, windows.distinct, np.uint64, min_doc_ids)
    else:
        requests = build_frequency_requests(
            docs, routes, windows.distinct, np.bincount(windows.which)
        )
    loopback_message = build_loopback_message(
        docs["block"][0].as_py(), routes, np.packbits(is_start).tobytes()
    )
    return pa.concat_tables([loopback_message, requests])


def _min_by_group(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    result = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(result, group, values)
    return result


def _seen_earlier(keys: bytes, first_owners: bytes) -> np.ndarray:
    _, group_ids = np.unique(np.frombuffer(keys, np.uint64), return_inverse=True)
    doc_ids = np.frombuffer(first_owners, np.int64)
    return (doc_ids > _min_by_group(doc_ids, group_ids)[group_ids]).view(np.uint8)


def _remove_duplicate_windows(
    level: _Level, carried: list[str], docs: pa.Table, answers: pa.Table
) -> pa.Table:
    """Remove a block's windows that also occur in a document with a smaller ID, in this block or another."""
    words = WordBatch(docs["text"])
    coverage_deltas = np.zeros(len(words) + 1, np.int32)
    if level.is_last:
        windows, seen_in_other_block = _decode_responses(words.hashes(), level, answers)
        doc_ids = windows.owners(docs, words)
        duplicate_starts = windows.starts[
            seen_in_other_block
            | (doc_ids > _min_by_group(doc_ids, windows.which)[windows.which])
        ]
        coverage_deltas[duplicate_starts] += 1
        coverage_deltas[duplicate_starts + level.length] -= 1
    starts, ends = runs(np.cumsum(coverage_deltas[:-1]) > 0, words.bounds)
    span_offsets = np.searchsorted(starts, words.bounds)
    row_indices = np.repeat(np.arange(len(docs)), np.diff(span_offsets))

    next_word_starts = np.append(words.starts, len(words.data))[ends]
    span_byte_lengths = (
        np.minimum(next_word_starts, words.byte_bounds[row_indices + 1])
        - words.starts[starts]
    )
    remaining_bytes = np.delete(
        words.data, concat_ranges(words.starts[starts], span_byte_lengths)
    )
    texts = to_binary_array(
        remaining_bytes,
        words.byte_bounds - sizes_to_offsets(span_byte_lengths)[span_offsets],
    ).cast(pa.string())
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[row_indices], ends - words.bounds[row_indices]],
        ["start", "end"],
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text": pc.if_else(docs["text"].is_valid(), texts, None),
            "n_words": words.counts,
            "n_removed": np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        }
        | {name: docs[name] for name in carried}
    )
