"""Byte-level BPE over a corpus, with a backtracking encoder and a table-driven decoder.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the BPE encoding of its own bytes
(Berglund and van der Merwe, 2023). Merges therefore need not be replayed: the encoder takes the longest matching token,
accepts it if it is compatible with the previous token, and otherwise tries shorter ones and backtracks. Each position
is abandoned at most once, so encoding time is linear in the length of a word.
"""

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers.pre_tokenizers import ByteLevel

from platewise.llm.segments import SegmentEncoder, is_one_segment, read_tokenizer
from platewise.llm.tables import PassthroughColumns, add_package_to_workers, valid_text
from platewise.llm.texts import (
    to_binary_array,
    sizes_to_offsets,
    in_chunks,
    concat_ranges,
)

BYTES = 256
_NO_TOKEN = -1
_DECODED_ROWS = 256


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace `text` with token `ids`, matching the output of the tokenizers library without adding special tokens.

    Special tokens that appear in the text are encoded as such. Null text is treated as empty and yields no ids; text
    is never truncated. Rows are encoded independently, so duplicates are kept and an empty input gives no rows. Other
    columns pass through unchanged, including nulls, unless their name collides with an output column.
    """

    def encode_chunk(codec: Codec, chunk: pa.RecordBatch) -> list[pa.Array]:
        ids, offsets = codec.segments.encode(chunk["text"])
        return [pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))]

    return _replace(
        docs, tokenizer_file, valid_text(), in_chunks, encode_chunk, "ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace `ids` with the decoded `text`, including special tokens.

    A null list is treated as empty. Null and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD. Rows
    and other columns are handled as in `encode`.
    """

    def chunk_by_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.slice(start, _DECODED_ROWS)
            for batch in batches
            for start in range(0, len(batch), _DECODED_ROWS)
        )

    def decode_chunk(codec: Codec, chunk: pa.RecordBatch) -> list[pa.Array]:
        sizes = pc.list_value_length(chunk["ids"]).fill_null(0).to_numpy()
        return [
            codec.decode(
                chunk["ids"].flatten().fill_null(_NO_TOKEN).to_numpy(),
                sizes_to_offsets(sizes),
            )
        ]

    ids = col("ids").cast("array<long>").alias("ids")
    return _replace(
        encoded, tokenizer_file, ids, chunk_by_rows, decode_chunk, "text string"
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Run `encode` and `decode` in a single pass, to verify that a corpus is tokenized losslessly.

    `text` is replaced with `packed_ids` (little-endian unsigned 32-bit integers) and `decoded`.
    """

    def round_trip_chunk(codec: Codec, chunk: pa.RecordBatch) -> list[pa.Array]:
        ids, offsets = codec.segments.encode(chunk["text"])
        return [to_binary_array(ids, offsets), codec.decode(ids, offsets)]

    return _replace(
        docs,
        tokenizer_file,
        valid_text(),
        in_chunks,
        round_trip_chunk,
        "packed_ids binary, decoded string",
    )


def _replace(
    df: DataFrame,
    tokenizer_file: str,
    input_col: Column,
    split_batches: Callable,
    transform: Callable,
    output_ddl: str,
) -> DataFrame:
    """Replace `input_col` with the columns that `transform` returns for each chunk."""
    definition = read_tokenizer(tokenizer_file)
    _require_plain_byte_level(json.loads(definition))
    output_schema = StructType.fromDDL(output_ddl)
    passthrough = PassthroughColumns(
        df, *df.select(input_col).columns, *output_schema.names
    )
    passthrough_cols = list(passthrough.names)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield pa.record_batch(
                chunk.columns[1:] + transform(_get_codec(definition), chunk),
                passthrough_cols + output_schema.names,
            )

    add_package_to_workers(df.sparkSession)
    input_df = df.select(input_col, *passthrough.stowed())
    return input_df.mapInArrow(
        process_batches, StructType([*input_df.schema[1:], *output_schema])
    ).select(*passthrough.restored(), *output_schema.names)


def _require_plain_byte_level(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and not any(
            map(
                model.get,
                [
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ],
            )
        )
        and not tokenizer["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            added["lstrip"]
            or added["rstrip"]
            or added["single_word"]
            or not is_one_segment(added["content"])
            for added in tokenizer["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )


class Codec:
    """Encoder and decoder for one tokenizer. Tokens are indexed by rank: the 256 bytes, then the merges in order."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        vocabulary = tokenizer["model"]["vocab"]
        alphabet = _byte_alphabet()
        self._special = {
            added["content"]: added["id"] for added in tokenizer["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})")
        self._splitter = ByteLevel(add_prefix_space=False)
        self.segments = SegmentEncoder(lambda texts: map(self.encode, texts))

        ranks = {char: byte for byte, char in enumerate(alphabet)}
        self._merged: dict[tuple[int, int], int] = {}
        self._halves: list[tuple[int, int]] = [(_NO_TOKEN, _NO_TOKEN)] * BYTES
        for merge in tokenizer["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            # Skip unreachable merges: if a pair is never adjacent, its merged token must not be matched.
            if (
                left in ranks
                and right in ranks
                and self._compatible(ranks[left], ranks[right])
            ):
                self._merged[ranks[left], ranks[right]] = ranks[left + right] = len(
                    self._halves
                )
                self._halves.append((ranks[left], ranks[right]))
        self._ids = [vocabulary[token] for token in ranks]
        self._sizes = [len(token) for token in ranks]
        self._shorter = [
            next(
                (
                    ranks[token[:size]]
                    for size in range(len(token) - 1, 0, -1)
                    if token[:size] in ranks
                ),
                _NO_TOKEN,
            )
            for token in ranks
        ]
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in ranks.items():
            self._matcher.add_word(token, rank)
        self._matcher.make_automaton()

        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
        # Append an empty sentinel entry for unknown ids.
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._offsets = sizes_to_offsets(
            np.array([len(token) for token in token_bytes])
        )

    def encode(self, text: str) -> list[int]:
        ids = []
        for index, part in enumerate(self._around_special.split(text)):
            if index % 2:
                ids.append(self._special[part])
            else:
                for word, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._encode_word(word)
        return ids

    def decode(self, ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        """Decode flattened id lists into one string per row, gathering token bytes through the offset table."""
        unknown_id = len(self._offsets) - 2
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        starts = self._offsets[ids]
        sizes = self._offsets[ids + 1] - starts
        raw = to_binary_array(
            self._bytes[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[row_offsets],
        )
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in raw.to_pylist()], pa.string()
            )

    def _encode_word(self, word: str) -> list[int]:
        sizes, longest_prefix = self._sizes, self._shorter
        longest_match = [_NO_TOKEN] * (len(word) + 1)
        for end_index, token in self._matcher.iter(word):
            longest_match[end_index + 1 - sizes[token]] = token
        tokens, dead_end = [], bytearray(len(word) + 1)
        position, token = 0, longest_match[0]
        while position < len(word):
            if token == _NO_TOKEN:
                dead_end[position] = True
                position -= sizes[tokens[-1]]
                token = longest_prefix[tokens.pop()]
            elif dead_end[position + sizes[token]] or (
                tokens and not self._compatible(tokens[-1], token)
            ):
                token = longest_prefix[token]
            else:
                tokens.append(token)
                position += sizes[token]
                token = longest_match[position]
        return [self._ids[token] for token in tokens]

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of `left` and `right` as exactly these two tokens.

        Undoes their merges in reverse order. At each step, the pair at the boundary must not have a merge that takes
        priority over the one just undone. For merges of equal rank, the leftmost takes priority.
        """
        merge_ranks = self._merged
        merge_pairs = self._halves
        rank_limit = len(merge_pairs)
        while merge_ranks.get((left, right), rank_limit) >= rank_limit:
            if left < BYTES and right < BYTES:
                return True
            if left > right:
                rank_limit, left = left, merge_pairs[left][1]
            else:
                rank_limit = right + 1
                right = merge_pairs[right][0]
        return False


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character map of tokenizer files: visible Latin-1 as itself, other bytes from U+0100 up."""
    substitutes = map(chr, range(BYTES, 2 * BYTES))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        for byte in range(BYTES)
    ]


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    """Return the codec for a tokenizer definition, cached per worker process."""
    return Codec(definition)
