"""Batch implementations of the tokenizers defined in `platewise.functions.text`.

Tokens never span whitespace, so each distinct whitespace-delimited segment is tokenized only once per batch.
Spark handles lowercasing and character classification, so that results depend on a single Unicode version. It also
tokenizes texts that are not valid UTF-8, which Python cannot decode.
"""

import re
import sys
import zlib
from collections.abc import Callable
from functools import cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, is_valid_utf8, lower, regexp_replace, when

from platewise.functions.batches import TokenBatch, sent_whole
from platewise.functions.text import (
    ASCII_SUBSTITUTES,
    ASCII_TOKEN,
    alphabetic_tokens,
    null_to_empty,
    pieces,
    tokenize,
)

Tokenizer = Callable[[Column], Column]
_TOKEN = re.compile(ASCII_TOKEN)
_VISIBLE_RUN = re.compile("[^ ]+")
_SURROGATES = range(0xD800, 0xE000)


def prepare_batch_tokenizer(
    text: Column, tokenizer: Tokenizer
) -> tuple[list[Column], Callable[..., TokenBatch]]:
    """Return the input columns for an Arrow UDF and a function that converts them to a `TokenBatch` inside it."""
    split_fn = {
        tokenize: _tokenize,
        alphabetic_tokens: _alphabetic_tokens,
        pieces: _split_pieces,
    }.get(tokenizer)
    if split_fn is None:
        return [tokenizer(text)], TokenBatch
    compressed_table = _compressed_translation_table()

    def tokenize_batch(texts: pa.Array, jvm_tokens: pa.Array) -> TokenBatch:
        valid_texts = pc.if_else(
            pc.equal(jvm_tokens.value_lengths(), 0), texts.fill_null(""), ""
        )
        segments = TokenBatch(pc.ascii_split_whitespace(valid_texts))
        dtype = pa.list_(pa.string())
        distinct = segments.spellings.to_numpy(zero_copy_only=False)
        ascii_table = zlib.decompress(compressed_table)
        tokens = pa.array(
            [split_fn(segment, ascii_table) for segment in distinct], dtype
        )
        batch = TokenBatch(pa.concat_arrays([tokens, jvm_tokens.cast(dtype)]))
        rows = np.arange(segments.rows + 1)
        batch.chain(
            np.insert(segments.which, segments.bounds[1:], len(tokens) + rows[:-1]),
            segments.bounds + rows,
        )
        return batch

    is_valid = is_valid_utf8(text)
    # Spark deduplicates identical arguments, so all UDFs in a pass share one lowercased text (always valid UTF-8).
    input_text = (
        when(is_valid, text) if tokenizer is pieces else lower(null_to_empty(text))
    )
    # Spark is much slower to transfer long runs of null arrays than empty ones.
    return [
        input_text,
        when(is_valid, array()).otherwise(tokenizer(text)),
    ], tokenize_batch


@cache
def _compressed_translation_table() -> bytes:
    """Build a compressed `str.translate` table mapping each character to an ASCII one Spark's regexes treat alike."""
    code_points = np.r_[
        128 : _SURROGATES.start, _SURROGATES.stop : sys.maxunicode + 1
    ].astype("<u4")
    chars_df = SparkSession.active().createDataFrame(
        pa.table({"text": [code_points.tobytes().decode("utf-32-le")]})
    )
    class_cols = [
        regexp_replace("text", f"[^{char_class}]++", "")
        for char_class in ASCII_SUBSTITUTES.values()
    ]
    table = np.append(
        np.arange(128), np.full(sys.maxunicode + 1 - 128, ord("#"))
    ).astype(np.uint8)
    for substitute, chars in zip(
        ASCII_SUBSTITUTES, chars_df.select(*class_cols).first()
    ):
        table[np.frombuffer(chars.encode("utf-32-le"), "<u4")] = ord(substitute)
    return zlib.compress(table.tobytes())


@sent_whole
def _tokenize(stretch: str, stand_ins: bytes) -> list[str]:
    if stretch.isascii():
        return [stretch] if stretch.isalnum() else _TOKEN.findall(stretch)
    return [
        stretch[slice(*match.span())]
        for match in _TOKEN.finditer(stretch.translate(stand_ins))
        if match[0] != " "
    ]


@sent_whole
def _alphabetic_tokens(stretch: str, stand_ins: bytes) -> list[str]:
    if stretch.isascii():
        return (
            [stretch]
            if stretch.isalpha()
            else list(filter(str.isalpha, _TOKEN.findall(stretch)))
        )
    matches = _TOKEN.finditer(stretch.translate(stand_ins))
    return [stretch[slice(*match.span())] for match in matches if match[0].isalpha()]


@sent_whole
def _split_pieces(stretch: str, stand_ins: bytes) -> list[str]:
    if not stretch.isascii() and " " in (ascii_text := stretch.translate(stand_ins)):
        segments = (
            stretch[slice(*match.span())] for match in _VISIBLE_RUN.finditer(ascii_text)
        )
        return [
            token for segment in segments for token in _split_pieces(segment, stand_ins)
        ]
    stripped = stretch.strip(punctuation)
    return [stripped] if len(stripped) > 1 else [stretch] if len(stretch) > 1 else []
