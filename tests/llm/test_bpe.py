import json
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platewise.llm import bpe, queries, segments
from platewise.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from platewise.llm.segments import read_tokenizer
from platewise.placement import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    assert_conflicting_columns_preserved,
    digest,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(read_tokenizer(BYTE_TOKENIZER))


def encode_with_reference(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_tokenizer(codec, reference, texts):
    ids, offsets = codec.segments.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_with_reference(reference, text) for text in texts
    ]
    assert codec.decode(ids, offsets).to_pylist() == [text or "" for text in texts]


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=5))
def test_arbitrary_text_matches_reference(codec, library, texts):
    assert_matches_reference_tokenizer(codec, library, texts)


def test_long_words_and_repeated_characters_match_reference(codec, library):
    rng = random.Random(0)
    texts = [
        unit * size
        for unit in ("a", "-", "=", "0", "\n", " ", "ab", "…")
        for size in (*range(1, 70), 20_001)
    ]
    assert_matches_reference_tokenizer(
        codec, library, [*texts, "".join(rng.choices("etaoinsh", k=200_000))]
    )


def test_overlapping_and_unreachable_merges_match_reference():
    config = json.loads(read_tokenizer(BYTE_TOKENIZER))
    merges = [
        ["b", "c"],
        ["a", "b"],
        ["ab", "c"],
        ["a", "a"],
        ["aa", "a"],
        ["aa", "aa"],
        ["c", "aa"],
        ["bc", "ab"],
    ]
    alphabet = [token for token in config["model"]["vocab"] if len(token) == 1]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*map("".join, merges), *alphabet])
    }
    config |= {
        "added_tokens": [],
        "model": config["model"] | {"vocab": vocabulary, "merges": merges},
    }
    texts = ["".join(word) for size in range(8) for word in product("abc", repeat=size)]
    assert_matches_reference_tokenizer(
        bpe.Codec(json.dumps(config)), Tokenizer.from_str(json.dumps(config)), texts
    )


def test_segment_cache_eviction_does_not_change_output(codec, library, monkeypatch):
    monkeypatch.setattr(segments, "MAX_REMEMBERED_BYTES", 2)
    for texts in (["one two three"], ["three two four"], ["one five two"]):
        assert_matches_reference_tokenizer(codec, library, texts)


def test_edge_case_rows_round_trip(spark, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a<|endoftext|>b"), (3, "one")]
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, rows), "ids"), BYTE_TOKENIZER
    )
    assert_same_rows(
        encoded_df.select("doc_id", "ids"),
        [(doc_id, encode_with_reference(library, text)) for doc_id, text in rows],
    )
    decoded_df = bpe.decode(encoded_df, BYTE_TOKENIZER)
    assert_same_rows(
        decoded_df.select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert_conflicting_columns_preserved(decoded_df)


def test_decode_handles_null_invalid_and_truncated_ids(spark, library):
    truncated_ids = encode_with_reference(library, "\U0001f355")[:-1]
    df = create_local_df(
        spark,
        [(None,), ([],), ([64, None, -1, 99_999, 65],), (truncated_ids,)],
        "ids array<int>",
    )
    assert_same_rows(
        bpe.decode(df, BYTE_TOKENIZER),
        [("",), ("",), ("ab",), (library.decode(truncated_ids),)],
    )


def test_empty_table(spark):
    assert bpe.round_trip(documents(spark, []), BYTE_TOKENIZER).count() == 0


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), WORD_TOKENIZER)


def test_query_matches_reference(spark, medium_dir, library):
    expected = []
    for doc_id, text in read_parquet_rows(medium_dir, "documents", "doc_id", "text"):
        ids = encode_with_reference(library, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), digest(np.array(ids, "<u4").tobytes()), digest(decoded))
        )
    assert_same_rows(queries.bpe_round_trip(spark, medium_dir), expected)
