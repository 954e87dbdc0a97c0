"""Test that batch tokenization matches Spark's tokenization exactly. The fuzzed texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from platewise.functions.splitting import prepare_batch_tokenizer
from platewise.functions.text import alphabetic_tokens, pieces, tokenize
from platewise.placement import create_local_df

TEXT_FRAGMENTS = [
    *"pie Good A n t s 7 n't N'T 's 'm 'd 'll 're 've :) - ' / . , !".split(),
    *"    \n",
]


@pytest.mark.parametrize("tokenizer", [tokenize, alphabetic_tokens, pieces])
def test_ascii_texts_use_fast_path_and_match_spark_tokens(spark, tokenizer):
    rng = random.Random(3)
    fragments = [*TEXT_FRAGMENTS * 20, *map(chr, range(128)), *"éİ’ \u0085👍"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(16))).encode()
        for _ in range(20_000)
    ]
    df = create_local_df(
        spark, zip([None, b"not \x80 valid", b"a\xff", *texts]), "review binary"
    )
    text_col = col("review").cast("string")
    input_cols, tokenize_batch = prepare_batch_tokenizer(text_col, tokenizer)
    arrow_table = (
        df.select(tokenizer(text_col), *input_cols)
        .toDF("expected", "ascii", "other")
        .toArrow()
    )
    assert sum(map(bool, arrow_table["other"].to_pylist())) < len(texts) / 5
    for batch in [*arrow_table.to_batches(777), arrow_table.to_batches(1)[0]]:
        tokens = tokenize_batch(batch["ascii"], batch["other"])
        actual = tokens.lists(
            np.arange(len(tokens.which)), tokens.spellings.take(tokens.which)
        )
        assert actual.to_pylist() == batch["expected"].to_pylist()


@pytest.mark.parametrize("tokenizer", [tokenize, alphabetic_tokens, pieces])
def test_unicode_texts_use_fast_path_and_match_spark_tokens(spark, tokenizer):
    rng = random.Random(4)
    edge_case_chars = "éİΣßǅ’…²٣борщ寿👍\u0301\u00a0\u0085\u2028\u3000\u200b\x1c\u212a\u0870\U00010400\U0001d7ce\U00031350"
    fragments = [*TEXT_FRAGMENTS * 2, *edge_case_chars]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(20_000)
    ]
    code_points = [*range(128, 0x3400), *range(0xE000, 0x110000, 97)]
    texts += [
        f"a{char}b {char}'s !{char}{char}. isn't{char}"
        for char in map(chr, code_points)
    ]
    input_cols, tokenize_batch = prepare_batch_tokenizer(col("review"), tokenizer)
    df = create_local_df(spark, zip(texts), "review string").select(
        tokenizer(col("review")), *input_cols
    )
    for batch in df.toDF("expected", "valid", "other").toArrow().to_batches():
        assert not any(batch["other"].to_pylist())
        tokens = tokenize_batch(batch["valid"], batch["other"])
        actual = tokens.lists(
            np.arange(len(tokens.which)), tokens.spellings.take(tokens.which)
        )
        assert actual.to_pylist() == batch["expected"].to_pylist()
