"""Helpers for building small test corpora. All texts are synthetic."""

import random
from hashlib import sha256

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from platewise.placement import create_local_df
from tests.support import collect_rows

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "block",
    "order",
    "slice",
    "count",
    "rank",
    "part",
    "source",
    "extra_0",
    "found",
    "a.b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï çödé \U0001f355 中文 no\xa0break here",
    "x" * 70_000,
    "nul\x00 nul",
]
# Tokenizer edge cases: whitespace variants, clitics, accents and special tokens.
_EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　'sééΣİ1.’",
    " the",
    "'ll",
    "a!",
    "<|endoftext|>",
    "<|",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


def documents(spark, rows: list[tuple], num_partitions: int = 3) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(f"own {name}").alias(name)
            for name in [*CONFLICTING_COLUMNS, *extra_columns]
        ),
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    table = result_df.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    for name in CONFLICTING_COLUMNS:
        assert set(table[name].to_pylist()) == {f"own {name}"}


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def mutate_words(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of the words with random substitutions, deletions and insertions."""
    result = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(result))
        result[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 2)
        )
    return result
