"""Test that workers tokenize long reviews in slices of bounded size. The reviews are synthetic."""

import pyarrow as pa
import pytest

from platewise.functions import batches
from platewise.plans.catalog import QUERIES
from tests import samples
from tests.support import assert_same_rows, append_input_files, collect_rows

SLICE_BYTES = 4000
JOBS_READING_REVIEWS = [
    "rank_restaurants",
    "blend_sensitivity",
    "recommend_with_starter_lists",
    "compare_models_paired",
    "refresh_scorecards",
]


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    sentences = [
        "The pot pie was BAD, not good! ",
        "Kale and pie at the café. ",
        "Very good pot pies, great. ",
    ]
    reviews = [
        (i, f"Diner {i % 4}", 1 + i % 3 * 2, sentences[i % 3] * (40 + i))
        for i in range(60)
    ]
    return append_input_files(
        tmp_path_factory.mktemp("long"),
        **samples.WORD_LISTS,
        **samples.ROWS_BY_TABLE | {"reviews": reviews},
    )


def test_slices_preserve_row_boundaries_and_order(monkeypatch):
    monkeypatch.setattr(batches, "MAX_SLICE_BYTES", 100)
    texts = pa.array([None, "", *("x" * size for size in (5, 60, 60, 500, 7, 8))])
    assert all(
        len(chunk) == 1 or chunk.nbytes <= 100 for (chunk,) in batches.slices(texts)
    )
    for batch in (texts, texts[:0]):
        assert batches.by_slices(lambda chunk: chunk, batch) == batch


@pytest.mark.parametrize("name", JOBS_READING_REVIEWS)
def test_long_reviews_are_tokenized_in_slices_without_changing_results(
    spark, long_dir, monkeypatch, name
):
    expected = collect_rows(QUERIES[name](spark, long_dir))
    original_init = batches.TokenBatch.__init__
    max_tokens = SLICE_BYTES // 3

    def init_with_token_limit(self: batches.TokenBatch, token_lists: pa.Array) -> None:
        if len(token_lists.flatten()) > max_tokens:
            raise MemoryError("too many tokens at once")
        original_init(self, token_lists)

    monkeypatch.setattr(batches, "MAX_SLICE_BYTES", SLICE_BYTES)
    monkeypatch.setattr(batches.TokenBatch, "__init__", init_with_token_limit)
    assert expected
    assert_same_rows(QUERIES[name](spark, long_dir), expected)
