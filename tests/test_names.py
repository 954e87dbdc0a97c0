"""Tests for restaurant name canonicalization. The names are fictional."""

import pytest

from platewise.corpus import Corpus
from platewise.jobs.naming import COUNTS, MAPPING, UNIFIED, unify_names
from platewise.placement import BROADCAST_SETTING
from tests.support import (
    assert_same_rows,
    append_input_files,
    stop_before_publishing,
    utc,
)

CAFE, DECOMPOSED = "Caf\xe9 Elm", "Café Elm"
# (review ID, raw restaurant name, rating, expected canonical name)
NAME_CASES = [
    (1, "CAF\xc9 ELM", 1, CAFE),
    (2, CAFE, 10, CAFE),
    (3, f"　{DECOMPOSED}\n", None, CAFE),
    (4, "Cafe Elm", None, "Cafe Elm"),
    (7, "Oak Inn", 2, "oak inn"),
    (5, "oak \xa0\tinn", 4, "oak inn"),
    (8, "Oak-Inn", 3, "Oak-Inn"),
    (9, "Oak-Inn", 4, "Oak-Inn"),
    (10, None, 5, None),
    (11, "", 5, None),
    (12, " \xa0", 5, None),
]


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_spelling_variants_map_to_most_frequent_normalized_name(
    spark, settings, tmp_path, broadcast_rows
):
    common_fields = ("Fine.", utc("2024-01-01"))
    corpus = Corpus(
        spark,
        append_input_files(
            tmp_path, reviews=[(*row[:3], *common_fields) for row in NAME_CASES]
        ),
    )
    with settings({BROADCAST_SETTING: broadcast_rows}):
        output = unify_names(corpus, tmp_path / "out")
    expected_mapping = [
        *((row[1], CAFE, 1, 3, 3, 5.5) for row in NAME_CASES[:3]),
        ("Cafe Elm", "Cafe Elm", 1, 1, 1, None),
        *((row[1], "oak inn", 1, 2, 2, 3.0) for row in NAME_CASES[4:6]),
        ("Oak-Inn", "Oak-Inn", 2, 1, 2, 3.5),
    ]
    assert_same_rows(output.read(MAPPING), expected_mapping)
    assert_same_rows(
        output.read(UNIFIED),
        [
            (review_id, name, rating, *common_fields)
            for review_id, _, rating, name in NAME_CASES
        ],
    )
    assert_same_rows(output.read(COUNTS), [(11, 4, 3)])


def test_unify_names_is_idempotent_after_interrupted_run(
    spark, small, small_dir, tmp_path
):
    first_output = unify_names(small, tmp_path)
    unified_df = first_output.read(UNIFIED)
    counts = first_output.read(COUNTS).first()
    assert counts.renamed > 0 and counts.reviews == small.reviews.count()
    with stop_before_publishing():
        unify_names(Corpus(spark, small_dir, reviews=unified_df), tmp_path)
    second_output = unify_names(Corpus(spark, small_dir, reviews=unified_df), tmp_path)
    assert_same_rows(second_output.read(UNIFIED), unified_df)
    assert_same_rows(second_output.read(COUNTS), [(counts.reviews, 0, counts.nameless)])
