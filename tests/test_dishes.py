"""Test dish queries that have no SQL statement against brute-force results on edge-case and generated data."""

import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from platewise.placement import BROADCAST_SETTING
from platewise.plans import dishes, rankings
from tests import brute_force
from tests.brute_force import contains_term
from tests.support import assert_same_rows, collect_rows, run_sql, read_table_rows


@pytest.fixture
def terms(data_dir):
    """Map each dish to its normalized terms, preserving the order of the dish dictionary."""
    return brute_force.normalize_keywords(
        sorted(read_table_rows(data_dir, "food_keywords"), key=lambda row: row[1])
    )


def test_substring_false_positives(spark, data_dir, terms):
    texts = [row[3] for row in read_table_rows(data_dir, "reviews")]
    expected = []
    for food, food_terms in terms.items():
        for term in food_terms:
            n_substring, n_whole_word = (
                sum(contains_term(text, term, whole_words) for text in texts)
                for whole_words in (False, True)
            )
            expected.append(
                (
                    food,
                    term,
                    n_substring,
                    n_whole_word,
                    1 - n_whole_word / n_substring if n_substring else None,
                )
            )
    assert_same_rows(dishes.substring_false_hits(spark, data_dir), expected)


def test_suggestions(spark, data_dir, terms):
    unresolved_counts = Counter(
        text
        for _, text, food, _ in collect_rows(run_sql(data_dir, "resolve_food_queries"))
        if food is None
    )
    spellings = [
        (food, spelling)
        for food, food_terms in terms.items()
        for spelling in food_terms | {food}
    ]
    expected = []
    for text, n in unresolved_counts.items():
        distances = [
            (food, brute_force.edit_distance(text, spelling))
            for food, spelling in spellings
        ]
        best_match = min(
            (pair for pair in distances if pair[1] <= 2),
            key=lambda pair: pair[1],
            default=(None, None),
        )
        expected.append((text, n, *best_match))
    assert_same_rows(dishes.suggest_foods(spark, data_dir), expected)


def test_sentence_sentiment(spark, data_dir, terms):
    lexicon = dict(read_table_rows(data_dir, "valence_lexicon"))
    roles = dict(read_table_rows(data_dir, "rule_words"))
    scores_by_key = defaultdict(list)
    for review_id, restaurant, _, text, _ in read_table_rows(data_dir, "reviews"):
        for sentence in re.sub(
            f"([.!?])[{brute_force.WHITE_SPACE}]", "\\1\n", text or ""
        ).split("\n"):
            for food, food_terms in terms.items():
                if restaurant is not None and any(
                    contains_term(sentence, term) for term in food_terms
                ):
                    scores_by_key[food, restaurant].append(
                        (review_id, brute_force.valence_score(sentence, lexicon, roles))
                    )

    expected = []
    for key, sentence_scores in scores_by_key.items():
        review_ids, scores = zip(*sentence_scores)
        label_counts = sum(score >= 0.05 for score in scores), sum(
            score <= -0.05 for score in scores
        )
        expected.append(
            (*key, len(scores), len(set(review_ids)), fmean(scores), *label_counts)
        )
    assert_same_rows(rankings.food_sentence_sentiment(spark, data_dir), expected)


def test_queries_resolve_by_match_tier_then_dish_order(sample):
    resolved = {
        row.normalized: (row.food, row.tier)
        for row in sample.resolved_queries().collect()
    }
    assert resolved["kale salad"] == ("kale salad", 1)
    assert resolved["kale"] == ("ale", 2)
    assert resolved["soups"] == ("soup", 3)
    assert resolved[".*"] == (None, None)


def test_query_resolution_matches_duckdb_when_dictionary_exceeds_broadcast_limit(
    spark, settings, sample_dir
):
    with settings({BROADCAST_SETTING: 2}):
        assert_same_rows(
            dishes.resolve_food_queries(spark, sample_dir),
            run_sql(sample_dir, "resolve_food_queries"),
        )


@pytest.mark.parametrize(
    ("food", "label", "ids"),
    [("ale", None, [2, 7, 12]), ("ale", "Neutral", [7]), ("sushi", None, [])],
)
def test_filters_reviews_by_dish_and_label(spark, sample_dir, food, label, ids):
    assert (
        sorted(
            row.review_id
            for row in dishes.reviews_for_one_food(
                spark, sample_dir, food, label
            ).collect()
        )
        == ids
    )
