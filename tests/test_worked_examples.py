"""Test query results against hand-calculated values. The restaurants, reviews and searches are synthetic.

With the sample word lists, "good" has valence 0.4588 and polarity 0.6, "bad" has -0.4588 and -0.4, and "meh" has
valence -0.0516 but no polarity. There are no three-star reviews, and only the polarity model predicts Neutral.
"""

from datetime import date
from itertools import product

import pytest

from platewise.functions.labels import LABELS, NEGATIVE, NEUTRAL, POSITIVE
from platewise.plans.catalog import QUERIES
from tests.samples import WORD_LISTS
from tests.support import assert_same_rows, append_input_files, utc

ELM, OAK = "Elm Inn & Garden", "Oak Inn (Annex)"
REVIEWS = [
    (1, ELM, 5, "good pie", utc("2024-01-10")),
    (2, ELM, 4, "good pie ale", utc("2024-01-20")),
    (3, ELM, 1, "bad ale", utc("2024-02-10")),
    (4, OAK, 2, "good pie", utc("2024-01-15")),
    (5, OAK, 5, "good broth", utc("2024-03-15")),
    (6, OAK, None, "bad pie", None),
    (7, OAK, 1, "meh", utc("2024-03-20")),
]
FIRST, LAST = utc("2025-01-01"), utc("2025-01-02")
SEARCHES = [
    (1, 1, "pie", FIRST),
    (2, 2, "Pies ", FIRST),
    (3, 2, "sushi", FIRST),
    (3, 2, "sushi", FIRST),
    (4, None, "Sushi", LAST),
    (5, 1, "kale please", LAST),
    (6, 1, "platter", LAST),
]
CONFUSION_MATRICES = {
    "valence": {
        (NEGATIVE, NEGATIVE): 2,
        (NEGATIVE, POSITIVE): 1,
        (POSITIVE, POSITIVE): 3,
    },
    "polarity": {
        (NEGATIVE, NEGATIVE): 1,
        (NEGATIVE, NEUTRAL): 1,
        (NEGATIVE, POSITIVE): 1,
        (POSITIVE, POSITIVE): 3,
    },
}
UNMENTIONED_FOODS = ["crêpes", "house platter", "kale salad", "pastry"]


def make_histogram_bins(
    label: str, low: float, high: float, counts: dict[int, int]
) -> list[tuple]:
    width = (high - low) / 12
    return [
        (
            label,
            bin_id,
            low + (bin_id - 1) * width,
            low + bin_id * width,
            counts.get(bin_id, 0),
        )
        for bin_id in range(1, 13)
    ]


EXPECTED = {
    "accuracy_by_restaurant": [
        ("valence", ELM, 3, 1.0, 1.0, 0, 0),
        ("polarity", ELM, 3, 1.0, 1.0, 0, 0),
        ("valence", OAK, 3, 2 / 3, 2 / 3, 1, 0),
        ("polarity", OAK, 3, 1 / 3, 2 / 9, 2, 0),
    ],
    "best_foods_per_restaurant": [
        (ELM, 1, "pie", 7.294, 2, 1),
        (ELM, 2, "ale", 5.0, 2, 1),
        (OAK, 1, "soup", 7.294, 1, 1),
        (OAK, 2, "pie", 5.0, 2, 2),
    ],
    "food_catalogue": [
        ("ale", 1, 2, 1),
        *((food, position, 0, 0) for position, food in enumerate(UNMENTIONED_FOODS, 2)),
        ("pie", 6, 4, 2),
        ("soup", 7, 1, 1),
    ],
    "food_demand_and_supply": [
        ("pie", 2, 2, 2, 1, 2.0),
        ("ale", 1, 1, 1, 0, None),
        ("soup", 0, 0, 1, 1, 0.0),
        ("house platter", 1, 1, 0, 0, None),
        *((food, 0, 0, 0, 0, None) for food in ("crêpes", "kale salad", "pastry")),
    ],
    "foods_mentioned_together": [("ale", "pie", 1, 2, 4, 7 / 8)],
    "label_distribution": [(NEGATIVE, 3, 50.0, 1), (POSITIVE, 3, 50.0, 2)],
    "lexicon_class_report": [
        ("valence", NEGATIVE, 1.0, 2 / 3, 4 / 5, 3),
        ("valence", NEUTRAL, 0.0, 0.0, 0.0, 0),
        ("valence", POSITIVE, 3 / 4, 1.0, 6 / 7, 3),
        # Neutral is absent from both the true and predicted labels, so the macro average covers two labels.
        ("valence", "macro", 7 / 8, 5 / 6, 29 / 35, 6),
        ("valence", "weighted", 7 / 8, 5 / 6, 29 / 35, 6),
        ("valence", "accuracy", None, None, 5 / 6, 6),
        ("polarity", NEGATIVE, 1.0, 1 / 3, 1 / 2, 3),
        ("polarity", NEUTRAL, 0.0, 0.0, 0.0, 0),
        ("polarity", POSITIVE, 3 / 4, 1.0, 6 / 7, 3),
        ("polarity", "macro", 7 / 12, 4 / 9, 19 / 42, 6),
        ("polarity", "weighted", 7 / 8, 2 / 3, 19 / 28, 6),
        ("polarity", "accuracy", None, None, 2 / 3, 6),
    ],
    "lexicon_confusion_matrices": [
        (model, *cell, counts.get(cell, 0))
        for model, counts in CONFUSION_MATRICES.items()
        for cell in product(LABELS, LABELS)
    ],
    "lexicon_gaps": [
        ("pie", 4, 1, 0, 2, 1 / 3),
        ("ale", 2, 1, 0, 1, 0.0),
        ("broth", 1, 0, 0, 1, 1.0),
    ],
    # Of the nine positive-negative review pairs, six are concordant and three are tied.
    "lexicon_roc_auc": [
        (model, *row)
        for model in CONFUSION_MATRICES
        for row in [
            (NEGATIVE, 3, 3, 5 / 6),
            (NEUTRAL, 0, 6, None),
            (POSITIVE, 3, 3, 5 / 6),
        ]
    ],
    "load_food_keywords": [
        *(("pie", term, 1, 1) for term in ("pie", "pies")),
        *(("ale", term, 2, 1) for term in ("ale", "pale ale")),
        ("kale salad", "kale", 3, 1),
        *(
            ("crêpes", term, 4, 1)
            for term in ("crêpe", "饺子", "b.l.t.", "lunch (set)")
        ),
        ("soup", "broth", 5, 1),
        ("pie", "pot pie", 1, 2),
        ("pastry", "pot pie", 6, 2),
    ],
    "ranking_against_stars": [
        ("pie", 2, 1.0, ELM, ELM),
        ("ale", 1, None, ELM, ELM),
        ("soup", 1, None, OAK, OAK),
    ],
    "lexicon_model_metrics": [
        ("valence", 6, 5 / 6, 7 / 8, 5 / 6, 29 / 35),
        ("polarity", 6, 2 / 3, 7 / 8, 2 / 3, 19 / 28),
    ],
    "lexicon_word_reliability": [
        ("good", 4, 3, 0.75),
        ("bad", 1, 1, 1.0),
        ("meh", 1, 1, 1.0),
    ],
    "model_agreement": [
        ("stars", "valence", 6, 5 / 6, 1 / 2, 2 / 3),
        ("stars", "polarity", 6, 2 / 3, 5 / 12, 3 / 7),
        ("valence", "polarity", 7, 6 / 7, 22 / 49, 20 / 27),
    ],
    "monthly_restaurant_sentiment": [
        (ELM, date(2024, 1, 1), 2, 4.5, 0.4588, None),
        (ELM, date(2024, 2, 1), 1, 1.0, -0.4588, -0.9176),
        (OAK, date(2024, 1, 1), 1, 2.0, 0.4588, None),
        (OAK, date(2024, 3, 1), 2, 3.0, 0.2036, None),
    ],
    "polarity_subjectivity_grid": [
        (POSITIVE, 6, 5, 3, 1.0),
        *((NEGATIVE, *cell, 1, 1 / 3) for cell in [(-4, 7), (6, 5), (0, 0)]),
    ],
    "rank_with_support": [
        ("pie", ELM, 1, 1, 2, 6.338166667),
        ("pie", OAK, 2, 2, 2, 5.955833333),
        ("ale", ELM, 1, 1, 2, 5.0),
        ("soup", OAK, 1, 1, 1, 7.294),
    ],
    "rating_text_mismatches": [(4, OAK, 2, NEGATIVE, 0.4588, 0.6, "good pie")],
    # Rule order matters: applying the "Inn" rule first would prevent "Inn & Garden" from matching.
    "restaurant_avg_ratings": [
        (ELM, "Elm I&G", 3, 10 / 3, 1),
        (OAK, "Oak I.", 3, 8 / 3, 2),
    ],
    "restaurant_label_counts": [
        (ELM, "Elm I&G", 1, 0, 2, 3),
        (OAK, "Oak I.", 2, 0, 1, 3),
    ],
    "shadowed_queries": [("kale please", "ale", 1, "kale salad", "kale")],
    "unanswered_queries": [
        ("sushi", "unknown_food", None, 2, 1, FIRST, LAST),
        ("platter", "no_reviews", "house platter", 1, 1, LAST, LAST),
    ],
    # All positive reviews have the same score, so their range is widened by 0.5 on either side.
    "valence_histogram": make_histogram_bins(
        NEGATIVE, -0.4588, 0.4588, {1: 1, 6: 1, 12: 1}
    )
    + make_histogram_bins(POSITIVE, -0.0412, 0.9588, {7: 3}),
    "valence_threshold_sweep": [
        *((threshold, 5, 5 / 6, 29 / 35, threshold == 1) for threshold in range(1, 6)),
        *((threshold, 4, 2 / 3, 19 / 28, False) for threshold in range(6, 46)),
        *((threshold, 0, 0.0, 0.0, False) for threshold in range(46, 101)),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return append_input_files(
        tmp_path_factory.mktemp("worked"),
        reviews=REVIEWS,
        food_queries=SEARCHES,
        **WORD_LISTS
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, worked_dir, name):
    assert_same_rows(QUERIES[name](spark, worked_dir), EXPECTED[name])


def test_kappa_is_null_when_expected_agreement_is_one(spark, tmp_path):
    result_df = QUERIES["model_agreement"](
        spark, append_input_files(tmp_path, reviews=REVIEWS[:2], **WORD_LISTS)
    )
    assert_same_rows(result_df.drop("rater_a", "rater_b"), [(2, 1.0, 1.0, None)] * 3)


def test_ranks_key_terms_by_mean_tfidf(spark, tmp_path):
    # The IDF is 1 for "pie" and 1 + ln 1.5 for the other terms, so the first vector is (0.449436, 0.631667, 0.631667).
    input_dir = append_input_files(
        tmp_path, reviews=[(1, ELM, 5, "good pie"), (2, ELM, 5, "pies")], **WORD_LISTS
    )
    expected = [
        (ELM, 1, "pie", 0.724718),
        (ELM, 2, "good", 0.315834),
        (ELM, 3, "good pie", 0.315834),
    ]
    assert_same_rows(QUERIES["restaurant_key_terms"](spark, input_dir), expected, 1e-6)


def test_load_lexicons_returns_word_properties(spark, worked_dir):
    expected = [
        ("geese", False, "goose", None, None, None, None, None, None),
        ("good", False, None, 2.0, None, 0.6, 0.5, 1.0, False),
        ("no", False, None, -1.1, "negator", None, None, None, None),
        ("the", True, None, None, None, None, None, None, None),
        ("very", True, None, None, "booster", 0.1, 0.2, 1.5, True),
    ]
    words_df = QUERIES["load_lexicons"](spark, worked_dir)
    assert_same_rows(
        words_df.where(words_df.word.isin([row[0] for row in expected])), expected
    )


def test_rank_correlation_with_ties(spark, tmp_path):
    # The average ranks are 2.5, 2.5 and 1 by text sentiment, and 1, 2 and 3 by star rating.
    reviews = [
        (1, "Ash", 1, "good pie"),
        (2, "Box", 3, "good pie"),
        (3, "Yew", 5, "bad pie"),
    ]
    result_df = QUERIES["ranking_against_stars"](
        spark, append_input_files(tmp_path, reviews=reviews, **WORD_LISTS)
    )
    assert_same_rows(result_df, [("pie", 3, -(3**0.5) / 2, "Ash", "Yew")])


def test_ranks_restaurants_using_starter_lists(spark, tmp_path):
    # In the starter lists, "superb" has valence 3.2 and polarity 0.8, and "stale" has -1.8 and -0.45.
    reviews = [
        (review_id, *row)
        for review_id, row in enumerate(
            [(ELM, 5, "superb pie"), (OAK, 1, "stale pie")] * 4
        )
    ]
    ranking_df = QUERIES["recommend_with_starter_lists"](
        spark, append_input_files(tmp_path, reviews=reviews)
    )
    expected = [
        (
            "pie",
            ELM,
            1,
            "1st",
            4,
            5.0,
            0.6369,
            4,
            0,
            0.8,
            4,
            0,
            4,
            0,
            1.0,
            8.9738,
            "superb pie",
        ),
        (
            "pie",
            OAK,
            2,
            "2nd",
            4,
            1.0,
            -0.4215,
            0,
            4,
            -0.45,
            0,
            4,
            0,
            4,
            0.0,
            1.982,
            "stale pie",
        ),
    ]
    assert_same_rows(ranking_df.drop("star_bar", "score_band"), expected)
