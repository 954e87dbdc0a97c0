"""Test the three-model ranking variants against a pandas reference. Inline reviews are synthetic."""

import string
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from platewise.corpus import Corpus
from platewise.functions.labels import LABELS
from platewise.jobs import backtest, recommendation, refreshing
from platewise.operators.classifier import Classifier
from platewise.operators.scorecards import build_decayed_scorecards
from platewise.placement import create_local_df
from platewise.plans import learning, rankings
from tests import brute_force, samples
from tests.support import (
    assert_same_rows,
    append_input_files,
    collect_rows,
    run_sql,
    stop_before_publishing,
    read_table_rows,
    utc,
)

KEY_COLUMNS = ["food", "restaurant"]
COLUMNS = ["review_id", "restaurant", "rating", "review", "posted_at"]


def load_scored_reviews(input_dir: str) -> pd.DataFrame:
    reviews = pd.DataFrame(read_table_rows(input_dir, "reviews"), columns=COLUMNS)
    return reviews.merge(run_sql(input_dir, "stream_annotate_reviews").to_pandas())


def classify_reviews(
    input_dir: str, reviews: pd.DataFrame, train_reviews: pd.DataFrame
) -> pd.DataFrame:
    """Add predictions from a reference classifier fitted on the labelled rows of `train_reviews`."""
    stop_words = {word for (word,) in read_table_rows(input_dir, "stop_words")}
    lemmas = dict(read_table_rows(input_dir, "lemmas"))

    def count_terms(pdf: pd.DataFrame) -> list[Counter]:
        return [brute_force.terms(text, stop_words, lemmas) for text in pdf.review]

    idf = brute_force.fit_idf(count_terms(train_reviews))
    labelled = train_reviews.dropna(subset="true_label")
    model = brute_force.ReferenceClassifier(
        brute_force.tfidf(count_terms(labelled), idf),
        labelled.true_label.map(LABELS.index).to_numpy(),
    )
    return reviews.assign(
        classifier_label=np.array(LABELS)[
            model.predict(brute_force.tfidf(count_terms(reviews), idf))
        ]
    )


def extract_mentions(
    reviews: pd.DataFrame, terms_by_food: dict, whole_words: bool = False
) -> pd.DataFrame:
    def find_foods(text: str) -> list[str]:
        return [
            food
            for food, terms in terms_by_food.items()
            if any(brute_force.contains_term(text, term, whole_words) for term in terms)
        ]

    return (
        reviews.assign(food=reviews.review.map(find_foods), weight=1.0)
        .explode("food")
        .dropna(subset=KEY_COLUMNS)
    )


def load_food_keywords(input_dir: str) -> dict:
    return brute_force.normalize_keywords(read_table_rows(input_dir, "food_keywords"))


def compute_expected_ranking(mentions: pd.DataFrame) -> list[tuple]:
    """Return the expected (food, restaurant, rank, reviews_found, combined_score) rows."""
    is_positive = mentions.classifier_label == "Positive"
    blend = (
        2 * (mentions.valence_score + 1)
        + 1.5 * (mentions.polarity + 1)
        + 3 * is_positive
    )
    groups = mentions.assign(weighted=blend * mentions.weight).groupby(KEY_COLUMNS)
    scores = groups.weighted.sum() / groups.weight.sum()
    ranks = scores.round(9).groupby("food").rank(method="first", ascending=False)
    return [
        (*key, int(rank), int(n), score)
        for key, rank, n, score in zip(scores.index, ranks, groups.size(), scores)
    ]


def assert_ranking_matches(
    result_df,
    expected: list[tuple],
    columns=("rank", "reviews_found", "combined_score"),
) -> None:
    assert expected
    assert_same_rows(
        result_df.select(*result_df.columns[:2], *columns).dropna(), expected, 1e-7
    )


@pytest.fixture(scope="module")
def judged(spark, small_dir):
    predictions_df = learning.predict_labels(spark, small_dir).select(
        "review_id", "classifier_label"
    )
    return load_scored_reviews(small_dir).merge(predictions_df.toPandas())


def test_whole_word_and_substring_rankings_match_reference(spark, small_dir, judged):
    result_df = rankings.rank_by_whole_words(spark, small_dir)
    assert_ranking_matches(
        result_df,
        compute_expected_ranking(
            extract_mentions(judged, load_food_keywords(small_dir), whole_words=True)
        ),
    )
    substring_columns = ("substring_rank", "substring_reviews", "substring_score")
    assert_ranking_matches(
        result_df,
        compute_expected_ranking(
            extract_mentions(judged, load_food_keywords(small_dir))
        ),
        substring_columns,
    )
    unranked_df = result_df.where("rank IS NULL").select(
        "reviews_found", "classifier_neg", "snippet", "rank_change"
    )
    assert collect_rows(unranked_df.distinct()) == [(0, 0, None, None)]
    assert result_df.where("rank_change != substring_rank - rank").isEmpty()


def test_recency_ranking_applies_time_decay(spark, small_dir, judged):
    mentions = extract_mentions(judged, load_food_keywords(small_dir))
    timestamps = mentions.groupby(KEY_COLUMNS).posted_at
    ages = timestamps.transform("max") - mentions.posted_at.where(
        mentions.posted_at.notna(), timestamps.transform("min")
    )
    result_df = rankings.rank_with_recency(spark, small_dir)
    assert_ranking_matches(
        result_df,
        compute_expected_ranking(
            mentions.assign(weight=(0.5 ** (ages / pd.Timedelta(days=180))).fillna(1))
        ),
    )
    assert_ranking_matches(
        result_df,
        compute_expected_ranking(mentions),
        ("plain_rank", "reviews_found", "plain_score"),
    )


def test_time_decay_handles_null_and_extreme_timestamps(spark):
    rows = [
        ("Alder", utc("2024-01-03"), 0.9),
        ("Alder", utc("2024-01-01"), -0.6),
        ("Alder", None, 0.0),
    ]
    rows += [("Birch", None, 0.2), ("Birch", None, 0.4)]
    rows += [("Cedar", utc("9000-01-01"), 0.1), ("Cedar", utc("0100-01-01"), 1.0)]
    mentions_df = create_local_df(
        spark, rows, "restaurant string, posted_at timestamp, valence_score double"
    ).selectExpr(
        "*", "'pie' AS food", "0D AS polarity", "'Neutral' AS classifier_label"
    )
    decayed_df = build_decayed_scorecards(mentions_df, half_life_days=1).select(
        "restaurant", "valence_avg"
    )
    assert_same_rows(
        decayed_df, [("Alder", (0.9 - 0.6 / 4) / 1.5), ("Birch", 0.3), ("Cedar", 0.1)]
    )


def test_blend_sensitivity(spark, small_dir, judged):
    means = (
        extract_mentions(judged, load_food_keywords(small_dir))
        .groupby(KEY_COLUMNS)[["valence_score", "polarity"]]
        .mean()
    )
    max_scores = (
        (10 * (0.4 * (means.valence_score + 1) + 0.3 * (means.polarity + 1)) / 1.4)
        .groupby("food")
        .max()
    )
    top_ranked_df = rankings.blend_sensitivity(spark, small_dir)
    assert top_ranked_df.count() == 3 * len(max_scores)
    assert_same_rows(
        top_ranked_df.where("blend = 'without_classifier'").select("food", "score"),
        max_scores.items(),
        1e-7,
    )


def test_confusion_matrix_on_holdout_set(spark, small, small_dir, judged):
    holdout = judged[
        judged.review_id.isin(
            small.reviews.where(small.split == "test").toPandas().review_id
        )
    ]
    confusion_counts = Counter(zip(holdout.true_label, holdout.classifier_label))
    expected = [
        (
            actual,
            pred,
            confusion_counts[actual, pred],
            int((holdout.true_label == actual).sum()),
        )
        for actual in LABELS
        for pred in LABELS
    ]
    assert_same_rows(learning.classifier_confusion_matrix(spark, small_dir), expected)


def test_unlisted_foods_are_found_in_reviews(small, small_dir, judged, tmp_path):
    resolved_queries = collect_rows(run_sql(small_dir, "resolve_food_queries"))
    unmatched_counts = Counter(
        text
        for _, text, food, _ in resolved_queries
        if food is None and text.strip(string.punctuation)
    )
    expected = compute_expected_ranking(
        extract_mentions(
            judged, {text: [text] for text in unmatched_counts}, whole_words=True
        )
    )
    output = recommendation.recommend_unlisted(small, tmp_path)
    ranking_df = output.read("unlisted_rankings")
    unanswered_df = output.read("still_unanswered")
    assert_ranking_matches(ranking_df, expected)
    assert_same_rows(
        ranking_df.select("normalized", "queries").distinct().union(unanswered_df),
        unmatched_counts.items(),
    )


def test_backtest(spark, sample_dir, tmp_path):
    reviews = load_scored_reviews(sample_dir)
    cut_off = utc("2024-03-05")
    train_reviews = reviews[reviews.posted_at < cut_off]
    holdout_rows = [
        (20, "Cedar", 5, "pie", cut_off),
        (21, "Cedar", 0, "pie", utc("2025-01-01")),
    ]
    holdout_rows += [(22, "Cedar", None, "pie", cut_off)]
    input_dir = append_input_files(
        tmp_path, reviews=samples.REVIEWS + holdout_rows, **samples.WORD_LISTS
    )
    output = backtest.backtest(
        Corpus(spark, input_dir), tmp_path / "out", cut_off.replace(tzinfo=None)
    )
    result_df = output.read("backtest")
    assert_ranking_matches(
        result_df,
        compute_expected_ranking(
            extract_mentions(
                classify_reviews(sample_dir, train_reviews, train_reviews),
                load_food_keywords(sample_dir),
            )
        ),
    )
    rated_df = result_df.where("later_avg_rating IS NOT NULL")
    assert_same_rows(
        rated_df.select(*KEY_COLUMNS, *result_df.columns[-3:]),
        [("pie", "Cedar", 2, 1, 2.5)],
    )
    bands_df = output.read("band_outcomes").where("later_reviews > 0")
    assert_same_rows(bands_df, [(rated_df.first().score_band, 2, 0.5, 2.5)])


def test_incremental_refresh_matches_full_rebuild_regardless_of_batching(
    spark, sample_dir, tmp_path, monkeypatch
):
    merged_rows = [
        row[:5] for row in collect_rows(run_sql(sample_dir, "merge_review_edits"))
    ]
    parsed_lines = {
        line_id: brute_force.parse_feed_payload(payload)
        for line_id, _, payload in samples.FEED
    }
    feed_rows = [
        (1000 + line_id, *line[1:])
        for line_id, line in parsed_lines.items()
        if line[0] == "ok"
    ]
    updated_reviews = load_scored_reviews(
        append_input_files(
            tmp_path / "after",
            **samples.WORD_LISTS,
            **samples.ROWS_BY_TABLE | {"reviews": merged_rows + feed_rows},
        )
    )
    initial_reviews = load_scored_reviews(sample_dir)
    terms_by_food = load_food_keywords(sample_dir)

    def refresh(edits: list, feed: list):
        corpus = Corpus(
            spark,
            append_input_files(tmp_path / "in", review_edits=edits, review_feed=feed),
        )
        return refreshing.refresh_rankings(corpus, tmp_path / "out")

    append_input_files(tmp_path / "in", reviews=samples.REVIEWS, **samples.WORD_LISTS)
    refresh(samples.EDITS[1::2], samples.FEED[::2])
    monkeypatch.delattr(Classifier, "fit")
    with stop_before_publishing():
        refresh(samples.EDITS, samples.FEED)
    output = refresh([], [])

    ranking_df = spark.read.parquet(f"{tmp_path}/out/ranking/current")
    assert_ranking_matches(
        ranking_df,
        compute_expected_ranking(
            extract_mentions(
                classify_reviews(sample_dir, updated_reviews, initial_reviews),
                terms_by_food,
            )
        ),
    )
    initial_ranks = {
        row[:2]: row[2]
        for row in compute_expected_ranking(
            extract_mentions(
                classify_reviews(sample_dir, initial_reviews, initial_reviews),
                terms_by_food,
            )
        )
    }
    assert all(
        row.previous_rank == initial_ranks.get((row.food, row.restaurant))
        for row in ranking_df.collect()
    )
    assert_same_rows(
        ranking_df.where("feed_reviews > 0").select(*KEY_COLUMNS, "feed_reviews"),
        [("pie", "Fir", 2)],
    )
    assert sorted(row.line_id for row in output.read("quarantine").collect()) == [
        4,
        5,
        6,
    ]
