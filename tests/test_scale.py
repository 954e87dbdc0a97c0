"""Scalability tests: size limits must not affect results, and skewed keys and long texts must not be bottlenecks."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from platewise import placement
from platewise.operators import term_search
from platewise.operators.cleaning import TextCleaner
from platewise.operators.mentions import FoodTagger, explode_foods
from platewise.operators.propagation import make_skew_join, propagate_valence
from platewise.operators.scorecards import full_scorecards, sample_reviews
from platewise.operators.term_search import match_whole_words_by_join
from platewise.placement import (
    BROADCAST_SETTING,
    can_broadcast,
    map_concurrently,
    skew_aware_join,
    create_local_df,
    lookup_join,
)
from platewise.plans.catalog import QUERIES
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    recorded_plans,
    collect_rows,
    table,
)

# Session settings that disable broadcast joins and adaptive query execution (AQE).
NO_BROADCAST_NO_AQE_CONF = {
    BROADCAST_SETTING: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}
JOBS_USING_WORD_LISTS = [
    "recommend_unlisted_foods",
    "restaurant_food_effects",
    "restaurant_label_counts",
    "stream_annotate_reviews",
    "stream_answer_queries",
    "stream_daily_model_accuracy",
    "stream_food_demand",
    "stream_food_leaderboard",
    "stream_search_sessions",
    "substring_false_hits",
    "suggest_foods",
    "unanswered_queries",
    "valence_scores_special_phrases",
]


def get_max_partition_fraction(df) -> float:
    partition_sizes = Counter(collect_rows(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_broadcast_limit_does_not_affect_results(spark, settings, small_dir):
    def run_all() -> list:
        return map_concurrently(
            spark,
            lambda name: collect_rows(QUERIES[name](spark, small_dir)),
            JOBS_USING_WORD_LISTS,
        )

    baseline = run_all()
    with settings({BROADCAST_SETTING: 2}):
        for rows, expected in zip(run_all(), baseline):
            assert expected
            assert_same_rows(rows, expected)


def test_tagger_and_term_join_recognize_new_unicode_letters(spark, sample):
    rows = enumerate(["pie\u0870", "\U00031350pie", "pie\U0001f355"])
    reviews_df = create_local_df(spark, rows, "review_id long, review string")
    tagger = FoodTagger(sample.table("food_keywords"), whole_words=True)
    joined_df = match_whole_words_by_join(reviews_df, tagger.terms, "foods")
    for result_df in (tagger.with_foods(reviews_df), joined_df):
        assert_same_rows(
            result_df.select("review_id", "foods"), [(0, []), (1, []), (2, ["pie"])]
        )


def test_term_join_shuffles_only_candidate_reviews(spark, monkeypatch):
    reviews_df = spark.range(20_000).selectExpr(
        "id AS review_id", "concat('we had dish', id, ' twice') AS review"
    )
    terms_df = spark.range(0, 2_000_000, 100).selectExpr("concat('dish', id) AS term")
    row_counts = []
    monkeypatch.setattr(
        term_search, "store", lambda df: row_counts.append(df.count()) or df
    )
    result_df = match_whole_words_by_join(reviews_df, terms_df, "foods")
    assert 200 <= row_counts[0] < 2000 and result_df.count() == 20_000
    expected = [
        (review_id, [f"dish{review_id}"]) for review_id in range(0, 20_000, 100)
    ]
    assert_same_rows(
        result_df.where("size(foods) > 0").select("review_id", "foods"), expected
    )


def test_large_word_list_is_not_inlined_in_plan(spark):
    words_df = spark.range(190_000).selectExpr(
        "translate(string(id), '0123456789', 'abcdefghij') AS word"
    )
    lemmas_df = words_df.withColumn("lemma", lit("x"))
    cleaned_df = TextCleaner(table(spark, "stop_words", []), lemmas_df).clean(
        spark.sql("SELECT 'Bijjjj zoo' AS review")
    )
    assert (
        len(get_physical_plan(cleaned_df)) < 20_000
        and cleaned_df.first().clean_review == "x zoo"
    )


def test_wide_rows_over_byte_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(placement, "MAX_BROADCAST_BYTES", 1000)
    assert can_broadcast(spark.range(3).selectExpr("id", "array('x') AS texts"))
    assert not can_broadcast(
        spark.range(3).selectExpr("id", "array(repeat('x', 500)) AS texts")
    )


def test_shuffled_lookup_join_spreads_hot_key_across_partitions(spark, settings):
    skewed_df = spark.range(8000).selectExpr("id", "IF(id % 10 = 0, id, 0) AS key")
    with settings(NO_BROADCAST_NO_AQE_CONF):
        joined_df = lookup_join(
            skewed_df,
            spark.range(100).selectExpr("id AS key", "-id AS value"),
            "key",
            "left",
        )
        assert (
            "SortMergeJoin" in get_physical_plan(joined_df)
            and get_max_partition_fraction(joined_df) < 0.3
        )
        assert_same_rows(
            joined_df, skewed_df.selectExpr("key", "id", "IF(key < 100, -key, NULL)")
        )


def test_hot_keys_are_not_shuffled_when_lookup_is_too_large_to_broadcast(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(placement, "POPULAR_KEYS", 2)
    skewed_df = spark.range(0, 8000, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 0 END AS key"
    )
    with settings(NO_BROADCAST_NO_AQE_CONF):
        joined_df = skew_aware_join(
            skewed_df,
            spark.range(100).selectExpr("id AS key", "-id AS value"),
            "key",
            "left",
        )
        assert (
            "SortMergeJoin" in get_physical_plan(joined_df)
            and get_max_partition_fraction(joined_df) < 0.15
        )
        assert_same_rows(
            joined_df, skewed_df.selectExpr("key", "id", "IF(key < 100, -key, NULL)")
        )


def test_high_degree_word_is_spread_across_partitions_without_changing_results(
    spark, settings
):
    hub_edges_df = spark.range(4000).selectExpr(
        "'hub' AS word", "concat('w', id) AS neighbour", "id % 3 + 1 AS weight"
    )
    edges_df = hub_edges_df.union(hub_edges_df.select("neighbour", "word", "weight"))
    lexicon_df = table(
        spark, "valence_lexicon", [(f"w{i}", 2.0) for i in range(0, 4000, 7)]
    )
    expected = collect_rows(propagate_valence(edges_df, lexicon_df, steps=4))
    with settings(NO_BROADCAST_NO_AQE_CONF):
        assert_same_rows(propagate_valence(edges_df, lexicon_df, steps=4), expected)
        skew_join = make_skew_join(hub_edges_df.toDF("source", "word", "weight"))
        assert (
            get_max_partition_fraction(
                skew_join(
                    create_local_df(
                        spark, [("hub", 1.0)], "source string, value double"
                    )
                )
            )
            < 0.3
        )


@pytest.mark.parametrize("summarize", [full_scorecards, sample_reviews])
def test_raw_text_is_pruned_before_sort(sample, summarize):
    scored_df = sample.score(sample.tagger.mentioning(sample.reviews)).withColumn(
        "classifier_label", lit("Positive")
    )
    plan_above_explode = get_physical_plan(summarize(explode_foods(scored_df))).split(
        "Generate explode(foods"
    )[0]
    assert "Sort" in plan_above_explode and "review#" not in plan_above_explode


@pytest.mark.parametrize("summarize", [full_scorecards, sample_reviews])
def test_mentions_use_hash_as_leading_sort_key(sample, summarize):
    scored_df = sample.score(sample.tagger.mentioning(sample.reviews)).withColumn(
        "classifier_label", lit("Positive")
    )
    sort_orders = re.findall(
        r"Sort \[(.*?)\]", get_physical_plan(summarize(explode_foods(scored_df)))
    )
    assert {tuple(re.findall(r"(\w+)#", order)) for order in sort_orders} == {
        ("_hash", "food", "restaurant")
    }


@pytest.mark.parametrize(
    "name",
    [
        "annotate_reviews",
        "evaluate_sentiment_models",
        "fit_blend_weights",
        "rank_restaurants",
    ],
)
def test_training_job_tokenizes_once_per_model_and_avoids_review_joins(
    spark, sample_dir, name
):
    with recorded_plans() as plans:
        plans.append(get_physical_plan(QUERIES[name](spark, sample_dir)))
    assert sum(plan.count("regexp_extract_all") for plan in plans) == 3
    assert not any("Join [review_id" in plan for plan in plans)
