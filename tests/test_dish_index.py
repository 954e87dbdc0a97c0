"""Check that user queries are served from precomputed aggregates. The extra dishes and reviews are synthetic."""

import re
import shutil
from pathlib import Path

import pytest

from platewise.corpus import Corpus
from platewise.functions.scores import BlendWeights
from platewise.jobs.annotation import ANNOTATED, annotate
from platewise.jobs.dish_index import DishIndex, index_dishes
from platewise.jobs.recommendation import recommend_one
from platewise.operators.mentions import explode_foods
from platewise.operators.ranking import blended_ranking, with_badges
from platewise.operators.scorecards import full_scorecards, filter_has_restaurant
from platewise.sources.outputs import Output
from tests import samples
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    recorded_plans,
    collect_rows,
    stop_before_publishing,
    table,
)

KEYWORDS = samples.WORD_LISTS["food_keywords"]


@pytest.fixture(scope="module")
def indexed(sample, tmp_path_factory):
    return index_dishes(sample, tmp_path_factory.mktemp("indexed")).folder.path


@pytest.fixture
def folder(indexed, tmp_path):
    """Return a copy of the indexed output directory that the test can modify."""
    return str(shutil.copytree(indexed, tmp_path / "out"))


@pytest.fixture
def builds(monkeypatch):
    """Record the table name of each index built during the test."""
    table_names, original_build = [], DishIndex.build
    monkeypatch.setattr(
        DishIndex,
        "build",
        lambda index: table_names.append(index.totals_table) or original_build(index),
    )
    return table_names


def assert_index_matches_full_scan(
    corpus: Corpus, output_dir: str, food: str, weights: BlendWeights = BlendWeights()
) -> None:
    ranking_df = recommend_one(corpus, output_dir, food, weights).ranking
    mentions_df = explode_foods(
        corpus.tagger_for(food).mentioning(
            filter_has_restaurant(Output(corpus.spark, output_dir).read(ANNOTATED))
        )
    )
    full_scan_df = with_badges(
        blended_ranking(full_scorecards(mentions_df), weights), "combined_score"
    )
    assert not ranking_df.isEmpty()
    assert_same_rows(ranking_df, full_scan_df.select(ranking_df.columns), tolerance=0)


def test_indexed_query_prunes_partitions_and_skips_review_scan(sample, folder, builds):
    expected = collect_rows(recommend_one(sample, folder, "pie").ranking)
    for file in Path(folder).glob(f"_parts/{ANNOTATED}/*/*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    with recorded_plans() as plans:
        ranking_df = recommend_one(sample, folder, " Pot Pies ").ranking
    plan = "".join([*plans, get_physical_plan(ranking_df)])
    assert re.search(
        r"PartitionFilters: \[.*\(food_key#\d+L = -?\d+\)", plan
    ) and not re.search(r"\breview#", plan)
    assert_same_rows(ranking_df, expected)
    assert not builds and len(expected) == 6


@pytest.mark.parametrize(
    ("food", "weights"), [("ale", BlendWeights()), ("crêpes", BlendWeights(0, 1, 0))]
)
def test_index_is_reused_across_dishes_and_blend_weights(
    sample, folder, builds, food, weights
):
    assert_index_matches_full_scan(sample, folder, food, weights)
    assert not builds


def test_dish_without_restaurants_returns_no_reviews_without_rebuild(
    sample, folder, builds
):
    assert [
        recommend_one(sample, folder, food).status for food in ("soup", "house platter")
    ] == ["no_reviews"] * 2
    assert not builds


def test_index_rebuilds_only_when_queried_dish_changes(
    spark, sample_dir, folder, builds
):
    path_unsafe_name = "a/b=c %20 " + "long " * 80 + "crust"
    keywords = [
        *KEYWORDS[:2],
        ("ale", 2, ["pale ale"]),
        *KEYWORDS[3:],
        (path_unsafe_name, 99, ["crust"]),
    ]
    corpus = Corpus(
        spark, sample_dir, food_keywords=table(spark, "food_keywords", keywords)
    )
    assert recommend_one(corpus, folder, "pie").status == "ok" and not builds
    for food in ("ale", path_unsafe_name):
        assert_index_matches_full_scan(corpus, folder, food)
    assert builds == ["dish_totals"]


def test_substring_and_whole_word_matching_use_separate_indexes(
    spark, sample, sample_dir, folder, builds
):
    whole_word_corpus = Corpus(spark, sample_dir, whole_words=True)
    row_counts = [
        recommend_one(corpus, folder, "pie").ranking.count()
        for corpus in (whole_word_corpus, sample, whole_word_corpus)
    ]
    assert row_counts == [5, 6, 5] and builds == ["whole_word_dish_totals"]


def test_new_annotations_are_reindexed_after_failed_publish(spark, sample_dir, folder):
    reviews_df = table(
        spark, "reviews", [*samples.REVIEWS, (99, "Yew", 5, "Great broth")]
    )
    corpus = Corpus(spark, sample_dir, reviews=reviews_df)
    annotate(corpus, folder)
    with stop_before_publishing():
        recommend_one(corpus, folder, "soup")
    assert_index_matches_full_scan(corpus, folder, "soup")
