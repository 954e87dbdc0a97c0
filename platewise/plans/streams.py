"""Queries that run a streaming job on all available input, in a scratch folder, and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platewise.corpus import Corpus
from platewise.jobs.annotation import TEXT_COLUMNS
from platewise.sources.folders import create_scratch_folder
from platewise.sources.outputs import Output
from platewise.streaming import feed, reviews, searches


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and quarantined lines by day and status, with the number of late arrivals."""
    return _run_until_caught_up(feed.ingest, spark, data_dir).read(feed.INTAKE)


def stream_classify_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming review with a model trained on the stored reviews."""
    return _run_until_caught_up(feed.classify, spark, data_dir).read("predictions")


def stream_annotate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming review's rating label, cleaned text and lexicon scores."""
    return (
        _run_until_caught_up(reviews.annotate, spark, data_dir)
        .read("scored_reviews")
        .select("review_id", *TEXT_COLUMNS)
    )


def stream_daily_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lexicon model's daily accuracy against the rating labels."""
    return _run_until_caught_up(reviews.daily_accuracy, spark, data_dir).read(
        "daily_accuracy"
    )


def stream_food_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three restaurants for each dish by valence score."""
    return _run_until_caught_up(reviews.leaderboard, spark, data_dir).read(
        reviews.LEADERBOARD
    )


def stream_edited_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's label counts and mean rating after processing all edits."""
    return (
        _run_until_caught_up(reviews.edited_ratings, spark, data_dir)
        .read(reviews.FIGURES)
        .drop("rating_sum")
    )


def stream_answer_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top restaurant for each incoming query, or the reason there is no result."""
    return _run_until_caught_up(searches.answer_queries, spark, data_dir).read(
        "live_answers"
    )


def stream_food_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate search demand per dish over one-day sliding windows."""
    return _run_until_caught_up(searches.food_demand, spark, data_dir).read(
        "food_demand"
    )


def stream_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's search sessions, with the number of queries that matched no dish."""
    return (
        _run_until_caught_up(searches.search_sessions, spark, data_dir)
        .read(searches.SESSIONS)
        .drop("last_query_id")
    )


def _run_until_caught_up(
    job: Callable[[Corpus, str], Output], spark: SparkSession, data_dir: str
) -> Output:
    return job(Corpus(spark, data_dir), create_scratch_folder(spark, job.__name__))
