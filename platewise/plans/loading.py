"""Queries that load, validate and merge input data. Any output tables are written to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platewise.corpus import Corpus
from platewise.jobs import loading, maintenance, monitoring, naming
from platewise.operators.edits import filter_not_deleted
from platewise.sources import feed
from platewise.sources.folders import create_scratch_folder
from platewise.sources.schemas import REVIEW_CONTENT_COLUMNS


def load_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed and return each stored line's status, with the review columns for valid lines."""
    output = loading.load_feed(
        Corpus(spark, data_dir), create_scratch_folder(spark, "feed")
    )
    accepted = output.read(loading.FEED_REVIEWS).withColumn("status", lit(feed.OK))
    lines = accepted.unionByName(
        output.read(loading.QUARANTINE), allowMissingColumns=True
    )
    return lines.select("line_id", "status", *REVIEW_CONTENT_COLUMNS)


def load_food_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid search terms for each dish, with the number of dishes that share each term."""
    return loading.load_dictionary(Corpus(spark, data_dir))


def load_lexicons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word in the five validated word lists with all its properties."""
    return loading.load_word_lists(Corpus(spark, data_dir))


def merge_review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all edits and return the non-deleted reviews, each with the ID of its last applied edit."""
    output = maintenance.merge_edits(
        Corpus(spark, data_dir), create_scratch_folder(spark, "merge")
    )
    return filter_not_deleted(output.read(maintenance.MERGED)).select(
        "review_id", *REVIEW_CONTENT_COLUMNS, "last_edit_id"
    )


def unify_restaurant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews with canonical restaurant names and return the variant-to-canonical mapping."""
    return naming.unify_names(
        Corpus(spark, data_dir), create_scratch_folder(spark, "names")
    ).read(naming.MAPPING)


def monitor_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feed's daily drift from the stored reviews in ratings, sentiment, dishes and terms."""
    return monitoring.monitor_drift(
        Corpus(spark, data_dir), create_scratch_folder(spark, "drift")
    ).read(monitoring.DRIFT)
