"""Ingest reviews and word lists: validate them, store them once, and quarantine or report invalid records."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count

from platewise.corpus import Corpus, self_cleaning
from platewise.placement import materialize
from platewise.sources import dictionary, feed, lexicons, word_files
from platewise.sources.outputs import Output, Update
from platewise.sources.review_files import read_review_files
from platewise.sources.tables import create_table
from platewise.sources.word_checks import validate_word_list

log = logging.getLogger(__name__)

FEED_REVIEWS = "feed_reviews"
QUARANTINE = "quarantine"


@self_cleaning
def load_feed(corpus: Corpus, output_dir: str) -> Output:
    """Append valid feed lines to `feed_reviews` and invalid ones to `quarantine`, skipping lines already loaded."""
    output = Output(corpus.spark, output_dir)
    lines = feed.parse_feed(corpus.table("review_feed"))
    if FEED_REVIEWS in output:
        loaded_ids = (
            output.read(FEED_REVIEWS)
            .select("line_id")
            .union(output.read(QUARANTINE).select("line_id"))
        )
        lines = lines.join(loaded_ids, "line_id", "left_anti")
    with output.update() as update:
        store_lines(update, materialize(lines))
    return output


def store_lines(update: Update, lines: DataFrame) -> None:
    """Append each parsed line to exactly one of `feed_reviews` and `quarantine`."""
    update.append(FEED_REVIEWS, feed.get_accepted_reviews(lines))
    update.append(QUARANTINE, feed.get_quarantined_lines(lines))


def quarantine_new_lines(update: Update, lines: DataFrame) -> None:
    """Append invalid parsed lines to `quarantine`, skipping those already quarantined."""
    invalid_lines = feed.get_quarantined_lines(lines)
    if QUARANTINE in update.output:
        invalid_lines = invalid_lines.join(
            update.output.read(QUARANTINE), "line_id", "left_anti"
        )
    update.append(QUARANTINE, invalid_lines)


def import_reviews(
    spark: SparkSession,
    path: str,
    data_dir: str,
    file_format: str,
    columns: Mapping[str, str] | None = None,
    single_line: bool = False,
) -> None:
    """Create the `reviews` input table from Parquet, CSV or JSON Lines files."""
    create_table(
        read_review_files(spark, path, file_format, columns, single_line),
        data_dir,
        "reviews",
    )


def import_word_list(spark: SparkSession, name: str, path: str, data_dir: str) -> None:
    """Create an input table from a word list, dish dictionary or set of name rules in its native file format."""
    create_table(
        validate_word_list(word_files.READERS[name](spark, path), name), data_dir, name
    )


def load_dictionary(corpus: Corpus) -> DataFrame:
    """Return valid dictionary terms. Reject duplicate dishes, and warn about blank terms and dishes with no terms."""
    keywords = corpus.table("food_keywords")
    for food, rejected_terms, has_terms in dictionary.find_dictionary_issues(
        keywords
    ).toLocalIterator():
        if rejected_terms:
            log.warning("%r: rejected the blank terms %r", food, rejected_terms)
        if not has_terms:
            log.warning("%r has no usable term, so no review can mention it", food)
    foods_per_term = count("*").over(Window.partitionBy("term"))
    return dictionary.explode_search_terms(keywords).withColumn(
        "foods_with_term", foods_per_term
    )


def load_word_lists(corpus: Corpus) -> DataFrame:
    """Merge all five word lists into one table. Reject missing lists, out-of-range values and unknown roles."""
    return lexicons.merge_word_properties(
        *corpus.tables(*lexicons.CLEANING_LISTS, *lexicons.SCORING_LISTS)
    )
