"""Queries over the terms of the cleaned reviews and their TF-IDF vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from platewise.corpus import Corpus
from platewise.jobs import insights, training
from platewise.operators.features import (
    Vocabulary,
    get_top_weighted_terms,
    count_terms_per_review,
    aggregate_term_totals,
)
from platewise.operators.labelling import filter_labelled
from platewise.operators.scorecards import filter_has_restaurant
from platewise.operators.similarity import find_nearest_restaurants
from platewise.operators.sketches import find_frequent_terms
from platewise.placement import keeping_only_result
from platewise.sources import feed
from platewise.sources.folders import create_scratch_folder


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each unigram and bigram in each cleaned review."""
    corpus = Corpus(spark, data_dir)
    ngram_size = when(col("term").contains(" "), 2).otherwise(1).alias("term_words")
    return count_terms_per_review(corpus.cleaner.clean(corpus.texts)).select(
        "review_id", "term", ngram_size, "n"
    )


def top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most frequent terms, with their counts and inverse document frequency."""
    corpus = Corpus(spark, data_dir)
    totals = aggregate_term_totals(corpus.cleaner.clean(corpus.texts))
    return Vocabulary.from_counts(totals, corpus.reviews.count()).to_table(spark)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's L2-normalized TF-IDF vector, with one row per vocabulary term in the review."""
    corpus = Corpus(spark, data_dir)
    vocabulary = corpus.vocabulary
    return vocabulary.weights(
        vocabulary.vectorize(corpus.cleaned).select("review_id", "features")
    )


def tfidf_for_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize the feed's valid records using the saved vocabulary fitted on the stored reviews."""
    corpus = Corpus(spark, data_dir)
    vocabulary = training.load_vocabulary(
        training.fit_vocabulary(corpus, create_scratch_folder(spark, "vocabulary"))
    )
    cleaned = corpus.cleaner.clean(
        feed.get_accepted_reviews(feed.parse_feed(corpus.table("review_feed")))
    )
    return vocabulary.weights(
        vocabulary.vectorize(cleaned).select("line_id", "features")
    )


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms that make up at least 0.1% of each star label's text, using bounded memory."""
    corpus = Corpus(spark, data_dir)
    return find_frequent_terms(corpus.cleaner.clean(filter_labelled(corpus.texts)))


@keeping_only_result
def restaurant_key_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms by TF-IDF weight in each restaurant's reviews."""
    corpus = Corpus(spark, data_dir)
    vectors = corpus.vocabulary.vectorize(filter_has_restaurant(corpus.cleaned))
    return get_top_weighted_terms(vectors, corpus.vocabulary, "restaurant").drop(
        "reviews"
    )


@keeping_only_result
def similar_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each restaurant's five nearest neighbours by review text similarity."""
    corpus = Corpus(spark, data_dir)
    return find_nearest_restaurants(
        corpus.vocabulary.vectorize(filter_has_restaurant(corpus.cleaned)),
        len(corpus.vocabulary.terms),
    )


def cluster_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster negative reviews into eight themes and report each review's distance to its centroid."""
    return insights.find_complaint_themes(
        Corpus(spark, data_dir), create_scratch_folder(spark, "themes")
    ).read("complaints")
