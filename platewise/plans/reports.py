"""Queries that summarise reviews and restaurants for charts and dashboards."""

from pyspark.sql import DataFrame, SparkSession

from platewise.corpus import Corpus
from platewise.jobs import evaluation
from platewise.operators import summaries
from platewise.operators.labelling import sample_per_label
from platewise.operators.scorecards import filter_has_restaurant
from platewise.operators.sketches import estimate_score_quantiles
from platewise.sources.folders import create_scratch_folder


def export_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the datasets for the eleven standard charts and return an index with their sizes."""
    return evaluation.export_reports(
        Corpus(spark, data_dir), create_scratch_folder(spark, "reports")
    ).read("report_index")


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews, restaurants, and rows with a missing label, text or restaurant."""
    return summaries.compute_corpus_counts(
        summaries.replace_text_with_blank_flag(Corpus(spark, data_dir).reviews)
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of reviews for each rating label."""
    return summaries.compute_label_distribution(Corpus(spark, data_dir).reviews)


def restaurant_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative, neutral and positive reviews per restaurant, with a shortened display name."""
    corpus = Corpus(spark, data_dir)
    return summaries.count_labels_by_restaurant(corpus.reviews, corpus.name_rules)


def restaurant_avg_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all restaurants by mean rating."""
    corpus = Corpus(spark, data_dir)
    return summaries.rank_by_mean_rating(corpus.reviews, corpus.name_rules)


def valence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 12-bin histogram of valence scores for each rating label."""
    corpus = Corpus(spark, data_dir)
    return summaries.build_score_histogram(corpus.valence.score(corpus.texts))


def polarity_subjectivity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of polarity and subjectivity over all labelled reviews."""
    corpus = Corpus(spark, data_dir)
    return summaries.build_scatter_grid(corpus.polarity.score(corpus.texts))


def sample_scatter_points(
    spark: SparkSession, data_dir: str, per_label: int = 200
) -> DataFrame:
    """Return a deterministic sample of polarity and subjectivity points to plot. Only the sample is scored."""
    corpus = Corpus(spark, data_dir)
    points = corpus.polarity.score(sample_per_label(corpus.reviews, per_label))
    return points.select(
        "true_label", "sample_no", "review_id", "polarity", "subjectivity", "stands_for"
    )


def monthly_restaurant_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and valence scores by restaurant and month."""
    corpus = Corpus(spark, data_dir)
    return summaries.aggregate_monthly_sentiment(corpus.valence.score(corpus.texts))


def restaurant_sentiment_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each restaurant's strongest sentiment change point and test its statistical significance."""
    corpus = Corpus(spark, data_dir)
    return summaries.detect_sentiment_shifts(corpus.valence.score(corpus.texts))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, middle and upper valence quantiles per restaurant to show how much opinions vary."""
    corpus = Corpus(spark, data_dir)
    return estimate_score_quantiles(
        corpus.valence.score(filter_has_restaurant(corpus.texts))
    )
