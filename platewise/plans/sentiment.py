"""Queries that label, clean and score individual reviews, and help extend the valence lexicon."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from platewise.corpus import Corpus
from platewise.functions.labels import label_id
from platewise.functions.text import tokenize
from platewise.operators.lexicon_checks import (
    find_contradictions,
    compute_word_reliability,
)
from platewise.operators.propagation import propagate_valence, build_word_edges
from platewise.operators.summaries import find_unlisted_words
from platewise.operators.valence import PhraseValenceModel


def rating_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's rating label and fixed label ID. Both are null for unrated reviews."""
    reviews = Corpus(spark, data_dir).reviews
    return reviews.select(
        "review_id", "true_label", label_id(col("true_label")).alias("label_id")
    )


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's space-separated lowercase tokens (words, clitics and punctuation) and token count."""
    tokenized = Corpus(spark, data_dir).texts.withColumn(
        "tokens", tokenize(col("review"))
    )
    return tokenized.select(
        "review_id",
        array_join("tokens", " ").alias("tokens"),
        size("tokens").alias("token_count"),
    )


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's lemmatised text and word count, excluding stop words and non-alphabetic tokens."""
    corpus = Corpus(spark, data_dir)
    return corpus.cleaner.words(corpus.texts).select(
        "review_id",
        array_join("words", " ").alias("clean_review"),
        size("words").alias("word_count"),
    )


def valence_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lexicon word's valence contribution after capitalisation, booster, negation and contrast rules."""
    corpus = Corpus(spark, data_dir)
    return corpus.valence.explain(corpus.texts).select(
        "review_id", "position", "word", "contribution"
    )


def valence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's score and label from the valence model."""
    corpus = Corpus(spark, data_dir)
    return corpus.valence.score(corpus.texts).select(
        "review_id", "valence_score", "valence_label"
    )


def valence_scores_special_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `valence_scores`, but also handle idioms and phrases such as "never so", "at least" and "kind of"."""
    corpus = Corpus(spark, data_dir)
    model = PhraseValenceModel(
        *corpus.tables("valence_lexicon", "rule_words", "special_phrases")
    )
    return model.score(corpus.texts).select(
        "review_id", "valence_score", "valence_label"
    )


def polarity_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opinion phrase's polarity and subjectivity after modifier, negation and exclamation rules."""
    corpus = Corpus(spark, data_dir)
    phrases = corpus.polarity.explain(corpus.texts)
    return phrases.select(
        "review_id", "position", "phrase", "negated", "polarity", "subjectivity"
    )


def polarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's polarity, subjectivity and label from the polarity model, with its rating label."""
    corpus = Corpus(spark, data_dir)
    scored = corpus.polarity.score(corpus.texts)
    return scored.select(
        "review_id", "true_label", "polarity", "subjectivity", "polarity_label"
    )


def rating_text_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews whose rating contradicts both lexicon models, for moderation and error analysis."""
    corpus = Corpus(spark, data_dir)
    mismatches = find_contradictions(corpus.score(corpus.texts))
    return mismatches.select(
        "review_id",
        "restaurant",
        "rating",
        "true_label",
        "valence_score",
        "polarity",
        "review",
    )


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valence model's out-of-vocabulary words with their associated ratings."""
    corpus = Corpus(spark, data_dir)
    word_lists = [
        corpus.table(name).select("word")
        for name in ("stop_words", "valence_lexicon", "rule_words")
    ]
    return find_unlisted_words(corpus.texts, reduce(DataFrame.union, word_lists))


def lexicon_word_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each valence word's agreement with ratings, to find entries unreliable for restaurant reviews."""
    corpus = Corpus(spark, data_dir)
    return compute_word_reliability(corpus.valence.explain(corpus.texts))


def propagate_word_valence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate valences for out-of-vocabulary words by propagating known ones over the word adjacency graph."""
    corpus = Corpus(spark, data_dir)
    return propagate_valence(
        build_word_edges(corpus.cleaner.clean(corpus.texts)),
        corpus.table("valence_lexicon"),
    )
