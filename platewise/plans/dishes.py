"""Queries for dish mentions in reviews and dish searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from platewise.corpus import Corpus
from platewise.functions.labels import NEGATIVE
from platewise.jobs import insights
from platewise.operators import searches
from platewise.operators.mentions import compute_cooccurrence, explode_foods
from platewise.operators.scorecards import compute_valence_scores
from platewise.operators.sketches import estimate_reach
from platewise.sources.folders import create_scratch_folder

_MENTION_COLUMNS = ["review_id", "food", "restaurant", "terms_found"]


def tag_food_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each review with the dishes it mentions, using substring matching."""
    corpus = Corpus(spark, data_dir)
    return corpus.tagger.tag(corpus.texts).select(*_MENTION_COLUMNS)


def tag_whole_word_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each review with the dishes it mentions, using whole-word matching."""
    corpus = Corpus(spark, data_dir, whole_words=True)
    return corpus.tagger.tag(corpus.texts).select(*_MENTION_COLUMNS)


def reviews_for_one_food(
    spark: SparkSession, data_dir: str, food: str = "pie", label: str | None = NEGATIVE
) -> DataFrame:
    """Return the reviews that mention a dish, filtered by star label unless `label` is None."""
    corpus = Corpus(spark, data_dir)
    reviews = (
        corpus.reviews
        if label is None
        else corpus.reviews.where(col("true_label") == label)
    )
    return (
        corpus.tagger_for(food)
        .mentioning(reviews)
        .select("review_id", "restaurant", "rating", "review")
    )


def substring_false_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each dictionary term matches only as a substring of other words."""
    corpus = Corpus(spark, data_dir)
    return corpus.tagger.false_hits(corpus.texts)


def food_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all searchable dishes alphabetically, with review and restaurant counts."""
    corpus = Corpus(spark, data_dir)
    return corpus.tagger.catalogue(corpus.texts)


def foods_mentioned_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dish pairs that co-occur in reviews, to suggest related dishes and detect overlapping entries."""
    corpus = Corpus(spark, data_dir)
    return compute_cooccurrence(
        corpus.tagger.mentioning(corpus.texts), corpus.reviews.count()
    )


def approx_food_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct restaurant count for each dish, per month and overall, from stored sketches."""
    output = insights.sketch_food_reach(
        Corpus(spark, data_dir), create_scratch_folder(spark, "reach")
    )
    return estimate_reach(output.read("reach_sketches"))


def resolve_food_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each search query to a dish, if any, and report the tier of the matching rule."""
    return (
        Corpus(spark, data_dir)
        .resolved_queries()
        .select("query_id", "normalized", "food", "tier")
    )


def unanswered_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the searches that return no recommendation, with the reason and how many people make them."""
    corpus = Corpus(spark, data_dir).prepare("resolver", "tagger", "texts")
    return searches.find_unanswered_queries(
        corpus.resolved_queries(), explode_foods(corpus.mentioning())
    )


def suggest_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest dish for each unmatched search, such as a misspelling."""
    corpus = Corpus(spark, data_dir)
    return searches.suggest(corpus.resolved_queries(), corpus.table("food_keywords"))


def shadowed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find searches that resolve to one dish because of dictionary order, despite a fuller match with another."""
    corpus = Corpus(spark, data_dir)
    return searches.find_shadowed_matches(
        corpus.resolved_queries(), corpus.table("food_keywords")
    )


def food_demand_and_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dish's search volume with the number of restaurants reviewed positively for it."""
    corpus = Corpus(spark, data_dir).prepare("resolver", "tagger", "valence", "texts")
    scores = compute_valence_scores(corpus.valence_mentions())
    return searches.compare_demand_and_supply(
        corpus.resolved_queries(), scores, corpus.table("food_keywords")
    )
