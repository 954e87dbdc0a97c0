"""Detect dish mentions in reviews."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    posexplode,
    size,
    sort_array,
    try_divide,
    when,
)

from platewise.functions.arrays import eval_once
from platewise.functions.display import snippet
from platewise.operators.ordering import with_position
from platewise.operators.term_search import TermSearch
from platewise.sources.dictionary import explode_search_terms


class FoodTagger:
    """Match dish dictionary terms against lowercased raw text.

    Terms are matched as substrings unless `whole_words` is set, so "pie" also matches "piece".
    """

    def __init__(self, keywords: DataFrame, whole_words: bool = False):
        self.keywords = keywords
        self.whole_words = whole_words
        self.terms = explode_search_terms(keywords).select("food", "term")
        self._search = TermSearch(self.terms)

    def with_foods(self, reviews: DataFrame, text_col: str = "review") -> DataFrame:
        """Add `foods`, an array of the dishes mentioned. To filter on it, use `mentioning`."""
        return reviews.withColumn("foods", self._foods(text_col))

    def mentioning(self, reviews: DataFrame, text_col: str = "review") -> DataFrame:
        """Return the rows that mention a dish, with a `foods` column. Score them before calling `explode_foods`."""
        return reviews.withColumn("foods", eval_once(self._foods(text_col))).where(
            size("foods") > 0
        )

    def _foods(self, text_col: str) -> Column:
        return array_distinct(
            self._search.hits(col(text_col), self.whole_words)["food"]
        )

    def tag(self, reviews: DataFrame) -> DataFrame:
        """Return one row per review and mentioned `food`, with the number of matched terms as `terms_found`."""
        matches = self._search.find(reviews, "_hits", col("review"), self.whole_words)
        terms_found = size(F.filter("_hits.food", lambda food: food == col("food")))
        tagged = matches.withColumn("food", explode(array_distinct("_hits.food")))
        return tagged.withColumn("terms_found", terms_found).drop("_hits")

    def false_hits(self, reviews: DataFrame) -> DataFrame:
        """Count the reviews that match each term as a substring and as a whole word."""
        matches = self._search.find(reviews, "anywhere", col("review"))
        matches = self._search.find(matches, "whole", col("review"), whole_words=True)
        counts = (
            matches.select(
                explode(array_distinct("anywhere.term")).alias("term"), "whole"
            )
            .groupBy("term")
            .agg(
                count("*").alias("substring_reviews"),
                count_if(array_contains("whole.term", col("term"))).alias(
                    "whole_word_reviews"
                ),
            )
        )
        substring_only = col("substring_reviews") - col("whole_word_reviews")
        audit = (
            self.terms.join(counts, "term", "left")
            .select(*self.terms.columns, *counts.columns[1:])
            .fillna(0)
        )
        return audit.withColumn(
            "inside_share", try_divide(substring_only, col("substring_reviews"))
        )

    def catalogue(self, reviews: DataFrame) -> DataFrame:
        """Return every dish with its alphabetical position and its review and restaurant counts."""
        counts = (
            explode_foods(self.mentioning(reviews))
            .groupBy("food", "restaurant")
            .count()
        )
        food_counts = counts.groupBy("food").agg(
            F.sum("count").alias("reviews_found"),
            count("restaurant").alias("restaurants_found"),
        )
        return (
            searchable_foods(self.keywords).join(food_counts, "food", "left").fillna(0)
        )


def replace_review_with_snippet(reviews: DataFrame) -> DataFrame:
    """Replace the `review` column, if present, with a `snippet` column."""
    if "review" not in reviews.columns:
        return reviews
    return reviews.withColumn("snippet", snippet(col("review"))).drop("review")


def explode_foods(mentions: DataFrame, foods_col: str = "foods") -> DataFrame:
    """Explode `foods_col` into one row per `food`, truncating the review first to avoid duplicating long text."""
    return (
        replace_review_with_snippet(mentions)
        .withColumn("food", explode(foods_col))
        .drop(foods_col)
    )


def searchable_foods(keywords: DataFrame) -> DataFrame:
    """Return the dictionary's dishes with their alphabetical `position`."""
    numbered = with_position(keywords.select("food"), [], ["food"], "position")
    return numbered.withColumn("position", col("position").cast("int"))


def compute_cooccurrence(mentions: DataFrame, total_reviews: int) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of dishes mentioned in the same review.

    Reviews are pre-aggregated by dish set, so only distinct sets are exploded into pairs. Self-pairs are
    included to get each dish's review count in the same pass.
    """
    food_sets = mentions.groupBy(sort_array("foods").alias("foods")).count()
    pairs = (
        food_sets.select("count", "foods", posexplode("foods").alias("index", "food_a"))
        .withColumn(
            "food_b", explode(F.slice("foods", col("index") + 1, size("foods")))
        )
        .groupBy("food_a", "food_b")
        .agg(F.sum("count").alias("together"))
    )
    is_self_pair = col("food_a") == col("food_b")

    def review_count(food_col: str) -> Column:
        return F.max(when(is_self_pair, col("together"))).over(
            Window.partitionBy(food_col)
        )

    count_product = col("reviews_a").cast("double") * col("reviews_b")
    return (
        pairs.withColumns(
            {"reviews_a": review_count("food_a"), "reviews_b": review_count("food_b")}
        )
        .where(~is_self_pair)
        .withColumn(
            "lift", col("together").cast("double") * total_reviews / count_product
        )
    )
