"""Resolve free-text search queries to dishes and analyse the results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    length,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from platewise.functions.arrays import eval_once
from platewise.functions.display import score_band
from platewise.functions.text import strip
from platewise.operators.term_search import TermSearch
from platewise.placement import lookup_join, materialize, deduplicate
from platewise.sources.dictionary import explode_search_terms

# Inputs that end a session instead of searching for a dish.
QUIT_COMMANDS = ("quit", "exit", "q")
IS_NAME, OVERLAPS_TERM, OVERLAPS_NAME = 1, 2, 3
OK = "ok"
UNKNOWN_FOOD = "unknown_food"
NO_REVIEWS = "no_reviews"


class FoodResolver:
    """Resolves query text to a single dish in the dictionary.

    Match tiers, in priority order: (1) the text equals a dish's name; (2) it contains one of a dish's terms, or is a
    substring of one; (3) it contains the dish's name, or is a substring of it. Ties within a tier are broken by
    dictionary order, even if a later dish is a closer match.
    """

    def __init__(self, keywords: DataFrame):
        def build_candidates(df: DataFrame, text_col: str, tier: int) -> DataFrame:
            match = struct(lit(tier).alias("tier"), "food_order", "food")
            return df.select(col(text_col).alias("term"), match.alias("match"))

        candidates = build_candidates(
            explode_search_terms(keywords), "term", OVERLAPS_TERM
        ).union(
            build_candidates(keywords.where(col("food") != ""), "food", OVERLAPS_NAME)
        )
        # Enumerate every substring of every term so that "term contains query text" becomes an equi-join.
        substrings = (
            candidates.withColumn("start", explode(sequence(lit(1), length("term"))))
            .withColumn("end", explode(sequence("start", length("term"))))
            .select(
                substring("term", "start", col("end") - col("start") + 1).alias("term"),
                "match",
            )
            .union(build_candidates(keywords, "food", IS_NAME))
        )
        self._fragments = substrings.groupBy(col("term").alias("normalized")).agg(
            F.min("match").alias("_as_fragment")
        )
        self._search = TermSearch(candidates)

    def resolve(self, queries: DataFrame) -> DataFrame:
        """Add `normalized`, `food` and `tier` to a batch or streaming DataFrame of `(query_id, query_text, ...)`.

        Queries are deduplicated by `query_id`. Blank queries and quit commands are dropped.
        """
        normalized = queries.withColumn(
            "normalized", eval_once(lower(strip(col("query_text"))))
        ).drop("query_text")
        deduplicated = deduplicate(
            normalized.where(~col("normalized").isin("", *QUIT_COMMANDS)), "query_id"
        )
        with_substring_match = lookup_join(
            deduplicated, self._fragments, "normalized", "left"
        )
        matched = self._search.find(with_substring_match, "_within", col("normalized"))
        best_match = least(array_min("_within.match"), col("_as_fragment"))
        return matched.select(
            *deduplicated.columns,
            best_match["food"].alias("food"),
            best_match["tier"].alias("tier")
        )


def answer_status(food: Column, has_reviews: Column) -> Column:
    """Return `OK` if a query can be answered, otherwise `UNKNOWN_FOOD` or `NO_REVIEWS`."""
    return when(food.isNull(), UNKNOWN_FOOD).when(has_reviews, OK).otherwise(NO_REVIEWS)


def answer(resolved: DataFrame, top_restaurants: DataFrame) -> DataFrame:
    """Join queries to the top restaurants for their dish. A query with no results gets a single row with rank 0."""
    answers = lookup_join(
        resolved.select("query_id", "food"), top_restaurants, "food", "left"
    )
    status = answer_status(col("food"), col("rank").isNotNull())
    return answers.withColumn("status", status).fillna(0, ["rank", "restaurants_found"])


def find_unanswered_queries(resolved: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return distinct query texts with no recommendation, with query and user counts and first and last timestamps."""
    reviewed_foods = mentions.select("food", lit(True).alias("is_served")).distinct()
    return (
        lookup_join(resolved, reviewed_foods, "food", "left")
        .withColumn("status", answer_status(col("food"), col("is_served")))
        .where(col("status") != OK)
        .groupBy("normalized", "status", "food")
        .agg(
            *_demand_aggs(),
            F.min("asked_at").alias("first_asked"),
            F.max("asked_at").alias("last_asked")
        )
    )


def count_unmatched_queries(resolved: DataFrame) -> DataFrame:
    """Count the `queries` for each `normalized` text that matches no dish."""
    return (
        resolved.where(col("food").isNull())
        .groupBy("normalized")
        .agg(count("*").alias("queries"))
    )


def suggest(
    resolved: DataFrame, keywords: DataFrame, max_distance: int = 2
) -> DataFrame:
    """For each unmatched query text, suggest the dish whose name or term has the smallest edit distance.

    Each distinct text is compared once, and only with candidates whose length is within `max_distance` of its own.
    """
    unmatched = materialize(count_unmatched_queries(resolved))
    food_names = keywords.select("food", col("food").alias("term"), "food_order")
    length_range = sequence(
        length("term") - max_distance, length("term") + max_distance
    )
    candidates = (
        explode_search_terms(keywords)
        .union(food_names)
        .distinct()
        .withColumn("length", explode(length_range))
    )

    # levenshtein returns -1 when the distance exceeds the threshold.
    distance = levenshtein("normalized", "term", max_distance)
    best_matches = (
        lookup_join(
            unmatched.withColumn("length", length("normalized")), candidates, "length"
        )
        .where(distance >= 0)
        .groupBy("normalized", "queries")
        .agg(
            F.min(struct(distance.alias("distance"), "food_order", "food")).alias(
                "best"
            )
        )
    )
    return unmatched.join(best_matches, ["normalized", "queries"], "left").select(
        "normalized", "queries", col("best.food").alias("suggestion"), "best.distance"
    )


def find_shadowed_matches(resolved: DataFrame, keywords: DataFrame) -> DataFrame:
    """Find query texts that resolved to one dish by dictionary order but contain a longer term for another.

    For example, "kale please" resolves to "ale" if that is listed first. Moving `better_food` up in the dictionary fixes it.
    """
    term_matches = resolved.where(col("tier") == OVERLAPS_TERM)
    query_counts = term_matches.groupBy("normalized", "food").agg(
        count("*").alias("queries")
    )
    with_hits = TermSearch(explode_search_terms(keywords)).find(
        query_counts, "hits", col("normalized")
    )

    def build_sort_key(hit: Column) -> Column:
        is_other_food = hit["food"] != col("food")
        return struct(
            -length(hit["term"]), is_other_food, hit["food_order"], hit.alias("hit")
        )

    best_hit = array_min(transform("hits", build_sort_key))["hit"]
    best_matches = with_hits.select(
        *query_counts.columns,
        best_hit["food"].alias("better_food"),
        best_hit["term"].alias("better_term")
    )
    return best_matches.where(col("better_food") != col("food"))


def compare_demand_and_supply(
    resolved: DataFrame, scores: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Compare each dish's query count with the number of restaurants in `scores` that are in the high score band."""
    demand = resolved.groupBy("food").agg(*_demand_aggs())
    is_high_score = score_band(col("score")) == "high"
    supply = scores.groupBy("food").agg(
        count("*").alias("restaurants_found"),
        count_if(is_high_score).alias("good_restaurants"),
    )
    joined = (
        keywords.select("food")
        .join(demand, "food", "left")
        .join(supply, "food", "left")
        .fillna(0)
    )
    return joined.withColumn(
        "queries_per_good", try_divide("queries", "good_restaurants")
    )


def _demand_aggs() -> list[Column]:
    return [count("*").alias("queries"), count_distinct("user_id").alias("users")]
