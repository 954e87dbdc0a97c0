"""Recommend restaurants for a batch of dish queries, a single query, or each user's query history."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from platewise.corpus import Corpus, self_cleaning
from platewise.functions.scores import BlendWeights
from platewise.jobs.annotation import Trainer, get_or_create_annotations, score_mentions
from platewise.jobs.dish_index import DishIndex
from platewise.jobs.training import fit_on_all, fit_on_split
from platewise.operators import searches, tastes
from platewise.operators.mentions import FoodTagger, explode_foods, searchable_foods
from platewise.operators.ranking import (
    blended_ranking,
    get_top_restaurants,
    with_badges,
)
from platewise.operators.scorecards import full_scorecards, build_classified_scorecards
from platewise.operators.term_search import TermSearch, match_whole_words_by_join
from platewise.placement import (
    can_broadcast,
    collect_word_list,
    create_local_df,
    lookup_join,
    materialize,
    run_concurrently,
)
from platewise.sources.outputs import Output

log = logging.getLogger(__name__)

ANSWER_COLUMNS = (
    "food string, restaurant string, rank int, rank_tag string, reviews_found long, avg_rating double, "
    "star_bar string, valence_avg double, valence_pos long, valence_neg long, polarity_avg double, polarity_pos long, "
    "polarity_neg long, classifier_pos long, classifier_neg long, classifier_ratio double, combined_score double, "
    "score_band string, snippet string"
)
_METRIC_COLUMNS = ["valence_avg", "polarity_avg", "classifier_ratio", "combined_score"]


class Recommendation(NamedTuple):
    """Result of a single query. If the status is not ok, `ranking` is empty and `try_instead` lists every `food`."""

    status: str
    food: str | None
    ranking: DataFrame
    try_instead: DataFrame


def rank_all(
    corpus: Corpus,
    tagger: FoodTagger,
    weights: BlendWeights = BlendWeights(),
    trainer: Trainer = fit_on_split,
) -> DataFrame:
    """Rank restaurants for each of the tagger's dishes. Only reviews that mention one of them are scored."""
    return blended_ranking(
        full_scorecards(
            explode_foods(score_mentions(corpus, tagger.with_foods, trainer))
        ),
        weights,
    )


@self_cleaning
def recommend_all(
    corpus: Corpus,
    output_dir: str,
    places: int = 3,
    weights: BlendWeights = BlendWeights(),
) -> Output:
    """Publish `answers` for all queries, the full `rankings` for the queried dishes, and `searchable_foods`."""

    def resolve_queries() -> tuple[DataFrame, list[str]]:
        queries = materialize(corpus.resolved_queries().select("query_id", "food"))
        return (
            queries,
            collect_word_list(queries.select("food").distinct())["food"].to_pylist(),
        )

    corpus.prepare("tagger", "texts", "cleaner", "valence", "polarity")
    scored, (resolved, queried_foods), foods = run_concurrently(
        corpus.spark,
        lambda: score_mentions(corpus, corpus.tagger.with_foods),
        resolve_queries,
        lambda: searchable_foods(corpus.table("food_keywords")),
    )
    mentions = explode_foods(scored).join(
        broadcast(create_local_df(corpus.spark, zip(queried_foods), "food string")),
        "food",
    )
    rankings = blended_ranking(full_scorecards(mentions), weights)
    answers = searches.answer(resolved, get_top_restaurants(rankings, places)).select(
        "query_id",
        "rank",
        "status",
        "food",
        "restaurants_found",
        "restaurant",
        "reviews_found",
        *_METRIC_COLUMNS,
        "snippet"
    )
    tables = {"answers": answers, "rankings": rankings, "searchable_foods": foods}
    return Output(corpus.spark, output_dir).publish(tables)


@self_cleaning
def recommend_for_users(
    corpus: Corpus,
    output_dir: str,
    places: int = 3,
    weights: BlendWeights = BlendWeights(),
) -> Output:
    """Publish `user_recommendations`, the restaurants that best cover all the dishes each user searched for.

    `user_demand` contains query counts per user and dish, and `dish_rankings` the full ranking shared by all users.
    This job does no evaluation, so the classifier is trained on all labelled reviews.
    """
    corpus.prepare("tagger", "texts", "cleaner", "valence", "polarity")
    output = Output(corpus.spark, output_dir)
    with output.update() as update:
        ranking, query_counts = run_concurrently(
            corpus.spark,
            lambda: update.replace(
                "dish_rankings", rank_all(corpus, corpus.tagger, weights, fit_on_all)
            ),
            lambda: update.replace(
                "user_demand", tastes.count_queries_by_user(corpus.resolved_queries())
            ),
        )
        update.replace(
            "user_recommendations",
            tastes.find_best_matches(query_counts, ranking, places),
        )
    return output


@self_cleaning
def recommend_unlisted(
    corpus: Corpus, output_dir: str, weights: BlendWeights = BlendWeights()
) -> Output:
    """Rank restaurants for queries that match no dish, using a whole-word search for the query text in the reviews.

    Publishes the full `unlisted_rankings` for queries with matches, and `still_unanswered` for those without.
    """
    unmatched = searches.count_unmatched_queries(corpus.resolved_queries())
    unmatched = materialize(unmatched.where(col("normalized").rlike(r"\P{Punct}")))
    terms = unmatched.select(col("normalized").alias("term"))

    def tag_query_terms(reviews: DataFrame) -> DataFrame:
        # Unlike the dictionary, these terms grow with query volume and may be too large to broadcast.
        if not can_broadcast(terms):
            return match_whole_words_by_join(reviews, terms, "foods")
        return reviews.withColumn(
            "foods", TermSearch(terms).hits(col("review"), whole_words=True)["term"]
        )

    ranking = blended_ranking(
        full_scorecards(explode_foods(score_mentions(corpus, tag_query_terms))), weights
    )
    ranking = ranking.withColumnRenamed("food", "normalized")
    with_query_counts = lookup_join(ranking, unmatched, "normalized")
    return Output(corpus.spark, output_dir).publish(
        {
            "unlisted_rankings": with_query_counts.select(
                *ranking.columns[:3], "queries", *ranking.columns[3:]
            ),
            "still_unanswered": unmatched.join(
                ranking.where("rank = 1"), "normalized", "left_anti"
            ),
        }
    )


def recommend_one(
    corpus: Corpus, output_dir: str, query: str, weights: BlendWeights = BlendWeights()
) -> Recommendation:
    """Answer a single query from the dish's precomputed totals in `output_dir`.

    The first query annotates the reviews and indexes them by dish. Subsequent queries, and queries for an unknown
    dish, do not scan the reviews.
    """
    query_df = create_local_df(
        corpus.spark, [(0, query)], "query_id bigint, query_text string"
    )
    food = next((row.food for row in corpus.resolver.resolve(query_df).collect()), None)
    foods = corpus.table("food_keywords").select("food").orderBy("food")
    empty_ranking = create_local_df(corpus.spark, [], ANSWER_COLUMNS)
    if food is None:
        log.warning("no dish matches %r", query)
        return Recommendation(searches.UNKNOWN_FOOD, None, empty_ranking, foods)

    index = DishIndex(corpus, get_or_create_annotations(corpus, output_dir))
    if not index.restaurants_found(food):
        log.warning("no review mentions %r", food)
        return Recommendation(searches.NO_REVIEWS, food, empty_ranking, foods)
    ranking = with_badges(
        blended_ranking(
            build_classified_scorecards(index.totals(food), "snippet"), weights
        ),
        "combined_score",
    )
    return Recommendation(
        searches.OK, food, ranking.select(*empty_ranking.columns), foods.limit(0)
    )
