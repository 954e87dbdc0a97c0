"""Queries that score and rank the restaurants for each dish."""

from pyspark.sql import DataFrame, SparkSession

from platewise.corpus import Corpus
from platewise.functions.scores import BlendWeights
from platewise.jobs import backtest, maintenance, recommendation, refreshing
from platewise.jobs.annotation import score_mentions
from platewise.operators import ranking, scorecards
from platewise.operators.classifier import PROBABILITY_COLUMNS
from platewise.operators.effects import fit_effects
from platewise.operators.mentions import FoodTagger, explode_foods
from platewise.operators.opinions import get_top_opinions
from platewise.placement import map_concurrently, keeping_only_result, store
from platewise.sources.folders import create_scratch_folder
from platewise.sources.starter_lists import WORD_LISTS, load_starter_list


def recommend_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three restaurants for each search query's dish, or the reason there are no results."""
    return recommendation.recommend_all(
        Corpus(spark, data_dir), create_scratch_folder(spark, "answers")
    ).read("answers")


def recommend_for_one_query(
    spark: SparkSession, data_dir: str, query: str = " Pot Pies "
) -> DataFrame:
    """Return the full ranking for a single search query, including display columns."""
    result = recommendation.recommend_one(
        Corpus(spark, data_dir), create_scratch_folder(spark, "annotation"), query
    )
    return result.ranking.drop(*scorecards.LABEL_COUNT_COLUMNS)


def recommend_with_starter_lists(
    spark: SparkSession, data_dir: str, query: str = " Pot Pies "
) -> DataFrame:
    """Return the full ranking and per-model label counts for a search query, using the built-in word lists."""
    corpus = Corpus(
        spark, data_dir, **{name: load_starter_list(spark, name) for name in WORD_LISTS}
    )
    return recommendation.recommend_one(
        corpus, create_scratch_folder(spark, "annotation"), query
    ).ranking


def recommend_unlisted_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """For queries that match no dish, rank the restaurants whose reviews contain the query text."""
    output = recommendation.recommend_unlisted(
        Corpus(spark, data_dir), create_scratch_folder(spark, "unlisted")
    )
    return output.read("unlisted_rankings")


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three restaurants that best cover all the dishes each user has searched for."""
    output = recommendation.recommend_for_users(
        Corpus(spark, data_dir), create_scratch_folder(spark, "users")
    )
    return output.read("user_recommendations")


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ranking built from reviews before July 2024 with later ratings for the same dish."""
    return backtest.backtest(
        Corpus(spark, data_dir), create_scratch_folder(spark, "backtest")
    ).read("backtest")


def refresh_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blended ranking before and after applying all edits and feed lines."""
    output = refreshing.refresh_rankings(
        Corpus(spark, data_dir), create_scratch_folder(spark, "rankings")
    )
    return output.read(refreshing.RANKING)


@keeping_only_result
def rank_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all restaurants for each dish by the blended score of the three sentiment models."""
    corpus = Corpus(spark, data_dir)
    return recommendation.rank_all(corpus, corpus.tagger)


@keeping_only_result
def rank_by_whole_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blended ranking using whole-word matching, with rank changes relative to substring matching."""
    corpus = Corpus(spark, data_dir)
    whole_word_tagger = FoodTagger(corpus.table("food_keywords"), whole_words=True)

    def apply_both_taggers(reviews: DataFrame) -> DataFrame:
        return corpus.tagger.with_foods(
            whole_word_tagger.with_foods(reviews).withColumnRenamed(
                "foods", "whole_foods"
            )
        )

    def build_ranking(foods_col: str) -> DataFrame:
        return ranking.blended_ranking(
            scorecards.full_scorecards(explode_foods(scored, foods_col))
        )

    scored = store(
        score_mentions(corpus, apply_both_taggers).drop(
            "clean_review", *PROBABILITY_COLUMNS
        )
    )
    return ranking.compare_with_substring_ranking(
        *map_concurrently(spark, build_ranking, ["whole_foods", "foods"])
    )


@keeping_only_result
def rank_with_recency(
    spark: SparkSession, data_dir: str, half_life_days: float = 180
) -> DataFrame:
    """Return the blended ranking with time-decayed review weights, so restaurants that have declined rank lower."""
    corpus = Corpus(spark, data_dir)
    scored = score_mentions(corpus, corpus.tagger.with_foods)
    mentions = explode_foods(
        store(scored.drop("clean_review", "snippet", *PROBABILITY_COLUMNS))
    )
    decayed = scorecards.build_decayed_scorecards(mentions, half_life_days)
    unweighted = scorecards.build_classified_scorecards(
        scorecards.aggregate_classified_totals(mentions)
    )
    return ranking.compare_with_unweighted_ranking(
        *map_concurrently(spark, ranking.blended_ranking, [decayed, unweighted])
    )


def blend_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top restaurant per dish with each model left out in turn, to assess ranking stability."""
    default_weights = BlendWeights()
    blends = {
        f"without_{model}": default_weights.without(model)
        for model in default_weights._fields
    }
    return ranking.get_winners_by_blend(rank_restaurants(spark, data_dir), blends)


def restaurant_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and both lexicon models' predictions by mentioned dish and restaurant."""
    corpus = Corpus(spark, data_dir).prepare("texts", "tagger", "valence", "polarity")
    return scorecards.build_scorecards(
        scorecards.aggregate_scorecard_totals(
            explode_foods(corpus.score(corpus.mentioning()))
        )
    )


def refresh_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored scorecards after applying all edits, rescoring only the edited reviews."""
    output = maintenance.refresh_scorecards(
        Corpus(spark, data_dir), create_scratch_folder(spark, "scorecards")
    )
    return output.read(maintenance.SCORECARDS).drop(*maintenance.RUNNING_SUMS)


def representative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one truncated sample review per dish and restaurant."""
    return scorecards.sample_reviews(Corpus(spark, data_dir).valence_mentions())


def food_sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each dish using only the sentences that mention it, so unrelated remarks do not affect its score."""
    corpus = Corpus(spark, data_dir).prepare("texts", "tagger", "valence")
    return scorecards.build_sentence_scorecards(
        corpus.texts, corpus.tagger, corpus.valence
    )


def food_praise_and_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent praise and complaint words per dish and restaurant, with an example review."""
    corpus = Corpus(spark, data_dir, whole_words=True).prepare(
        "texts", "tagger", "polarity"
    )
    return get_top_opinions(corpus.texts, corpus.tagger, corpus.polarity)


def rank_by_valence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all restaurants for each dish by valence score alone, including display columns."""
    return ranking.build_valence_ranking(_load_valence_scores(spark, data_dir))


def rank_with_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank restaurants by smoothed score, so a single very positive review does not outrank many good ones."""
    smoothed = ranking.build_smoothed_ranking(_load_valence_scores(spark, data_dir))
    return smoothed.select(
        "food", "restaurant", "rank", "plain_rank", "reviews_found", "adjusted_score"
    )


def best_foods_per_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's three best-reviewed dishes."""
    return ranking.get_best_foods(rank_by_valence(spark, data_dir))


def ranking_against_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between the sentiment and star rating rankings for each dish."""
    return ranking.compute_rating_correlation(_load_valence_scores(spark, data_dir))


def restaurant_food_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate restaurant and dish effects on valence, each controlling for the other."""
    return fit_effects(_load_valence_scores(spark, data_dir))


def _load_valence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.compute_valence_scores(Corpus(spark, data_dir).valence_mentions())
