"""Rank restaurants for each dish. Ties are broken by restaurant name in code point order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    covar_pop,
    desc,
    min_by,
    stddev_pop,
    struct,
    when,
)

from platewise.functions.display import rank_tag, score_band, star_bar
from platewise.functions.scores import (
    BlendWeights,
    combined_score,
    scale_to_ten,
    round_score,
)
from platewise.operators.ordering import top_per_group, with_mean_rank, with_position
from platewise.operators.scorecards import SCORECARD_KEY, LABEL_COUNT_COLUMNS
from platewise.placement import lookup_join


def with_rank(cards: DataFrame, score_col: str) -> DataFrame:
    """Add a consecutive per-dish `rank` to every restaurant, ordered by `score_col` descending."""
    ranked = with_position(cards, ["food"], _ranking_order(score_col), "rank")
    return ranked.select(
        *SCORECARD_KEY,
        col("rank").cast("int"),
        *(name for name in cards.columns if name not in SCORECARD_KEY)
    )


def get_top_ranked(cards: DataFrame, score_col: str, places: int) -> DataFrame:
    """Return the top `places` rows per dish in `with_rank` order, without a full sort."""
    return top_per_group(cards, ["food"], _ranking_order(score_col), places, "rank")


def blended_ranking(
    cards: DataFrame, weights: BlendWeights = BlendWeights()
) -> DataFrame:
    """Rank scorecards by the three models' blended score. Star ratings are display-only; any `snippet` stays last."""
    blended = cards.withColumn("combined_score", _blended_score(weights))
    return with_rank(
        blended.select(*sorted(blended.columns, key=lambda name: name == "snippet")),
        "combined_score",
    )


def compare_with_substring_ranking(
    whole_word_ranking: DataFrame, substring_ranking: DataFrame
) -> DataFrame:
    """Right-join the whole-word ranking to the substring ranking, adding the positions gained as `rank_change`."""
    baseline = substring_ranking.selectExpr(
        *SCORECARD_KEY,
        "reviews_found AS substring_reviews",
        "combined_score AS substring_score",
        "rank AS substring_rank"
    )
    joined = whole_word_ranking.join(baseline, SCORECARD_KEY, "right").fillna(
        0, ["reviews_found", *LABEL_COUNT_COLUMNS]
    )
    return joined.withColumn("rank_change", col("substring_rank") - col("rank"))


def compare_with_unweighted_ranking(
    decayed_ranking: DataFrame, unweighted_ranking: DataFrame
) -> DataFrame:
    """Join a ranking of `build_decayed_scorecards` output to the unweighted ranking's counts, score and rank."""
    baseline = unweighted_ranking.selectExpr(
        *SCORECARD_KEY,
        "reviews_found",
        "classifier_pos",
        "combined_score AS plain_score",
        "rank AS plain_rank"
    )
    metric_cols = [
        "valence_avg",
        "polarity_avg",
        "classifier_pos",
        "classifier_ratio",
        "combined_score",
    ]
    return decayed_ranking.join(baseline, SCORECARD_KEY).select(
        *SCORECARD_KEY,
        "rank",
        "reviews_found",
        "last_posted",
        *metric_cols,
        "plain_score",
        "plain_rank"
    )


def get_winners_by_blend(
    ranking: DataFrame, blends: dict[str, BlendWeights]
) -> DataFrame:
    """Return the top restaurant per dish and `blend`, breaking ties by its `blended_ranking` rank (`usual_rank`)."""
    scores = [_blended_score(weights).alias(name) for name, weights in blends.items()]
    scored = ranking.select(*SCORECARD_KEY, "rank", *scores).unpivot(
        [*SCORECARD_KEY, "rank"], list(blends), "blend", "score"
    )
    winners = top_per_group(
        scored, ["food", "blend"], [desc("score"), "rank"], 1, "place"
    )
    return winners.select(
        "food", "blend", "restaurant", "score", col("rank").alias("usual_rank")
    )


def build_valence_ranking(valence_scores: DataFrame) -> DataFrame:
    """Rank the output of `compute_valence_scores` and add display badges. No trained model is required."""
    return with_badges(with_rank(valence_scores.drop("valence_sum"), "score"), "score")


def with_badges(ranking: DataFrame, score_col: str) -> DataFrame:
    """Add `rank_tag`, `score_band` and `star_bar` for display."""
    return ranking.withColumns(
        {
            "rank_tag": rank_tag(col("rank")),
            "score_band": score_band(col(score_col)),
            "star_bar": star_bar(col("avg_rating")),
        }
    )


def get_top_restaurants(ranking: DataFrame, places: int) -> DataFrame:
    """Return the top `places` rows per dish, with the dish's total restaurant count as `restaurants_found`."""
    restaurant_counts = ranking.groupBy("food").agg(
        count("*").alias("restaurants_found")
    )
    return ranking.where(col("rank") <= places).join(restaurant_counts, "food")


def build_smoothed_ranking(
    valence_scores: DataFrame, prior_weight: float = 10
) -> DataFrame:
    """Rank `compute_valence_scores` output by Bayesian average, adding `prior_weight` pseudo-reviews at the dish mean.

    Scores based on few reviews shrink toward the mean, while those based on many reviews change little.
    """
    ranking = with_rank(valence_scores.drop("avg_rating"), "score")
    dish_mean = (F.sum("valence_sum") / F.sum("reviews_found")).cast("double")
    means = ranking.groupBy("food").agg(dish_mean.alias("dish_mean"))
    smoothed = (col("valence_sum") + prior_weight * col("dish_mean")) / (
        col("reviews_found") + prior_weight
    )
    adjusted = lookup_join(ranking, means, "food").select(
        *SCORECARD_KEY,
        col("rank").alias("plain_rank"),
        "reviews_found",
        scale_to_ten(smoothed).alias("adjusted_score")
    )
    return with_rank(adjusted, "adjusted_score")


def get_best_foods(ranking: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each restaurant's top dishes from a valence ranking, breaking ties by higher review count."""
    order = [desc("score"), desc("reviews_found"), "food"]
    return top_per_group(ranking, ["restaurant"], order, top_n, "choice").select(
        "restaurant",
        "choice",
        "food",
        "score",
        "reviews_found",
        col("rank").alias("rank_for_food"),
    )


def compute_rating_correlation(valence_scores: DataFrame) -> DataFrame:
    """Compute the per-dish Spearman correlation between `score` and `avg_rating`, and the top restaurant by each."""
    rated = valence_scores.where(col("avg_rating").isNotNull()).select(
        *SCORECARD_KEY, "score", "avg_rating"
    )
    ranks = with_mean_rank(rated, ["food"], "score", "restaurant", "by_text")
    ranks = with_mean_rank(ranks, ["food"], "avg_rating", "restaurant", "by_stars")

    def stddev_or_null(rank_col: str) -> Column:
        # Floating-point error can give a constant column a nonzero stddev, so compare min and max instead.
        return when(F.min(rank_col) < F.max(rank_col), stddev_pop(rank_col))

    def top_restaurant_by(metric_col: str) -> Column:
        return min_by("restaurant", struct(-col(metric_col), "restaurant"))

    correlation = covar_pop("by_text", "by_stars") / (
        stddev_or_null("by_text") * stddev_or_null("by_stars")
    )
    return ranks.groupBy("food").agg(
        count("*").alias("restaurants"),
        round_score(correlation).alias("rank_correlation"),
        top_restaurant_by("score").alias("best_by_text"),
        top_restaurant_by("avg_rating").alias("best_by_stars"),
    )


def _blended_score(weights: BlendWeights) -> Column:
    return combined_score(
        col("valence_avg"), col("polarity_avg"), col("classifier_ratio"), weights
    )


def _ranking_order(score_col: str) -> list[Column]:
    return [desc(score_col), asc("restaurant")]
