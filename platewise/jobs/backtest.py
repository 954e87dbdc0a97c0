"""Backtest point-in-time restaurant rankings against later reviews."""

from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from platewise.corpus import Corpus, self_cleaning
from platewise.functions.display import score_band
from platewise.functions.labels import POSITIVE
from platewise.functions.times import timestamp_literal
from platewise.jobs.annotation import score_mentions
from platewise.jobs.training import fit_on_all
from platewise.operators.labelling import filter_labelled
from platewise.operators.mentions import explode_foods
from platewise.operators.ranking import blended_ranking
from platewise.operators.scorecards import (
    SCORECARD_KEY,
    build_classified_scorecards,
    aggregate_classified_totals,
    filter_has_restaurant,
)
from platewise.placement import materialize
from platewise.sources.outputs import Output

CUT_OFF = datetime(2024, 7, 1, tzinfo=timezone.utc)
_RECOMMENDATION_COLUMNS = [
    *SCORECARD_KEY,
    "rank",
    "reviews_found",
    "valence_avg",
    "polarity_avg",
    "classifier_pos",
    "combined_score",
]


@self_cleaning
def backtest(corpus: Corpus, output_dir: str, cut_off: datetime = CUT_OFF) -> Output:
    """Publish `backtest`, the ranking as of a cutoff joined with later ratings, and `band_outcomes`.

    The vocabulary and classifier are fitted only on reviews before the cutoff. Undated reviews are excluded. A naive
    `cut_off` is treated as UTC.
    """
    is_before_cutoff = col("posted_at") < timestamp_literal(cut_off)
    scored = score_mentions(
        corpus.restricted(is_before_cutoff), corpus.tagger.with_foods, fit_on_all
    )
    ranking = blended_ranking(
        build_classified_scorecards(aggregate_classified_totals(explode_foods(scored)))
    )
    later_mentions = explode_foods(
        corpus.tagger.mentioning(
            filter_has_restaurant(
                filter_labelled(corpus.restricted(~is_before_cutoff).texts)
            )
        )
    )
    outcomes = later_mentions.groupBy(*SCORECARD_KEY).agg(
        count("*").alias("later_reviews"),
        count_if(col("true_label") == POSITIVE).alias("later_positive"),
        F.sum("rating").alias("stars"),
    )
    banded = ranking.select(
        *_RECOMMENDATION_COLUMNS, score_band(col("combined_score")).alias("score_band")
    )
    joined = materialize(
        banded.join(outcomes, SCORECARD_KEY, "left").fillna(
            0, ["later_reviews", "later_positive"]
        )
    )
    review_count = F.sum("later_reviews")
    band_outcomes = joined.groupBy("score_band").agg(
        review_count.alias("later_reviews"),
        try_divide(F.sum("later_positive"), review_count).alias("positive_share"),
        try_divide(F.sum("stars"), review_count).alias("later_avg_rating"),
    )
    results = joined.withColumn(
        "later_avg_rating", try_divide("stars", "later_reviews")
    ).drop("stars")
    return Output(corpus.spark, output_dir).publish(
        {"backtest": results, "band_outcomes": band_outcomes}
    )
