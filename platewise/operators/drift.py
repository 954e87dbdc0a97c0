"""Per-signal distribution drift between each day's reviews and a baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    log2,
    map_from_arrays,
    try_divide,
    when,
)

from platewise.functions.scores import round_score
from platewise.functions.text import extract_unigrams_and_bigrams
from platewise.operators.features import Vocabulary
from platewise.operators.labelling import UNRATED
from platewise.placement import create_local_df

SIGNALS = ("stars", "valence", "polarity", "foods", "terms")
OTHER_TERM = "(other)"
_CATEGORY_KEY = ["signal", "category"]


def count_categories(
    reviews: DataFrame, vocabulary: Vocabulary, *group_cols: str
) -> DataFrame:
    """Count the observations `n` per `signal` and `category` in one pass over the reviews.

    Requires the three label columns, `foods` and `clean_review`. Out-of-vocabulary terms are mapped to one category
    before the shuffle, so the result size is bounded by the vocabulary plus the food dictionary.
    """
    signal_values = [
        array(coalesce("true_label", lit(UNRATED))),
        array("valence_label"),
        array("polarity_label"),
        col("foods"),
        extract_unigrams_and_bigrams(col("clean_review")),
    ]
    signals = map_from_arrays(lit(list(SIGNALS)), array(*signal_values))
    observations = reviews.select(
        *group_cols, explode(signals).alias("signal", "values")
    ).select(*group_cols, "signal", explode("values").alias("value"))
    terms = broadcast(
        create_local_df(reviews.sparkSession, zip(vocabulary.terms), "term string")
    )
    is_oov = (col("signal") == "terms") & col("term").isNull()
    return (
        observations.join(terms, col("value") == col("term"), "left")
        .groupBy(
            *group_cols,
            "signal",
            when(is_oov, OTHER_TERM).otherwise(col("value")).alias("category")
        )
        .agg(F.count("*").alias("n"))
    )


def compute_js_divergence(
    baseline: DataFrame, daily: DataFrame, day_col: str
) -> DataFrame:
    """Join the daily and baseline `count_categories` results and add their Jensen-Shannon `divergence` in bits.

    It is 0 for identical distributions, 1 for disjoint ones, and null if either side has no observations.
    """
    day_signals = (
        daily.select(day_col)
        .distinct()
        .withColumn("signal", explode(lit(list(SIGNALS))))
    )
    expected = day_signals.join(baseline.withColumnRenamed("n", "n_baseline"), "signal")
    joined = expected.join(
        daily.withColumnRenamed("n", "n_day"), [day_col, *_CATEGORY_KEY], "full"
    ).fillna(0)
    window = Window.partitionBy(day_col, "signal")
    distributions = joined.withColumns(
        {
            name: try_divide(count, F.sum(count).over(window))
            for name, count in zip("pq", ("n_baseline", "n_day"))
        }
    )
    p, q = col("p"), col("q")

    def kl_term(prob: Column) -> Column:
        return when(prob > 0, prob * log2(2 * prob / (p + q))).otherwise(prob)

    divergence = round_score(F.sum((kl_term(p) + kl_term(q)) / 2).over(window))
    return distributions.select(
        day_col, *_CATEGORY_KEY, "n_baseline", "n_day", divergence.alias("divergence")
    )
