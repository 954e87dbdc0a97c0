"""Approximate aggregations using mergeable, fixed-size sketches."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from platewise.functions.text import extract_unigrams_and_bigrams
from platewise.functions.times import utc_day

# 2^14 registers give a standard error of about 0.8%.
HLL_PRECISION = 14
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# A frequent-items sketch overcounts by less than 2.7 / counters of the total. Using this many counters per
# potentially frequent term keeps the error under 14% of the reporting threshold.
COUNTERS_PER_TERM = 20
MERGE_SHARDS = 256


def build_reach_sketches(mentions: DataFrame) -> DataFrame:
    """Count reviews and build a HyperLogLog sketch of restaurants per dish and `period` (a UTC month, or "undated")."""
    period = coalesce(date_format(utc_day(col("posted_at")), "yyyy-MM"), lit("undated"))
    # Hash names first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("restaurant"), HLL_PRECISION)
    by_period = mentions.groupBy("food", period.alias("period"))
    return by_period.agg(count("*").alias("reviews_found"), sketch.alias("sketch"))


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct restaurants per dish and period from `build_reach_sketches`, plus an "all" rollup per dish."""
    with_rollup = sketches.withColumn("period", explode(array("period", lit("all"))))
    return with_rollup.groupBy("food", "period").agg(
        F.sum("reviews_found").alias("reviews_found"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("restaurants_estimate"),
    )


def estimate_score_quantiles(scored_reviews: DataFrame) -> DataFrame:
    """Compute each restaurant's review count and approximate `QUANTILES` of its valence scores."""
    estimates = percentile_approx(
        "valence_score", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return scored_reviews.groupBy("restaurant").agg(
        count("*").alias("n"), *quantile_cols
    )


def find_frequent_terms(
    cleaned_reviews: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find the unigrams and bigrams that make up at least `min_share` of each star label's term occurrences.

    Counts are never underestimated, so no frequent term is missed, but terms just below the threshold may be included.
    Only sketches are shuffled, and they are merged in two stages so that no task receives one from every partition.
    """
    max_terms = ceil(2 / min_share)
    counters = ceil(COUNTERS_PER_TERM / min_share)
    shard = (spark_partition_id() % MERGE_SHARDS).alias("shard")
    occurrences = cleaned_reviews.select(
        "true_label",
        shard,
        explode(extract_unigrams_and_bigrams(col("clean_review"))).alias("term"),
    )
    shard_sketches = occurrences.groupBy("true_label", "shard").agg(
        expr(f"approx_top_k_accumulate(term, {counters})").alias("sketch"),
        count("*").alias("n"),
    )
    top_terms_by_label = shard_sketches.groupBy("true_label").agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {counters}), {max_terms})"
        ).alias("top"),
        F.sum("n").alias("label_total"),
    )
    terms = top_terms_by_label.select(
        "true_label", inline_outer("top").alias("term", "count_estimate"), "label_total"
    )
    return terms.where(col("count_estimate") / col("label_total") >= min_share)
