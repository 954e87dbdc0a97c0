"""Rating and sentiment aggregates per dish and restaurant."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    lit,
    struct,
    try_divide,
    unix_micros,
    xxhash64,
)

from platewise.functions.labels import NEGATIVE, POSITIVE
from platewise.functions.scores import (
    polarity_to_decimal,
    valence_to_decimal,
    scale_to_ten,
    round_score,
)
from platewise.functions.text import split_sentences
from platewise.functions.times import SECONDS_PER_DAY
from platewise.operators.mentions import FoodTagger, explode_foods
from platewise.operators.valence import ValenceModel

SCORECARD_KEY = ["food", "restaurant"]
LABEL_COUNT_COLUMNS = [
    f"{model}_{label}"
    for model in ("valence", "polarity", "classifier")
    for label in ("pos", "neg")
]
HALF_LIVES_PER_ERA = 256


def filter_has_restaurant(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a non-null restaurant. Names are compared exactly, so only null counts as missing."""
    return reviews.where(col("restaurant").isNotNull())


def explode_restaurant_sentences(reviews: DataFrame) -> DataFrame:
    """Explode reviews that have a restaurant into one row per `sentence`."""
    return filter_has_restaurant(reviews).select(
        "review_id",
        "restaurant",
        explode(split_sentences(col("review"))).alias("sentence"),
    )


def aggregate_scorecard_totals(mentions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate scorecard sums and counts. Unlike means, they can be updated incrementally as reviews change."""
    return mentions.groupBy(*SCORECARD_KEY).agg(*_sums(), *extra_aggs)


def build_scorecards(totals: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Derive the mean rating and each lexicon model's mean score and label counts from `aggregate_scorecard_totals`."""
    return totals.select(
        *SCORECARD_KEY,
        "reviews_found",
        try_divide("rating_sum", "rated").alias("avg_rating"),
        round_score(try_divide("valence_sum", "reviews_found")).alias("valence_avg"),
        "valence_pos",
        "valence_neg",
        round_score(try_divide("polarity_sum", "reviews_found")).alias("polarity_avg"),
        "polarity_pos",
        "polarity_neg",
        *extra_cols,
    )


def aggregate_classified_totals(mentions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Extend `aggregate_scorecard_totals` with the classifier's label counts."""
    return aggregate_scorecard_totals(
        mentions, *_label_count_aggs("classifier"), *extra_aggs
    )


def build_classified_scorecards(
    totals: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Build scorecards with the classifier's label counts and positive ratio from `aggregate_classified_totals`."""
    positive_ratio = (col("classifier_pos") / col("reviews_found")).alias(
        "classifier_ratio"
    )
    return build_scorecards(
        totals, "classifier_pos", "classifier_neg", positive_ratio, *extra_cols
    )


def aggregate_totals_with_snippet(mentions: DataFrame) -> DataFrame:
    """Compute the totals of `aggregate_classified_totals` and a sample review's `snippet` in a single aggregation."""
    totals = _aggregate_with_sample(
        mentions, *_sums(), *_label_count_aggs("classifier")
    )
    return totals.withColumn("snippet", col("sample.snippet")).drop("sample")


def full_scorecards(mentions: DataFrame) -> DataFrame:
    """Build scorecards with the classifier's label counts and a sample review's snippet."""
    return build_classified_scorecards(
        aggregate_totals_with_snippet(mentions), "snippet"
    )


def build_decayed_scorecards(mentions: DataFrame, half_life_days: float) -> DataFrame:
    """Compute the three models' means with exponential time decay relative to each scorecard's `last_posted`.

    Undated reviews get the weight of the oldest dated one. Weights are first summed relative to the start of their
    `era`, a time bucket short enough to avoid overflow, and each scorecard's few eras are then rescaled. This avoids
    joining the latest timestamp back to the reviews.
    """
    metrics = {
        "valence_avg": col("valence_score"),
        "polarity_avg": col("polarity"),
        "classifier_ratio": (col("classifier_label") == POSITIVE).cast("double"),
    }

    def to_half_lives(timestamp: Column | str) -> Column:
        return unix_micros(timestamp) / (half_life_days * SECONDS_PER_DAY * 1e6)

    weight = coalesce(F.pow(2.0, to_half_lives("posted_at") - col("era")), lit(1.0))
    era_totals = (
        mentions.withColumn(
            "era",
            floor(to_half_lives("posted_at") / HALF_LIVES_PER_ERA) * HALF_LIVES_PER_ERA,
        )
        .groupBy(*SCORECARD_KEY, "era")
        .agg(
            F.min("posted_at").alias("first"),
            F.max("posted_at").alias("last"),
            F.sum(weight).alias("weight"),
            *(F.sum(weight * value).alias(name) for name, value in metrics.items()),
        )
    )
    earliest, latest = (
        to_half_lives(agg.over(Window.partitionBy(*SCORECARD_KEY)))
        for agg in (F.min("first"), F.max("last"))
    )
    scaled = era_totals.withColumn(
        "scale", coalesce(F.pow(2.0, coalesce("era", earliest) - latest), lit(1.0))
    )
    weighted_means = [
        round_score(expr(f"sum(scale * {name}) / sum(scale * weight)")).alias(name)
        for name in metrics
    ]
    return scaled.groupBy(*SCORECARD_KEY).agg(
        F.max("last").alias("last_posted"), *weighted_means
    )


def compute_valence_scores(mentions: DataFrame) -> DataFrame:
    """Compute a `score` out of ten per dish and restaurant using only the valence model. Supports streaming input."""
    totals = mentions.groupBy(*SCORECARD_KEY).agg(
        count("*").alias("reviews_found"),
        avg("rating").alias("avg_rating"),
        F.sum(valence_to_decimal(col("valence_score"))).alias("valence_sum"),
    )
    return totals.withColumn(
        "score", scale_to_ten(col("valence_sum") / col("reviews_found"))
    )


def sample_reviews(mentions: DataFrame) -> DataFrame:
    """Return the first review with positive valence per dish and restaurant, falling back to the first review."""
    return _aggregate_with_sample(mentions).select(
        *SCORECARD_KEY, "sample.review_id", "sample.valence_label", "sample.snippet"
    )


def build_sentence_scorecards(
    reviews: DataFrame, tagger: FoodTagger, valence_model: ValenceModel
) -> DataFrame:
    """Build valence scorecards using only the sentences that mention the dish."""
    return (
        explode_foods(
            valence_model.score(
                tagger.mentioning(explode_restaurant_sentences(reviews), "sentence"),
                "sentence",
            )
        )
        .groupBy(*SCORECARD_KEY)
        .agg(
            count("*").alias("sentences"),
            count_distinct("review_id").alias("reviews_found"),
            round_score(mean_valence()).alias("valence_avg"),
            *_label_count_aggs("valence"),
        )
    )


def mean_valence() -> Column:
    """Return an aggregate expression for the mean `valence_score` as an unrounded decimal."""
    return F.sum(valence_to_decimal(col("valence_score"))) / count("*")


def _sums() -> list[Column]:
    return [
        count("*").alias("reviews_found"),
        count("rating").alias("rated"),
        F.sum(coalesce("rating", lit(0))).alias("rating_sum"),
        F.sum(valence_to_decimal(col("valence_score"))).alias("valence_sum"),
        F.sum(polarity_to_decimal(col("polarity"))).alias("polarity_sum"),
        *_label_count_aggs("valence"),
        *_label_count_aggs("polarity"),
    ]


def _label_count_aggs(model: str) -> list[Column]:
    label = col(f"{model}_label")
    return [
        count_if(label == POSITIVE).alias(f"{model}_pos"),
        count_if(label == NEGATIVE).alias(f"{model}_neg"),
    ]


def _aggregate_with_sample(mentions: DataFrame, *aggs: Column) -> DataFrame:
    """Aggregate by dish and restaurant, and select a `sample` review for each group.

    Spark sorts the mentions to select the sample, which is fast only when keys differ in their eight-byte sort prefix.
    All mentions of a dish would share the prefix of its name, so a hash of the full key is the first grouping column.
    """
    is_fallback = (col("valence_label") != POSITIVE).alias("is_second_choice")
    sample = F.min(struct(is_fallback, "review_id", "valence_label", "snippet")).alias(
        "sample"
    )
    return (
        mentions.withColumn("_hash", xxhash64(*SCORECARD_KEY))
        .groupBy("_hash", *SCORECARD_KEY)
        .agg(*aggs, sample)
        .drop("_hash")
    )
