"""Summary tables of the reviews, used by the standard charts."""

from collections.abc import Sequence
from math import pi, sqrt

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    exp,
    explode,
    floor,
    lag,
    least,
    lit,
    log1p,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from platewise.functions.display import MAX_STARS, abbreviate_name
from platewise.functions.labels import label_counts, label_id
from platewise.functions.scores import (
    polarity_to_decimal,
    valence_to_decimal,
    round_score,
)
from platewise.functions.text import alphabetic_tokens, is_blank
from platewise.functions.times import utc_month
from platewise.operators.labelling import filter_labelled
from platewise.operators.ordering import top_per_group, with_position
from platewise.operators.scorecards import mean_valence, filter_has_restaurant

NameRules = Sequence[tuple[str, str]]
_VALENCE_SCALE = 10_000


def replace_text_with_blank_flag(reviews: DataFrame) -> DataFrame:
    """Replace the review text with an `is_blank` flag."""
    return reviews.withColumn("is_blank", is_blank(col("review"))).drop("review")


def compute_corpus_counts(reviews: DataFrame) -> DataFrame:
    """Return one row of review, restaurant and data quality counts for the output of `replace_text_with_blank_flag`."""
    rating = col("rating")
    return reviews.agg(
        count("*").alias("n"),
        count_distinct("restaurant").alias("restaurants"),
        count_if(col("restaurant").isNull()).alias("no_restaurant"),
        count_if(rating.isNull()).alias("unrated"),
        count_if(~rating.between(1, MAX_STARS)).alias("rating_out_of_range"),
        count_if("is_blank").alias("no_text"),
    )


def compute_label_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews per star label, with each label's percentage and rank by count."""
    counts = filter_labelled(reviews).groupBy("true_label").agg(count("*").alias("n"))
    rank_window = Window.orderBy(desc("n"), label_id(col("true_label")))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "percent": 100 * col("n") / F.sum("n").over(total_window),
            "position": row_number().over(rank_window),
        }
    )


def count_labels_by_restaurant(reviews: DataFrame, name_rules: NameRules) -> DataFrame:
    """Count reviews per restaurant and star label. Names are abbreviated after grouping, so no two are merged."""
    counts = [*label_counts(col("true_label")), count("*").alias("n")]
    return _with_short_name(
        filter_labelled(filter_has_restaurant(reviews))
        .groupBy("restaurant")
        .agg(*counts),
        name_rules,
    )


def rank_by_mean_rating(reviews: DataFrame, name_rules: NameRules) -> DataFrame:
    """Assign every restaurant a `position` by descending mean rating, with unrated restaurants last."""
    means = (
        filter_has_restaurant(reviews)
        .groupBy("restaurant")
        .agg(count("rating").alias("n"), avg("rating").alias("avg_rating"))
    )
    ranked = with_position(
        means, [], [desc_nulls_last("avg_rating"), "restaurant"], "position"
    )
    return _with_short_name(ranked, name_rules)


def build_score_histogram(scored: DataFrame, bins: int = 12) -> DataFrame:
    """Build an equal-width histogram over each star label's range of valence scores, including empty bins.

    Scores are first scaled to integer ten-thousandths and pre-aggregated. This makes the bin edges exact and limits
    the window to 20,001 rows per label.
    """
    scaled_score = F.round(col("valence_score") * _VALENCE_SCALE).cast("long")
    counts = (
        filter_labelled(scored)
        .groupBy("true_label", scaled_score.alias("step"))
        .count()
    )
    lowest, highest = (
        agg_fn("step").over(Window.partitionBy("true_label"))
        for agg_fn in (F.min, F.max)
    )
    padding = when(lowest == highest, _VALENCE_SCALE // 2).otherwise(0)
    with_range = counts.withColumns(
        {"low": lowest - padding, "width": highest - lowest + 2 * padding}
    )
    score_bin = least(
        floor((col("step") - col("low")) * bins / col("width")) + 1, lit(bins)
    )

    def bin_edge(edge_index: Column) -> Column:
        return round_score(
            (col("low") * bins + col("width") * edge_index) / (bins * _VALENCE_SCALE)
        )

    return (
        with_range.withColumn("bin", explode(sequence(lit(1), lit(bins))))
        .groupBy(
            "true_label",
            "bin",
            bin_edge(col("bin") - 1).alias("bin_low"),
            bin_edge(col("bin")).alias("bin_high"),
        )
        .agg(F.sum(when(col("bin") == score_bin, col("count")).otherwise(0)).alias("n"))
    )


def get_scatter_points(scored: DataFrame) -> DataFrame:
    """Return the polarity and subjectivity of every labelled review."""
    return filter_labelled(scored).select(
        "review_id", "true_label", "polarity", "subjectivity"
    )


def build_scatter_grid(scored: DataFrame) -> DataFrame:
    """Count each star label's scatter points in grid cells of 0.1 by 0.1."""

    def to_cell(metric: str) -> Column:
        return least(
            floor(polarity_to_decimal(col(metric)) * 10).cast("int"), lit(9)
        ).alias(f"{metric}_cell")

    cells = (
        filter_labelled(scored)
        .groupBy("true_label", to_cell("polarity"), to_cell("subjectivity"))
        .agg(count("*").alias("n"))
    )
    return cells.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("true_label"))
    )


def aggregate_monthly_sentiment(scored: DataFrame) -> DataFrame:
    """Average rating and valence per restaurant and UTC month, with the valence change from the prior calendar month."""
    monthly = _group_by_restaurant_and_month(scored).agg(
        count("*").alias("n"),
        avg("rating").alias("avg_rating"),
        mean_valence().alias("mean"),
    )
    window = Window.partitionBy("restaurant").orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(window), 1) == col(
        "month_start"
    )
    change = when(is_consecutive, col("mean") - lag("mean").over(window))
    return monthly.withColumns(
        {"valence_avg": round_score(col("mean")), "valence_change": round_score(change)}
    ).drop("mean")


def detect_sentiment_shifts(
    scored: DataFrame, min_reviews: int = 5, alpha: float = 0.05
) -> DataFrame:
    """Find the UTC month with the strongest change point in each restaurant's mean valence.

    Strength is Student's `t_statistic` with pooled variance, negative for a decline. Each segment needs `min_reviews`
    dated reviews, and the pooled variance must be non-zero. Testing many months inflates false positives, so the
    `p_value` is multiplied by `months_tried` (Bonferroni correction). A shift `is_significant` if the result is below
    `alpha`, which bounds the false positive rate. The window runs over monthly aggregates, not individual reviews.
    """
    score = valence_to_decimal(col("valence_score"))
    monthly = _group_by_restaurant_and_month(scored).agg(
        count("*").alias("n"),
        F.sum(score).alias("sum"),
        F.sum(score * score).alias("squares"),
    )
    window = Window.partitionBy("restaurant").orderBy("month_start")

    def segment_stats(start: int, end: int) -> Column:
        n, total, squares = (
            F.sum(name).over(window.rowsBetween(start, end))
            for name in ("n", "sum", "squares")
        )
        sum_sq_dev = F.round(squares.cast("double") - total.cast("double") ** 2 / n, 12)
        return struct(
            n.alias("n"),
            (total.cast("double") / n).alias("mean"),
            sum_sq_dev.alias("deviations"),
        )

    before, after = col("before"), col("after")
    dof = before["n"] + after["n"] - 2
    sum_sq_dev = before["deviations"] + after["deviations"]
    t = (after["mean"] - before["mean"]) / F.sqrt(
        sum_sq_dev / dof * (1 / before["n"] + 1 / after["n"])
    )
    candidates = (
        monthly.withColumns(
            {
                "before": segment_stats(Window.unboundedPreceding, -1),
                "after": segment_stats(0, Window.unboundedFollowing),
            }
        )
        .where(
            (before["n"] >= min_reviews)
            & (after["n"] >= min_reviews)
            & (sum_sq_dev > 0)
        )
        .withColumn("t_statistic", F.round(t, 6))
        .withColumn("months_tried", count("*").over(Window.partitionBy("restaurant")))
    )
    strongest = top_per_group(
        candidates,
        ["restaurant"],
        [F.abs("t_statistic").desc(), "month_start"],
        1,
        "place",
    )
    p_value = least(
        col("months_tried") * _two_sided_p_value(col("t_statistic"), dof), lit(1.0)
    )
    return strongest.select(
        "restaurant",
        "month_start",
        before["n"].alias("n_before"),
        after["n"].alias("n_after"),
        round_score(before["mean"]).alias("valence_before"),
        round_score(after["mean"]).alias("valence_after"),
        "t_statistic",
        "months_tried",
        round_score(p_value).alias("p_value"),
        (p_value < alpha).alias("is_significant"),
    )


def _two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return a slightly conservative two-sided p-value for a t-statistic with `dof` degrees of freedom.

    Wallace (1959) converts t to a normal deviate, and formula 7.1.13 of Abramowitz and Stegun bounds its tails.
    """
    half_z_sq = (dof - 0.5) * log1p(t * t / dof) / 2
    return (
        2
        * exp(-half_z_sq)
        / (sqrt(pi) * (F.sqrt(half_z_sq) + F.sqrt(half_z_sq + 4 / pi)))
    )


def find_unlisted_words(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the alphabetic words missing from `lexicon`, with their review counts per star label.

    `lean` ranges from -1 (only negative reviews use the word) to 1. Words are aggregated before the anti-join, so
    each is joined only once.
    """
    words = reviews.withColumn(
        "word", explode(array_distinct(alphabetic_tokens(col("review"))))
    )
    counts = words.groupBy("word").agg(
        count("*").alias("n"), *label_counts(col("true_label"))
    )
    negative = col("negative")
    neutral = col("neutral")
    positive = col("positive")
    net_sentiment = try_divide(positive - negative, negative + neutral + positive)
    return counts.join(lexicon, "word", "left_anti").withColumn("lean", net_sentiment)


def _group_by_restaurant_and_month(reviews: DataFrame) -> GroupedData:
    dated = filter_has_restaurant(reviews).where(col("posted_at").isNotNull())
    return dated.groupBy("restaurant", utc_month(col("posted_at")).alias("month_start"))


def _with_short_name(restaurants: DataFrame, rules: NameRules) -> DataFrame:
    abbreviated = abbreviate_name(col("restaurant"), rules).alias("short_name")
    return restaurants.select(
        "restaurant", abbreviated, *restaurants.drop("restaurant").columns
    )
