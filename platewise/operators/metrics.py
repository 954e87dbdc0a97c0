"""Classification metrics for predicted versus true labels.

`tally` aggregates the predictions into a 3x3 confusion matrix in a single pass. Metrics and reports are then
derived from that one row per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    lit,
    posexplode,
    size,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
)

from platewise.functions.arrays import total
from platewise.functions.labels import LABELS, label_id, label_name
from platewise.functions.scores import ratio_or_zero

METRICS = ("precision", "recall", "f1")
SUMMARY_METRICS = ("accuracy", *(f"weighted_{metric}" for metric in METRICS))


def confusion_matrix_agg(
    actual: str, predicted: str, weight: str | None = None
) -> Column:
    """Aggregate two label columns into `matrix[actual][predicted]`, ignoring rows with a null label."""

    def cell_sql(row: str, column: str) -> str:
        return f"coalesce(sum({weight or 1}) FILTER (WHERE {actual} = '{row}' AND {predicted} = '{column}'), 0)"

    return array(
        *(array(*(expr(cell_sql(row, column)) for column in LABELS)) for row in LABELS)
    )


def tally(
    df: DataFrame,
    models: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group and `model`, with the confusion `matrix` of `true_label` versus `<model>_label`.

    `weight` names a count column for pre-aggregated input, where each row represents several reviews.
    """
    matrices = [
        confusion_matrix_agg("true_label", f"{model}_label", weight).alias(model)
        for model in models
    ]
    return (
        df.groupBy(*by)
        .agg(*matrices)
        .unpivot(list(by), list(models), "model", "matrix")
    )


def confusion_matrix(matrices: DataFrame) -> DataFrame:
    """Explode each matrix into nine rows: `actual`, `predicted`, the count `n` and the actual label's `support`."""
    matrix_rows = matrices.select("*", posexplode("matrix").alias("row", "counts"))
    return matrix_rows.select("*", posexplode("counts").alias("column", "n")).select(
        *_get_group_keys(matrices),
        label_name(col("row")).alias("actual"),
        label_name(col("column")).alias("predicted"),
        "n",
        _count(col("counts")).alias("support"),
    )


def compute_label_metrics(matrices: DataFrame) -> DataFrame:
    """Return `support`, `predicted`, `correct`, `precision`, `recall` and `f1` for each matrix and `label`."""
    return matrices.select(
        *_get_group_keys(matrices), inline(_per_label_metrics(col("matrix")))
    )


def summarize(matrices: DataFrame) -> DataFrame:
    """Add `n`, `correct`, the `SUMMARY_METRICS` and the `labels` array. Division by zero yields 0."""
    labels = matrices.withColumn("labels", _per_label_metrics(col("matrix")))
    counts = labels.withColumns(
        {"n": _count(col("labels.support")), "correct": _count(col("labels.correct"))}
    )

    def weighted_avg(metric: str) -> Column:
        return ratio_or_zero(
            total(transform("labels", lambda label: label[metric] * label["support"])),
            col("n"),
        )

    accuracy = ratio_or_zero(col("correct"), col("n"))
    return counts.withColumns(
        {
            "accuracy": accuracy,
            **{f"weighted_{name}": weighted_avg(name) for name in METRICS},
        }
    )


def compute_model_metrics(matrices: DataFrame) -> DataFrame:
    """Return `n`, accuracy, and support-weighted precision, recall and F1 for each matrix."""
    return summarize(matrices).select(*_get_group_keys(matrices), "n", *SUMMARY_METRICS)


def classification_report(matrices: DataFrame) -> DataFrame:
    """Return six rows per matrix: the three labels, their macro and weighted averages, and accuracy (under `f1`).

    The macro average excludes labels that appear in neither the true labels nor the predictions.
    """
    present = F.filter(
        "labels", lambda label: label["support"] + label["predicted"] > 0
    )

    def build_row(name: Column, values: Sequence[Column], support: Column) -> Column:
        metric_cols = [
            value.cast("double").alias(metric) for metric, value in zip(METRICS, values)
        ]
        return struct(name.alias("line"), *metric_cols, support.alias("support"))

    per_label = transform(
        "labels", lambda x: build_row(x["label"], [x[m] for m in METRICS], x["support"])
    )
    overall = array(
        build_row(
            lit("macro"),
            [ratio_or_zero(total(present[m]), size(present)) for m in METRICS],
            col("n"),
        ),
        build_row(lit("weighted"), [col(f"weighted_{m}") for m in METRICS], col("n")),
        build_row(lit("accuracy"), [lit(None), lit(None), col("accuracy")], col("n")),
    )
    return summarize(matrices).select(
        *_get_group_keys(matrices), inline(concat(per_label, overall))
    )


def compute_error_breakdown(matrices: DataFrame) -> DataFrame:
    """Return accuracy, weighted F1, and counts of overpredictions (`too_kind`) and underpredictions (`too_harsh`)."""
    label_ids = range(len(LABELS))
    upper_triangle = [
        (lower, higher) for lower in label_ids for higher in label_ids if lower < higher
    ]
    n_over = sum(col("matrix")[lower][higher] for lower, higher in upper_triangle)
    n_under = sum(col("matrix")[higher][lower] for lower, higher in upper_triangle)
    return summarize(matrices).select(
        *_get_group_keys(matrices),
        "n",
        "accuracy",
        "weighted_f1",
        n_over.alias("too_kind"),
        n_under.alias("too_harsh"),
    )


def cohen_kappa(matrices: DataFrame) -> DataFrame:
    """Compute Cohen's kappa from observed `agreement` and `chance` agreement. Division by zero yields null."""
    n = col("n")
    marginal_dot = total(
        transform(
            "labels", lambda label: label["support"].cast("double") * label["predicted"]
        )
    )
    rates = summarize(matrices).select(
        *_get_group_keys(matrices),
        "n",
        try_divide("correct", n).alias("agreement"),
        try_divide(marginal_dot, n.cast("double") * n).alias("chance"),
    )
    return rates.withColumn(
        "kappa", try_divide(col("agreement") - col("chance"), 1 - col("chance"))
    )


def compute_roc_auc(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC `auc` per group: the probability that a positive sample outscores a negative one.

    `samples` has the score `evidence` and the counts `n_label` (positives) and `n_other` (negatives); ties count half.
    Samples are compared within balanced range partitions, then across them, so no task sorts a whole group.
    """

    def negatives_below(keys: Sequence[str], order_by: str) -> Column:
        return (
            F.sum("n_other").over(Window.partitionBy(*keys).orderBy(order_by))
            - col("n_other")
        ).cast("double")

    count_aggs = [F.sum("n_label").alias("n_label"), F.sum("n_other").alias("n_other")]
    partition_stats = (
        samples.groupBy(*by, "evidence")
        .agg(*count_aggs)
        .repartitionByRange(*by, "evidence")
        .withColumn("band", spark_partition_id())
        .withColumn(
            "wins",
            col("n_label")
            * (negatives_below([*by, "band"], "evidence") + col("n_other") / 2),
        )
        .groupBy(*by, "band")
        .agg(*count_aggs, F.sum("wins").alias("wins"))
    )
    return (
        partition_stats.withColumn(
            "wins", col("wins") + col("n_label") * negatives_below(by, "band")
        )
        .groupBy(*by)
        .agg(
            *count_aggs,
            try_divide(
                F.sum("wins"), F.sum("n_label").cast("double") * F.sum("n_other")
            ).alias("auc"),
        )
    )


def explode_one_vs_rest(
    df: DataFrame, scores: Sequence[Column], weight: Column
) -> DataFrame:
    """Explode each row into one sample per `label` for `compute_roc_auc`. `scores` must be in `LABELS` order."""
    samples = df.select("*", posexplode(array(*scores)).alias("code", "evidence"))
    n_label = when(label_id(col("true_label")) == col("code"), weight).otherwise(0)
    return samples.withColumns(
        {
            "label": label_name(col("code")),
            "n_label": n_label,
            "n_other": weight - n_label,
        }
    )


def _get_group_keys(matrices: DataFrame) -> list[str]:
    return [name for name in matrices.columns if name != "matrix"]


def _count(counts: Column) -> Column:
    return sum(counts[i] for i in range(len(LABELS)))


def _per_label_metrics(matrix: Column) -> Column:
    def compute_metrics(row: Column, label_idx: Column) -> Column:
        support, correct = _count(row), row[label_idx]
        predicted = _count(transform(matrix, lambda matrix_row: matrix_row[label_idx]))
        return struct(
            label_name(label_idx).alias("label"),
            support.alias("support"),
            predicted.alias("predicted"),
            correct.alias("correct"),
            ratio_or_zero(correct, predicted).alias("precision"),
            ratio_or_zero(correct, support).alias("recall"),
            ratio_or_zero(2 * correct, predicted + support).alias("f1"),
        )

    return transform(matrix, compute_metrics)
