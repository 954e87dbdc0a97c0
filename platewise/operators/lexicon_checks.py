"""Evaluation of both lexicon models against star labels. `scored` must have `true_label` and the models' columns."""

from itertools import combinations, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from platewise.functions.labels import LABELS, NEGATIVE, POSITIVE, valence_label
from platewise.operators import metrics
from platewise.operators.labelling import filter_labelled
from platewise.placement import create_local_df

LEXICON_MODELS = ("valence", "polarity")
_NUM_THRESHOLDS = 100


def tally_lexicon_models(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `metrics.tally` for both models over the labelled reviews."""
    return metrics.tally(filter_labelled(scored), LEXICON_MODELS, group_cols)


def find_contradictions(scored: DataFrame) -> DataFrame:
    """Return the reviews for which both models predict the opposite of the star label."""
    opposite = when(col("true_label") == POSITIVE, NEGATIVE).otherwise(POSITIVE)
    non_neutral = scored.where(col("true_label").isin(NEGATIVE, POSITIVE))
    return non_neutral.where(
        (col("valence_label") == opposite) & (col("polarity_label") == opposite)
    )


def compute_word_reliability(explanations: DataFrame) -> DataFrame:
    """Compute how often the sign of each word's contribution in `ValenceModel.explain` matches the star label.

    Only positive and negative reviews are included. Low `agreement` suggests an unreliable lexicon entry.
    """
    aligned_contribution = col("contribution") * when(
        col("true_label") == POSITIVE, 1
    ).otherwise(-1)
    by_word = explanations.where(col("true_label").isin(NEGATIVE, POSITIVE)).groupBy(
        "word"
    )
    counts = by_word.agg(
        count("*").alias("uses"), count_if(aligned_contribution > 0).alias("with_stars")
    )
    return counts.withColumn("agreement", col("with_stars") / col("uses"))


def compute_lexicon_roc_auc(scored: DataFrame) -> DataFrame:
    """Compute one-vs-rest ROC AUC per model and label. For Neutral, scores closer to 0 rank higher."""
    scores = filter_labelled(scored).select(
        "true_label", col("valence_score").alias("valence"), "polarity"
    )
    by_model = scores.unpivot("true_label", LEXICON_MODELS, "model", "score")
    counts = by_model.groupBy("true_label", "model", "score").count()
    score = col("score")
    one_vs_rest = metrics.explode_one_vs_rest(
        counts, [-score, -F.abs(score), score], col("count")
    )
    all_pairs = create_local_df(
        scored.sparkSession,
        product(LEXICON_MODELS, LABELS),
        "model string, label string",
    )
    auc = all_pairs.join(
        metrics.compute_roc_auc(one_vs_rest, all_pairs.columns),
        all_pairs.columns,
        "left",
    )
    return auc.fillna(0, ["n_label", "n_other"])


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Compute the valence model's accuracy at each neutral threshold from 0.01 to 1, and flag the best one.

    Thresholds are evaluated on the counts of distinct scores, of which there are at most 20,001 per label.
    """
    counts = filter_labelled(scored).groupBy("true_label", "valence_score").count()
    # A zero-weight row keeps every threshold in the result when there are no labelled reviews.
    padded = counts.unionByName(
        scored.sparkSession.range(1).toDF("count"), allowMissingColumns=True
    )
    threshold = col("cut_hundredths")
    trials = padded.withColumn(
        "cut_hundredths", explode(sequence(lit(1), lit(_NUM_THRESHOLDS)))
    )
    trials = trials.withColumn(
        "valence_label",
        valence_label(col("valence_score"), threshold / _NUM_THRESHOLDS),
    )
    summary = metrics.summarize(
        metrics.tally(trials, ["valence"], ["cut_hundredths"], weight="count")
    )
    is_best = row_number().over(Window.orderBy(desc("correct"), threshold)) == 1
    return summary.select(
        threshold, "correct", "accuracy", "weighted_f1", is_best.alias("is_best")
    )


def compute_rater_agreement(scored: DataFrame) -> DataFrame:
    """Compute Cohen's kappa for each pair of raters (stars and models), over the reviews labelled by both."""
    raters = {"stars": "true_label"} | {
        model: f"{model}_label" for model in LEXICON_MODELS
    }
    pairs = [
        struct(
            lit(a).alias("rater_a"),
            lit(b).alias("rater_b"),
            metrics.confusion_matrix_agg(raters[a], raters[b], weight="count").alias(
                "matrix"
            ),
        )
        for a, b in combinations(raters, 2)
    ]
    confusion_matrices = (
        scored.groupBy(*raters.values()).count().agg(array(*pairs).alias("pairs"))
    )
    return metrics.cohen_kappa(confusion_matrices.select(inline("pairs")))
