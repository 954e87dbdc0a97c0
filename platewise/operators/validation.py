"""Classifier evaluation and tuning on held-out reviews.

`vectors` always means labelled reviews with `features` and a `fold` from 1 to `FOLDS`. Models fitted on the same
vectors share passes over the data. Experiments that need a single held-out set use the last fold.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import combinations, product
from math import sqrt

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from platewise.functions.display import MAX_STARS
from platewise.functions.labels import POSITIVE, label_counts, label_id
from platewise.functions.scores import ratio_or_zero, scale_to_unit
from platewise.operators import metrics
from platewise.operators.classifier import (
    PROBABILITY_COLUMNS,
    Classifier,
    TrainingSpec,
    predict_with_models,
)
from platewise.operators.features import MAX_TERMS, Vocabulary, aggregate_term_totals
from platewise.operators.labelling import FOLDS, TRAIN
from platewise.placement import map_concurrently, create_local_df, materialize

_ALL_FOLDS = range(1, FOLDS + 1)
# The 95th percentile of the chi-squared distribution with one degree of freedom.
CHI2_CRITICAL_VALUE = 3.841


class LabelCounts:
    """Review counts grouped by label and the `parts` columns, computed once and reused across fits."""

    def __init__(self, reviews: DataFrame, *parts: str):
        self._rows = (
            reviews.groupBy("true_label", *parts).agg(count("*").alias("n")).collect()
        )

    def where(self, condition: Callable[[Row], bool]) -> Counter:
        return sum(
            (Counter({row.true_label: row.n}) for row in self._rows if condition(row)),
            Counter(),
        )

    def by(self, column: str) -> Counter:
        return sum((Counter({row[column]: row.n}) for row in self._rows), Counter())

    def training_on(self, folds: Iterable[int], c: float = 1.0) -> TrainingSpec:
        """Build a training spec for the given folds."""
        train_folds = set(folds)
        return TrainingSpec(
            train_folds, self.where(lambda row: row.fold in train_folds), c
        )


def out_of_fold(
    vectors: DataFrame, vocabulary: Vocabulary, counts: LabelCounts | None = None
) -> DataFrame:
    """Predict each review's label with a classifier fitted on the other folds."""
    counts = counts or LabelCounts(vectors, "fold")
    specs = [counts.training_on(set(_ALL_FOLDS) - {fold}) for fold in _ALL_FOLDS]
    models = Classifier.fit_each(vectors, vocabulary, col("fold"), specs)
    return predict_with_models(vectors, models, col("fold") - 1).drop("features")


def predict_out_of_fold_and_fit_split(
    vectors: DataFrame, vocabulary: Vocabulary
) -> tuple[DataFrame, Classifier]:
    """Return out-of-fold predictions and a classifier fitted on the train `split`, sharing passes over the data."""
    counts = LabelCounts(vectors, "split", "fold")
    # Encode fold and split in one ID: the fold number for train rows, and its negation for test rows.
    part_id = when(col("split") == TRAIN, col("fold")).otherwise(-col("fold"))
    fold_specs = [counts.training_on(set(_ALL_FOLDS) - {fold}) for fold in _ALL_FOLDS]
    specs = [
        spec._replace(parts={*spec.parts, *(-fold for fold in spec.parts)})
        for spec in fold_specs
    ]
    specs.append(
        TrainingSpec(set(_ALL_FOLDS), counts.where(lambda row: row.split == TRAIN))
    )
    *fold_models, split_model = Classifier.fit_each(vectors, vocabulary, part_id, specs)
    return (
        predict_with_models(vectors, fold_models, col("fold") - 1).drop("features"),
        split_model,
    )


def fold_accuracies(predictions: DataFrame) -> DataFrame:
    """Compute per-fold accuracy, the mean across folds and a band of one population standard deviation around it."""
    folds = predictions.groupBy("fold").agg(
        count("*").alias("n_test"), _accuracy().alias("accuracy")
    )
    all_folds = Window.partitionBy()
    mean = avg("accuracy").over(all_folds)
    stddev = stddev_pop("accuracy").over(all_folds)
    return folds.select(
        "fold",
        (F.sum("n_test").over(all_folds) - col("n_test")).alias("n_train"),
        "n_test",
        "accuracy",
        mean.alias("cv_mean"),
        stddev.alias("cv_std"),
        (mean - stddev).alias("band_low"),
        (mean + stddev).alias("band_high"),
    )


def cross_validate_without_leakage(
    cleaned: DataFrame, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Cross-validate with each fold's vocabulary fitted on its training data only.

    `cleaned` holds all reviews, with a null `fold` for unrated ones. Terms are counted once per fold, and each
    vocabulary sums the counts of its training folds. `terms_changed` counts its terms absent from the global one.
    """
    counts = LabelCounts(cleaned, "fold")
    fold_sizes = counts.by("fold")
    folds = sorted(fold for fold in fold_sizes if fold is not None)
    subsets = {"all": lit(True)} | {
        f"without_{fold}": col("fold") != fold for fold in folds
    }
    count_cols = ("total_count", "review_count")
    sums = [
        F.sum(when(subsets[subset], col(name))).alias(f"{subset}_{name}")
        for subset, name in product(subsets, count_cols)
    ]
    totals = materialize(
        aggregate_term_totals(cleaned, "fold").groupBy("term").agg(*sums)
    )

    def build_vocabulary(subset: str, n_reviews: int) -> Vocabulary:
        term_counts = totals.select(
            "term", *(col(f"{subset}_{name}").alias(name) for name in count_cols)
        )
        return Vocabulary.from_counts(
            term_counts.where("total_count > 0"), n_reviews, max_terms
        )

    global_terms = set(build_vocabulary("all", sum(fold_sizes.values())).terms)

    def evaluate_fold(fold: int) -> tuple:
        spec = counts.training_on(set(folds) - {fold})
        vocabulary = build_vocabulary(f"without_{fold}", spec.rows)
        (model,) = Classifier.fit_each(
            cleaned.drop("features"), vocabulary, col("fold"), [spec]
        )
        accuracy = (
            model.classify(_split_by_fold(cleaned, fold)[1]).agg(_accuracy()).first()[0]
        )
        idf_sum = sum(entry.idf for entry in vocabulary.entries)
        return (
            fold,
            spec.rows,
            fold_sizes[fold],
            len(set(vocabulary.terms) - global_terms),
            idf_sum,
            accuracy,
        )

    schema = "fold int, n_train bigint, n_test bigint, terms_changed int, idf_sum double, accuracy double"
    return create_local_df(
        cleaned.sparkSession,
        map_concurrently(cleaned.sparkSession, evaluate_fold, folds),
        schema,
    )


def build_label_report(predictions: DataFrame) -> DataFrame:
    """Compute counts, precision, recall, F1 and ROC AUC for each label."""
    probabilities = materialize(
        predictions.select("true_label", "classifier_label", *PROBABILITY_COLUMNS)
    )
    one_vs_rest = metrics.explode_one_vs_rest(
        probabilities, [col(name) for name in PROBABILITY_COLUMNS], lit(1)
    )
    auc_by_label = metrics.compute_roc_auc(one_vs_rest, ["label"]).select(
        "label", "auc"
    )
    return _compute_classifier_metrics(probabilities).join(
        auc_by_label, "label", "left"
    )


def compute_calibration_curve(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Compare mean predicted probability with observed frequency, per label and equal-width probability `bin`."""
    one_vs_rest = metrics.explode_one_vs_rest(
        predictions, [col(name) for name in PROBABILITY_COLUMNS], lit(1)
    )
    bin_number = least(floor(col("evidence") * bins).cast("int") + 1, lit(bins))
    return one_vs_rest.groupBy("label", bin_number.alias("bin")).agg(
        count("*").alias("n"),
        avg("evidence").alias("mean_probability"),
        avg("n_label").alias("observed_share"),
    )


def tune_hyperparameters(
    cleaned: DataFrame,
    sizes: Sequence[int] = (500, 2000),
    c_values: Sequence[float] = (0.1, 1.0, 10.0),
) -> tuple[DataFrame, Classifier]:
    """Run a grid search over vocabulary size and `c`. Return the trials and the most accurate model.

    `cleaned` holds all reviews, with a null `fold` where unrated. Ties go to the smaller size, then the smaller `c`.
    """
    spark = cleaned.sparkSession
    vocabulary = Vocabulary.fit(cleaned, max(sizes))
    train_df, test_df = _split_by_fold(cleaned.drop("features"), FOLDS)
    counts = LabelCounts(train_df, "fold")
    specs = [counts.training_on(counts.by("fold"), c) for c in c_values]

    def fit_models(size: int) -> dict[float, Classifier]:
        return dict(
            zip(
                c_values,
                Classifier.fit_each(train_df, vocabulary.top(size), col("fold"), specs),
            )
        )

    models = dict(zip(sizes, map_concurrently(spark, fit_models, sizes)))
    true_label_prob = array(*PROBABILITY_COLUMNS)[label_id(col("true_label"))]
    log_loss = avg(
        when(true_label_prob > 0, -log(true_label_prob)).otherwise(float("inf"))
    )

    def evaluate_params(params: tuple[int, float]) -> tuple:
        size, c = params
        model = models[size][c]
        return (
            model,
            model.classify(test_df)
            .agg(count("*"), _accuracy().alias("accuracy"), log_loss)
            .first(),
        )

    param_grid = sorted(product(sizes, c_values))
    trials = dict(zip(param_grid, map_concurrently(spark, evaluate_params, param_grid)))
    best_params = max(param_grid, key=lambda params: trials[params][1].accuracy or 0)
    rows = [
        (*params, model.training_rows, *result, params == best_params)
        for params, (model, result) in trials.items()
    ]
    schema = "max_terms int, c double, n_train bigint, n_test bigint, accuracy double, log_loss double, is_best boolean"
    return create_local_df(spark, rows, schema), trials[best_params][0]


def compute_learning_curve(
    vectors: DataFrame, vocabulary: Vocabulary, valence_labels: DataFrame
) -> DataFrame:
    """Compute accuracy after training on one to four folds, with valence and majority-class baselines.

    `valence_labels` has `fold`, `true_label` and `valence_label`.
    """
    is_test = col("fold") == FOLDS
    majority_accuracy = try_divide(
        greatest(*label_counts(col("true_label"))), count("*")
    )
    baselines = (
        valence_labels.where(is_test)
        .agg(_accuracy("valence_label"), majority_accuracy)
        .first()
    )
    counts = LabelCounts(vectors, "fold")
    specs = [
        counts.training_on(_ALL_FOLDS[:folds_used]) for folds_used in range(1, FOLDS)
    ]
    models = Classifier.fit_each(vectors, vocabulary, col("fold"), specs)

    def evaluate(folds_used: int) -> tuple:
        is_train = col("fold") <= folds_used
        predictions = models[folds_used - 1].predict(vectors.where(is_train | is_test))
        sizes = [count_if(condition) for condition in (is_train, is_test)]
        accuracies = [_accuracy(among=condition) for condition in (is_train, is_test)]
        return folds_used, *predictions.agg(*sizes, *accuracies).first(), *baselines

    schema = (
        "folds_used int, n_train bigint, n_test bigint, train_accuracy double, test_accuracy double, "
        "valence_accuracy double, majority_accuracy double"
    )
    return create_local_df(
        vectors.sparkSession,
        map_concurrently(vectors.sparkSession, evaluate, range(1, FOLDS)),
        schema,
    )


def compare_class_weightings(vectors: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute per-label metrics with and without balanced class weights."""
    train_df, test_df = _split_by_fold(vectors, FOLDS)

    def evaluate(weighting: str) -> DataFrame:
        model = Classifier.fit(train_df, vocabulary, balanced=weighting == "balanced")
        return _compute_classifier_metrics(model.predict(test_df)).select(
            lit(weighting).alias("weighting"), "*"
        )

    return _union_concurrently(vectors, evaluate, ["none", "balanced"])


def blend_weights(predictions: DataFrame) -> DataFrame:
    """Fit least-squares weights that predict the star rating from the three models' outputs, all scaled to [0, 1].

    `predictions` has `rating`, `valence_score`, `polarity` and an out-of-fold `classifier_label`. The weights are
    solved from means and covariances computed in a single pass.
    """
    inputs = {
        "valence": scale_to_unit(col("valence_score")),
        "polarity": scale_to_unit(col("polarity")),
        "classifier": (col("classifier_label") == POSITIVE).cast("double"),
    }
    variables = [*inputs.values(), (col("rating") - 1) / (MAX_STARS - 1)]
    moments = predictions.where(col("rating").between(1, MAX_STARS)).agg(
        count("*"),
        array(*(avg(x) for x in variables)),
        array(*(array(*(covar_pop(x, y) for y in variables)) for x in variables)),
    )
    n, means, covariances = moments.first()
    coefficients, rmse = [None] * len(variables), None
    if n:
        means = np.array(means)
        covariances = np.array(covariances)
        weights = np.linalg.lstsq(
            covariances[:-1, :-1], covariances[:-1, -1], rcond=1e-12
        )[0]
        coefficients = [means[-1] - weights @ means[:-1], *weights]
        rmse = sqrt(max(covariances[-1, -1] - weights @ covariances[:-1, -1], 0))
    rows = [
        (name, weight, n, rmse)
        for name, weight in zip(["intercept", *inputs], coefficients)
    ]
    return create_local_df(
        predictions.sparkSession,
        rows,
        "component string, weight double, n bigint, rmse double",
    )


def run_mcnemar_tests(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Run McNemar's test for each pair of models on the same labelled reviews, in a single pass.

    Only reviews where exactly one model is correct affect the statistic. `better` is null unless it is significant.
    """
    outcomes = predictions.groupBy(
        *((col(f"{model}_label") == col("true_label")).alias(model) for model in models)
    )

    def build_contingency_table(model_a: str, model_b: str) -> Column:
        a, b = col(model_a), col(model_b)
        cases = {
            "n": lit(True),
            "both_right": a & b,
            "only_a": a & ~b,
            "only_b": ~a & b,
            "both_wrong": ~a & ~b,
        }
        counts = [
            coalesce(F.sum(when(case, col("count"))), lit(0)).alias(name)
            for name, case in cases.items()
        ]
        return struct(
            lit(model_a).alias("model_a"), lit(model_b).alias("model_b"), *counts
        )

    pairs = outcomes.count().agg(
        array(
            *(build_contingency_table(*pair) for pair in combinations(models, 2))
        ).alias("pairs")
    )
    difference = (col("only_a") - col("only_b")).cast("double")
    statistic = ratio_or_zero(difference * difference, col("only_a") + col("only_b"))
    better = when(
        statistic > CHI2_CRITICAL_VALUE,
        when(difference > 0, col("model_a")).otherwise(col("model_b")),
    )
    return pairs.select(inline("pairs")).withColumns(
        {
            "accuracy_gap": ratio_or_zero(difference, col("n")),
            "statistic": statistic,
            "better": better,
        }
    )


def _split_by_fold(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return a (train, test) split with `fold` held out. Rows with a null fold are excluded from both."""
    return df.where(col("fold") != fold), df.where(col("fold") == fold)


def _accuracy(
    prediction_col: str = "classifier_label", among: Column | None = None
) -> Column:
    is_correct = (col(prediction_col) == col("true_label")).cast("int")
    return avg(is_correct if among is None else when(among, is_correct))


def _compute_classifier_metrics(predictions: DataFrame) -> DataFrame:
    return metrics.compute_label_metrics(
        metrics.tally(predictions, ["classifier"]).drop("model")
    )


def _union_concurrently(df: DataFrame, func: Callable, items: Iterable) -> DataFrame:
    return reduce(DataFrame.unionByName, map_concurrently(df.sparkSession, func, items))
