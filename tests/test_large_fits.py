"""Compare the large-table solver with exact reference fits by forcing it to run on small synthetic data."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col, lit

from platewise.functions.labels import LABELS
from platewise.operators import classifier, softmax, validation
from platewise.operators.classifier import PROBABILITY_COLUMNS, Classifier, TrainingSpec
from platewise.operators.features import Vocabulary
from platewise.placement import create_local_df, materialize
from tests.brute_force import ReferenceClassifier


@pytest.fixture(scope="module")
def data(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(30)]
    rows = []
    for review_id in range(1500):
        label_index = rng.choices(range(3), [3, 1, 6])[0]
        tokens = rng.choices(
            words,
            [3 if i % 3 == label_index else 1 for i in range(30)],
            k=rng.randrange(9),
        )
        rows.append(
            (
                review_id,
                review_id % 5 + 1,
                LABELS[label_index],
                " ".join(tokens) if review_id % 50 else None,
            )
        )
    cleaned_df = create_local_df(
        spark, rows, "review_id long, fold int, true_label string, clean_review string"
    ).coalesce(2)
    vocabulary = Vocabulary.fit(cleaned_df, 60)
    return SimpleNamespace(
        cleaned=cleaned_df,
        vocabulary=vocabulary,
        vectors=materialize(vocabulary.vectorize(cleaned_df).drop("clean_review")),
        x=to_dense_matrix(cleaned_df, vocabulary),
        y=np.array([LABELS.index(row[2]) for row in rows]),
        fold=np.array([row[1] for row in rows]),
    )


@pytest.fixture(autouse=True)
def work(monkeypatch):
    """Force the large-table solver, and record the tables it packs and the number of models in each pass."""
    calls = SimpleNamespace(tables=[], passes=[])
    original_packed = softmax._packed
    original_losses = softmax._losses
    monkeypatch.setattr(classifier, "MAX_CACHED_ROWS", 0)
    monkeypatch.setattr(LogisticRegression, "fit", None)
    monkeypatch.setattr(
        softmax,
        "_packed",
        lambda *args: calls.tables.append(args[0]) or original_packed(*args),
    )
    monkeypatch.setattr(
        softmax,
        "_losses",
        lambda *args: calls.passes.append(len(args[1])) or original_losses(*args),
    )
    return calls


def to_dense_matrix(cleaned_df, vocabulary) -> np.ndarray:
    return np.array(
        [
            row.features.toArray()
            for row in sorted(vocabulary.vectorize(cleaned_df).collect())
        ]
    )


def test_five_folds_share_one_packed_table_and_converge_in_few_passes(data, work):
    result_pdf = (
        validation.out_of_fold(data.vectors, data.vocabulary)
        .toPandas()
        .sort_values("review_id")
    )
    assert len(work.tables) == 1 and work.passes[0] == 5 and len(work.passes) < 20
    for fold in range(1, 6):
        test_mask = data.fold == fold
        expected = ReferenceClassifier(
            data.x[~test_mask], data.y[~test_mask]
        ).probabilities(data.x[test_mask])
        assert (
            np.abs(
                result_pdf[PROBABILITY_COLUMNS].to_numpy()[test_mask] - expected
            ).max()
            < 0.002
        )


def test_batched_fits_use_independent_penalties_class_weights_and_labels(data):
    class_counts = Counter(LABELS[label_index] for label_index in data.y)
    specs = [
        TrainingSpec([0, 1], class_counts, c=10, balanced=True),
        TrainingSpec([1], {"Neutral": class_counts["Neutral"]}),
        TrainingSpec(
            [0],
            {label: class_counts[label] for label in ("Negative", "Positive")},
            c=0.1,
        ),
    ]
    subset_id = (col("true_label") == "Neutral").cast("int")
    balanced, single_class, binary = Classifier.fit_each(
        data.vectors, data.vocabulary, subset_id, specs
    )
    reference = ReferenceClassifier(
        data.x, data.y, 10, len(data.y) / (3 * np.bincount(data.y)[data.y])
    )
    assert (
        balanced.converged
        and np.abs(
            np.array(list(balanced.weights.values())).T - reference.weights
        ).max()
        < 0.02
    )
    assert single_class.weights == {"Neutral": [0.0] * 61} and list(binary.weights) == [
        "Negative",
        "Positive",
    ]

    x = np.column_stack([data.x, np.ones(len(data.y))])[data.y != 1]
    weights = np.array(binary.weights["Positive"])
    residuals = 1 / (1 + np.exp(-2 * x @ weights)) - (data.y[data.y != 1] == 2)
    assert np.abs(0.1 * residuals @ x + np.append(weights[:-1], 0)).max() < 0.01
    assert np.allclose(binary.weights["Negative"], -weights)


def test_leakage_free_folds_are_packed_directly_from_text(data, work):
    fold_results = validation.cross_validate_without_leakage(data.cleaned, 60).collect()
    assert [dict(df.dtypes)["input"] for df in work.tables] == ["string"] * 5
    assert [(row.fold, row.n_train, row.n_test) for row in fold_results] == [
        (fold, 1200, 300) for fold in range(1, 6)
    ]
    for row in fold_results:
        vocabulary, test_mask = (
            Vocabulary.fit(data.cleaned.where(col("fold") != row.fold), 60),
            data.fold == row.fold,
        )
        x = to_dense_matrix(data.cleaned, vocabulary)
        is_correct = (
            ReferenceClassifier(x[~test_mask], data.y[~test_mask]).predict(x[test_mask])
            == data.y[test_mask]
        )
        assert row.idf_sum == sum(entry.idf for entry in vocabulary.entries)
        assert row.accuracy == pytest.approx(is_correct.mean(), abs=0.005)


def test_learning_curve_fits_share_data_passes(data, work):
    valence_labels_df = data.cleaned.withColumn("valence_label", lit("Positive"))
    curve = validation.compute_learning_curve(
        data.vectors, data.vocabulary, valence_labels_df
    ).collect()
    assert len(work.tables) == 1 and work.passes[0] == len(curve) == 4
    for row in curve:
        train_mask = data.fold <= row.folds_used
        is_correct = (
            ReferenceClassifier(data.x[train_mask], data.y[train_mask]).predict(data.x)
            == data.y
        )
        expected = (
            train_mask.sum(),
            is_correct[train_mask].mean(),
            is_correct[data.fold == 5].mean(),
        )
        assert (row.n_train, row.train_accuracy, row.test_accuracy) == pytest.approx(
            expected, abs=0.005
        )


def test_regularization_strengths_share_data_passes_per_vocabulary(data, work):
    trials = validation.tune_hyperparameters(data.cleaned, sizes=(20, 800))[0].collect()
    assert len(work.tables) == 2 and work.passes[0] == 3 and len(trials) == 6
    features_by_size = {
        size: to_dense_matrix(data.cleaned, Vocabulary.fit(data.cleaned, size))
        for size in (20, 800)
    }
    for row in trials:
        x = features_by_size[row.max_terms]
        train_mask = data.fold < 5
        probs = ReferenceClassifier(
            x[train_mask], data.y[train_mask], row.c
        ).probabilities(x[~train_mask])
        assert row.accuracy == pytest.approx(
            (probs.argmax(axis=1) == data.y[~train_mask]).mean(), abs=0.005
        )
        assert row.log_loss == pytest.approx(
            -np.log(probs[np.arange(300), data.y[~train_mask]]).mean(), abs=0.001
        )
