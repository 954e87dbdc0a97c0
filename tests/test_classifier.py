"""Test the classifier and its experiments against exact reference fits on independently computed features."""

from types import SimpleNamespace

import numpy as np
import pytest

from platewise.corpus import Corpus
from platewise.functions.labels import LABELS
from platewise.jobs import training
from platewise.operators import validation
from platewise.operators.classifier import PROBABILITY_COLUMNS, Classifier
from platewise.operators.features import Vocabulary
from platewise.operators.labelling import filter_labelled
from platewise.placement import create_local_df
from platewise.plans import evaluation, features, learning
from tests import brute_force, samples
from tests.brute_force import ReferenceClassifier
from tests.support import assert_same_rows, collect_rows, run_sql, read_table_rows


@pytest.fixture(scope="module")
def data(small_dir):
    """Return term counts, features, label IDs and folds for the labelled reviews, ordered by review ID."""
    stop_words = {word for (word,) in read_table_rows(small_dir, "stop_words")}
    lemmas = dict(read_table_rows(small_dir, "lemmas"))
    term_counts = {
        row[0]: brute_force.terms(row[3], stop_words, lemmas)
        for row in read_table_rows(small_dir, "reviews")
    }
    ids, labels, folds = zip(
        *sorted(collect_rows(run_sql(small_dir, "stratified_folds")))
    )
    documents = [term_counts[i] for i in ids]
    all_documents = list(term_counts.values())
    return SimpleNamespace(
        ids=list(ids),
        documents=documents,
        everything=all_documents,
        x=brute_force.tfidf(documents, brute_force.fit_idf(all_documents)),
        y=np.array([LABELS.index(label) for label in labels]),
        fold=np.array(folds),
    )


@pytest.fixture(scope="module")
def exact_out_of_fold(data):
    probabilities = np.zeros((len(data.y), 3))
    for fold in range(1, 6):
        is_test = data.fold == fold
        probabilities[is_test] = ReferenceClassifier(
            data.x[~is_test], data.y[~is_test]
        ).probabilities(data.x[is_test])
    return probabilities


@pytest.fixture(scope="module")
def out_of_fold(small):
    return training.predict_out_of_fold(small)


def test_predictions_match_reference_on_same_split(spark, small_dir, data):
    predictions = (
        learning.predict_labels(spark, small_dir).toPandas().set_index("review_id")
    )
    assert len(predictions) == len(data.everything)
    assert set(predictions.drop(data.ids).split) == {"unrated"}

    result = predictions.loc[data.ids]
    is_train = (result.split == "train").to_numpy()
    expected = ReferenceClassifier(data.x[is_train], data.y[is_train]).probabilities(
        data.x
    )
    assert np.abs(result[PROBABILITY_COLUMNS].to_numpy() - expected).max() < 0.01
    assert list(result.classifier_label) == [
        LABELS[i] for i in result[PROBABILITY_COLUMNS].to_numpy().argmax(axis=1)
    ]


def test_saved_model_preserves_weights_and_training_row_count(small, data, tmp_path):
    output = training.train(small, tmp_path)
    model = training.load_classifier(output)
    is_train = np.isin(
        data.ids, [row.review_id for row in output.read("training_reviews").collect()]
    )
    assert model.converged and model.training_rows == is_train.sum()

    weights = np.array([model.weights[label] for label in LABELS]).T
    assert (
        np.abs(
            weights - ReferenceClassifier(data.x[is_train], data.y[is_train]).weights
        ).max()
        < 0.05
    )
    assert np.abs(weights.sum(axis=1)).max() < 1e-9


def test_cross_validation(out_of_fold, exact_out_of_fold, data):
    result = validation.fold_accuracies(out_of_fold).toPandas().sort_values("fold")
    is_correct = exact_out_of_fold.argmax(axis=1) == data.y
    assert list(result.accuracy) == pytest.approx(
        [is_correct[data.fold == f].mean() for f in result.fold], abs=0.01
    )
    assert (
        list(result.n_test)
        == list(np.bincount(data.fold)[1:])
        == list(len(data.y) - result.n_train)
    )
    mean = result.accuracy.mean()
    std = result.accuracy.std(ddof=0)
    cv_summary = result[["cv_mean", "cv_std", "band_low", "band_high"]]
    assert np.allclose(cv_summary, [mean, std, mean - std, mean + std])


def test_label_report(out_of_fold, exact_out_of_fold, data):
    y_pred = exact_out_of_fold.argmax(axis=1)
    report = validation.build_label_report(out_of_fold).collect()
    assert sorted(row.label for row in report) == list(LABELS)
    for row in report:
        label_id = LABELS.index(row.label)
        pos_scores = exact_out_of_fold[data.y == label_id, label_id]
        neg_scores = exact_out_of_fold[data.y != label_id, label_id]
        assert row.support == len(pos_scores)
        assert row.predicted == pytest.approx((y_pred == label_id).sum(), abs=3)
        assert row.correct == pytest.approx(
            (y_pred[data.y == label_id] == label_id).sum(), abs=3
        )
        assert row.auc == pytest.approx(
            (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2, abs=0.002
        )


def test_calibration(out_of_fold):
    predictions = out_of_fold.toPandas()
    expected = [
        (
            label,
            int(bin_index),
            len(group),
            group[column].mean(),
            (group.true_label == label).mean(),
        )
        for label, column in zip(LABELS, PROBABILITY_COLUMNS)
        for bin_index, group in predictions.groupby(
            np.digitize(predictions[column], np.arange(10) / 10)
        )
    ]
    assert_same_rows(validation.compute_calibration_curve(out_of_fold), expected)


def test_explain_returns_top_contributions_for_predicted_label(small, data):
    model = training.fit_on_split(small)
    weights = np.array([model.weights[label] for label in LABELS])
    expected = []
    for review_id, x in zip(data.ids, data.x):
        label_id = (weights @ np.append(x, 1)).argmax()
        contributions = x * weights[label_id, :-1]
        for rank, index in enumerate(
            np.argsort(-contributions, kind="stable")[:3], start=1
        ):
            if contributions[index] > 0:
                expected.append(
                    (
                        review_id,
                        LABELS[label_id],
                        rank,
                        model.vocabulary.terms[index],
                        contributions[index],
                    )
                )
    assert_same_rows(
        model.explain(filter_labelled(small.vectors).select("review_id", "features")),
        expected,
    )


def test_cross_validation_without_data_leakage(spark, small_dir, data):
    global_idf = brute_force.fit_idf(data.everything)
    result = learning.cross_validate_without_leak(spark, small_dir).collect()
    assert [row.fold for row in result] == [1, 2, 3, 4, 5]
    for row in result:
        is_train = data.fold != row.fold
        idf = brute_force.fit_idf(
            [
                document
                for document, in_train in zip(data.documents, is_train)
                if in_train
            ]
        )
        x = brute_force.tfidf(data.documents, idf)
        is_correct = (
            ReferenceClassifier(x[is_train], data.y[is_train]).predict(x) == data.y
        )
        assert (row.n_train, row.terms_changed) == (
            is_train.sum(),
            len(idf.keys() - global_idf.keys()),
        )
        assert row.idf_sum == pytest.approx(sum(idf.values()))
        assert row.accuracy == pytest.approx(is_correct[~is_train].mean(), abs=0.01)


def test_tuning_saves_best_model(small, data, tmp_path):
    output = training.tune(small, tmp_path)
    trials = sorted(output.read("trials").collect())
    assert [(row.max_terms, row.c) for row in trials] == [
        (n, c) for n in (500, 2000) for c in (0.1, 1, 10)
    ]
    is_train = data.fold < 5
    y_true = data.y[data.fold == 5]
    for row in trials:
        x = brute_force.tfidf(
            data.documents, brute_force.fit_idf(data.everything, row.max_terms)
        )
        probabilities = ReferenceClassifier(
            x[is_train], data.y[is_train], row.c
        ).probabilities(x[~is_train])
        assert row.accuracy == pytest.approx(
            (probabilities.argmax(axis=1) == y_true).mean(), abs=0.01
        )
        assert row.log_loss == pytest.approx(
            -np.log(probabilities[np.arange(len(y_true)), y_true]).mean(), abs=0.003
        )

    best_trial = max(trials, key=lambda row: row.accuracy)
    saved_model = training.load_classifier(output)
    assert [row for row in trials if row.is_best] == [best_trial]
    assert len(saved_model.vocabulary.terms) == best_trial.max_terms


def test_learning_curve(spark, small_dir, data):
    valence = {
        review_id: label
        for review_id, _, label in collect_rows(run_sql(small_dir, "valence_scores"))
    }
    is_valence_correct = (
        np.array([LABELS.index(valence[i]) for i in data.ids]) == data.y
    )
    is_test = data.fold == 5
    curve = learning.classifier_learning_curve(spark, small_dir).collect()
    assert [row.folds_used for row in curve] == [1, 2, 3, 4]
    for row in curve:
        is_train = data.fold <= row.folds_used
        is_correct = (
            ReferenceClassifier(data.x[is_train], data.y[is_train]).predict(data.x)
            == data.y
        )
        assert (row.n_train, row.n_test) == (is_train.sum(), is_test.sum())
        assert row.train_accuracy == pytest.approx(
            is_correct[is_train].mean(), abs=0.01
        )
        assert row.test_accuracy == pytest.approx(is_correct[is_test].mean(), abs=0.01)
        assert row.valence_accuracy == pytest.approx(is_valence_correct[is_test].mean())
        assert row.majority_accuracy == pytest.approx(
            np.bincount(data.y[is_test]).max() / is_test.sum()
        )


def test_balanced_class_weights(small, data):
    is_train = data.fold < 5
    y_true = data.y[data.fold == 5]
    y_train = data.y[is_train]
    sample_weights = {
        "none": None,
        "balanced": len(y_train) / (3 * np.bincount(y_train)[y_train]),
    }
    result = validation.compare_class_weightings(
        small.folded_vectors(), small.vocabulary
    ).collect()
    assert len(result) == 6
    for row in result:
        label_id = LABELS.index(row.label)
        is_predicted = (
            ReferenceClassifier(
                data.x[is_train], y_train, 1.0, sample_weights[row.weighting]
            ).predict(data.x[~is_train])
            == label_id
        )
        assert (row.predicted, row.correct) == pytest.approx(
            (is_predicted.sum(), is_predicted[y_true == label_id].sum()), abs=2
        )


def test_blend_weights(spark, small_dir, data, exact_out_of_fold):
    valence = {
        row[0]: row[1] for row in collect_rows(run_sql(small_dir, "valence_scores"))
    }
    polarity = {
        row[0]: row[2] for row in collect_rows(run_sql(small_dir, "polarity_scores"))
    }
    ratings = {row[0]: row[2] for row in read_table_rows(small_dir, "reviews")}
    predictions = [
        (i, label_id)
        for i, label_id in zip(data.ids, exact_out_of_fold.argmax(axis=1))
        if 1 <= ratings[i] <= 5
    ]
    x = [
        [1, (valence[i] + 1) / 2, (polarity[i] + 1) / 2, label_id == 2]
        for i, label_id in predictions
    ]
    weights, (squared_error,), *_ = np.linalg.lstsq(
        np.array(x), np.array([(ratings[i] - 1) / 4 for i, _ in predictions])
    )

    result = learning.fit_blend_weights(spark, small_dir).collect()
    assert [row.weight for row in result] == pytest.approx(list(weights), abs=0.01)
    assert (result[0].n, result[0].rmse) == pytest.approx(
        (len(predictions), (squared_error / len(predictions)) ** 0.5), abs=0.002
    )


def test_mcnemar_matches_worked_example(spark):
    rows = (
        [("Positive", "Positive", "Negative")] * 9
        + [("Neutral", "Positive", "Neutral")]
        + [("Negative",) * 3] * 2
    )
    predictions_df = create_local_df(
        spark, rows, "true_label string, a_label string, b_label string"
    )
    assert_same_rows(
        validation.run_mcnemar_tests(
            predictions_df.selectExpr("*", "a_label AS c_label"), ["a", "b", "c"]
        ),
        [
            ("a", "b", 12, 2, 9, 1, 0, 8 / 12, 6.4, "a"),
            ("a", "c", 12, 11, 0, 0, 1, 0.0, 0.0, None),
            ("b", "c", 12, 2, 1, 9, 0, -8 / 12, 6.4, "c"),
        ],
    )


def test_paired_comparison_uses_out_of_fold_predictions(
    spark, small_dir, data, exact_out_of_fold
):
    n_correct = {
        row[0]: round(row[1] * row[2])
        for row in collect_rows(run_sql(small_dir, "lexicon_model_metrics"))
    }
    n_correct["classifier"] = pytest.approx(
        (exact_out_of_fold.argmax(axis=1) == data.y).sum(), abs=3
    )
    for row in evaluation.compare_models_paired(spark, small_dir).collect():
        assert row.n == len(data.y)
        assert (row.both_right + row.only_a, row.both_right + row.only_b) == (
            n_correct[row.model_a],
            n_correct[row.model_b],
        )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([("good", "Positive"), ("bad", "Negative")], ["Positive", "Negative"]),
        ([("good", "Neutral"), ("bad", "Neutral")], ["Neutral", "Neutral"]),
        ([("", "Positive"), ("", "Positive"), ("", "Neutral")], ["Positive"] * 3),
    ],
    ids=["absent label", "one label", "no terms"],
)
def test_degenerate_training_sets(spark, rows, expected):
    cleaned_df = create_local_df(spark, rows, "clean_review string, true_label string")
    vocabulary = Vocabulary.fit(cleaned_df)
    result = (
        Classifier.fit(vocabulary.vectorize(cleaned_df), vocabulary)
        .classify(cleaned_df)
        .toPandas()
    )
    assert list(result.classifier_label) == expected
    assert np.allclose(result[PROBABILITY_COLUMNS].sum(axis=1), 1)
    assert [result[column].max() > 0 for column in PROBABILITY_COLUMNS] == [
        label in set(result.true_label) for label in LABELS
    ]


def test_new_reviews_use_stored_idf_weights(spark, sample_dir):
    word_lists = samples.WORD_LISTS
    stop_words = {word for (word,) in word_lists["stop_words"]}
    lemmas = dict(word_lists["lemmas"])
    idf = brute_force.fit_idf(
        [brute_force.terms(row[3], stop_words, lemmas) for row in samples.REVIEWS]
    )
    matrix = brute_force.tfidf(
        [
            brute_force.terms(text, stop_words, lemmas)
            for text in ("Good pie", "pies fine")
        ],
        idf,
    )
    expected = [
        (line, term, weight)
        for line, row in enumerate(matrix, 1)
        for term, weight in zip(idf, row)
        if weight
    ]
    assert_same_rows(features.tfidf_for_new_reviews(spark, sample_dir), expected)


def test_truncated_vocabulary_matches_fit_with_max_terms(spark, sample, sample_dir):
    assert (
        sample.vocabulary.top(9).entries
        == Corpus(spark, sample_dir, max_terms=9).vocabulary.entries
    )
