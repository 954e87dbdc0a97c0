"""Test that jobs return the same rows when the training data exceeds the cache threshold."""

import pytest
from pyspark.ml.classification import LogisticRegression

from platewise.corpus import Corpus
from platewise.jobs import evaluation, training
from platewise.operators import classifier, softmax, validation
from platewise.placement import Workspace
from platewise.plans.catalog import QUERIES
from tests.support import assert_same_rows, collect_rows

TRAINING_JOBS = [
    "refresh_rankings",
    "recommend_for_one_query",
    "export_report_tables",
]


@pytest.mark.parametrize("name", TRAINING_JOBS)
def test_job_trains_on_large_table_without_caching(
    spark, sample_dir, monkeypatch, name
):
    expected = collect_rows(QUERIES[name](spark, sample_dir))
    monkeypatch.setattr(classifier, "MAX_CACHED_ROWS", 0)
    monkeypatch.setattr(LogisticRegression, "fit", None)
    assert expected
    assert_same_rows(QUERIES[name](spark, sample_dir), expected)


@pytest.mark.parametrize("name", ["refresh_rankings", "recommend_for_one_query"])
def test_single_large_fit_stores_vectors_only_as_packed_blocks(
    spark, sample_dir, monkeypatch, name
):
    stored_columns = []
    original_store = Workspace.store
    monkeypatch.setattr(
        Workspace,
        "store",
        lambda self, df: stored_columns.extend(df.columns) or original_store(self, df),
    )
    monkeypatch.setattr(classifier, "MAX_CACHED_ROWS", 0)
    assert QUERIES[name](spark, sample_dir).count()
    assert stored_columns.count("indices") == 1 and "features" not in stored_columns


def test_six_evaluation_fits_share_one_packed_table_and_match_separate_runs(
    spark, sample_dir, monkeypatch
):
    packed_tables = []
    original_packed = softmax._packed
    corpus = Corpus(spark, sample_dir)
    monkeypatch.setattr(classifier, "MAX_CACHED_ROWS", 0)
    monkeypatch.setattr(
        softmax,
        "_packed",
        lambda *args: packed_tables.append(args[0]) or original_packed(*args),
    )
    result = evaluation.Evaluation.of(corpus)
    assert len(packed_tables) == 1
    assert_same_rows(
        result.tallies.where("model = 'classifier'"),
        evaluation.evaluate_holdout(corpus),
    )
    assert_same_rows(
        result.folds, validation.fold_accuracies(training.predict_out_of_fold(corpus))
    )
