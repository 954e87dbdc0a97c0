"""Check that jobs minimize raw text in intermediate data and clean up their intermediates on exit."""

import pytest

from platewise.corpus import Corpus
from platewise.jobs import (
    annotation,
    backtest,
    evaluation,
    loading,
    recommendation,
    training,
)
from platewise.placement import Workspace
from platewise.plans import learning, rankings
from platewise.sources.folders import SHARED_FOLDER_SETTING
from tests.support import stop_before_publishing


@pytest.fixture
def left_behind(settings, tmp_path_factory):
    """Yield a function that lists the intermediate tables and checkpoints in a per-test shared directory."""
    shared_dir = tmp_path_factory.mktemp("shared")
    with settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings({SHARED_FOLDER_SETTING: shared_dir}):
            yield lambda: [*shared_dir.glob("table-*"), *shared_dir.glob("*/rdd-*")]


def test_annotation_materializes_raw_text_in_one_intermediate(
    spark, sample_dir, tmp_path, monkeypatch, left_behind
):
    stored_columns = []
    original_store = Workspace.store
    monkeypatch.setattr(
        Workspace,
        "store",
        lambda self, df: stored_columns.append(df.columns) or original_store(self, df),
    )
    output = annotation.annotate(Corpus(spark, sample_dir), tmp_path)
    assert sum("review" in columns for columns in stored_columns) == 1
    (vector_columns,) = [columns for columns in stored_columns if "features" in columns]
    assert vector_columns == ["review_id", "rating", "true_label", "features"]
    assert not left_behind() and output.read(annotation.ANNOTATED).count() == 14


def test_failed_job_cleans_up_intermediates(spark, sample_dir, tmp_path, left_behind):
    with stop_before_publishing():
        annotation.annotate(Corpus(spark, sample_dir), tmp_path)
    assert not left_behind()


@pytest.mark.parametrize(
    "job",
    [
        backtest.backtest,
        evaluation.evaluate,
        loading.load_feed,
        recommendation.recommend_all,
    ],
)
def test_job_retains_only_published_tables(
    spark, sample_dir, tmp_path, left_behind, job
):
    output = job(Corpus(spark, sample_dir), tmp_path)
    assert not left_behind() and all(output.read(name).count() for name in output.names)


@pytest.mark.parametrize(
    "query", [learning.classifier_confusion_matrix, rankings.rank_restaurants]
)
def test_training_query_retains_only_result_checkpoint(
    spark, sample_dir, left_behind, query
):
    result_df = query(spark, sample_dir)
    (checkpoint_dir,) = left_behind()
    assert checkpoint_dir.name.startswith("rdd-") and result_df.collect()


def test_job_cleanup_preserves_caller_features(spark, sample_dir, tmp_path):
    fresh_corpus = Corpus(spark, sample_dir)
    prepared_corpus = Corpus(spark, sample_dir).prepare("cleaned")
    for corpus in (fresh_corpus, prepared_corpus):
        training.fit_vocabulary(corpus, tmp_path)
        assert corpus.cleaned.count() == 14
