"""Tests for word list resolution: stored lists, fallback to the starter lists, and validation errors."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from platewise import placement
from platewise.corpus import Corpus
from platewise.jobs import annotation, evaluation, loading, maintenance, recommendation
from platewise.jobs.pinning import pin_word_lists
from platewise.sources import starter_lists
from platewise.sources.outputs import Output
from platewise.sources.schemas import InvalidInputError
from platewise.streaming import reviews
from tests import samples
from tests.support import assert_same_rows, append_input_files, collect_rows, table


def without(excluded_table: str) -> dict:
    return {
        name: rows
        for name, rows in (samples.WORD_LISTS | samples.ROWS_BY_TABLE).items()
        if name != excluded_table
    }


@pytest.mark.parametrize("name", starter_lists.WORD_LISTS)
def test_missing_list_raises_unless_starter_lists_are_enabled(spark, tmp_path, name):
    input_dir = append_input_files(tmp_path, **without(name))
    with pytest.raises(InvalidInputError, match=f"has no table {name}, only "):
        Corpus(spark, input_dir).table(name)
    assert_same_rows(
        Corpus(spark, input_dir, starter_lists=True).table(name),
        starter_lists.STARTER_ROWS[name],
    )


def test_stored_list_takes_precedence_over_starter_list(spark, sample_dir):
    assert_same_rows(
        Corpus(spark, sample_dir, starter_lists=True).table("lemmas"),
        samples.WORD_LISTS["lemmas"],
    )


def test_jobs_fail_without_publishing_when_lexicon_is_missing(spark, tmp_path):
    corpus = Corpus(spark, append_input_files(tmp_path, **without("valence_lexicon")))
    with pytest.raises(InvalidInputError, match="valence_lexicon"):
        loading.load_word_lists(corpus)
    for job in (
        annotation.annotate,
        evaluation.evaluate,
        recommendation.recommend_all,
        reviews.leaderboard,
    ):
        with pytest.raises(InvalidInputError, match="valence_lexicon"):
            job(corpus, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_falls_back_to_starter_lists_with_warning_when_no_lists_are_provided(
    spark, sample, tmp_path, caplog
):
    input_dir = append_input_files(tmp_path, reviews=samples.REVIEWS)
    assert_same_rows(
        Corpus(spark, input_dir).table("rule_words"),
        starter_lists.STARTER_ROWS["rule_words"],
    )
    assert caplog.messages == [
        f"{input_dir} has no word lists, so the built-in rule_words is used"
    ]
    with pytest.raises(InvalidInputError, match="only lemmas"):
        Corpus(spark, input_dir, lemmas=sample.table("lemmas")).table("rule_words")


@pytest.mark.parametrize("name", ["reviews", "rule_words"])
def test_missing_input_directory_raises(spark, tmp_path, name):
    with pytest.raises(InvalidInputError, match=f"has no table {name}$"):
        Corpus(spark, tmp_path / "absent", starter_lists=True).table(name)


@pytest.mark.parametrize(
    "part", ["cleaner", "valence", "polarity", "tagger", "name_rules"]
)
def test_rejects_oversized_list_before_collecting_to_driver(
    spark, sample_dir, monkeypatch, part
):
    monkeypatch.setattr(placement, "MAX_WORD_LIST_BYTES", 50)
    monkeypatch.setattr(
        DataFrame, "toArrow", lambda _: pytest.fail("the list was collected")
    )
    with pytest.raises(InvalidInputError, match="is no word list"):
        getattr(Corpus(spark, sample_dir), part)


def test_lists_are_pinned_by_content_only_after_output_has_rows(
    spark, sample, sample_dir, tmp_path
):
    def pin_with_lemmas(lemma_rows: list[tuple], whole_words: bool = False) -> None:
        corpus = Corpus(
            spark,
            sample_dir,
            whole_words=whole_words,
            lemmas=table(spark, "lemmas", lemma_rows),
        )
        pin_word_lists(corpus, output, "totals", "lemmas", "food_keywords")

    output = Output(spark, tmp_path)
    lemmas = samples.WORD_LISTS["lemmas"]
    pin_with_lemmas([])
    pin_word_lists(sample, output, "totals", "lemmas", "food_keywords")
    output.publish({"totals": spark.range(1)})
    pin_with_lemmas(lemmas[::-1])
    with pytest.raises(
        InvalidInputError, match="begun with other lemmas, whole_words;"
    ):
        pin_with_lemmas(lemmas[1:], whole_words=True)


@pytest.mark.parametrize(
    ("job", "result"),
    [
        (maintenance.refresh_scorecards, "scorecards"),
        (reviews.leaderboard, "leaderboard"),
    ],
)
def test_incremental_job_rejects_changed_lexicon(spark, tmp_path, job, result):
    input_dir = append_input_files(
        tmp_path, **samples.WORD_LISTS, **samples.ROWS_BY_TABLE
    )
    original_rows = collect_rows(
        job(Corpus(spark, input_dir), tmp_path / "out").read(result)
    )
    append_input_files(
        input_dir,
        valence_lexicon=[("stale", -2.0)],
        reviews=[(99, "Dune", 1, "Stale pie")],
    )
    with pytest.raises(InvalidInputError, match="begun with other valence_lexicon;"):
        job(Corpus(spark, input_dir), tmp_path / "out")
    assert_same_rows(Output(spark, tmp_path / "out").read(result), original_rows)
