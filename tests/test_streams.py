"""Test that streaming jobs produce the same final table regardless of micro-batch boundaries and restarts."""

from datetime import date
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest

from platewise.corpus import Corpus
from platewise.operators.classifier import PROBABILITY_COLUMNS, Classifier
from platewise.operators.labelling import filter_labelled
from platewise.placement import create_local_df
from platewise.sources.folders import get_shared_folder
from platewise.sources.outputs import GRACE_SETTING, MAX_CHANGE_SETS, Output
from platewise.streaming import feed, reviews, runner, searches
from platewise.streaming.runner import TriggerConfig
from tests import samples
from tests.support import (
    assert_same_rows,
    append_input_files,
    run_sql,
    stop_after_publishing,
    stop_before_publishing,
    read_table_rows,
    utc,
)

SINK_LOG = "*/current/_spark_metadata"
COMMIT_LOG = "_streams/*/commits"


def run_with_restarts(spark, base_dir, job, source_table: str, tables: dict) -> Output:
    """Stream one table in three interleaved batches, interrupting the job before and just after a batch is published."""
    rows = tables[source_table]
    output_dir = base_dir / "out"
    append_input_files(
        base_dir / "in",
        **{
            name: static_rows
            for name, static_rows in tables.items()
            if name != source_table
        },
    )

    def run(*batches: list) -> Output:
        for batch in batches:
            append_input_files(base_dir / "in", **{source_table: batch})
        return job(
            Corpus(spark, base_dir / "in"), output_dir, TriggerConfig(files_per_batch=1)
        )

    def delete_second_batch_log_entries(*log_patterns: str) -> None:
        for pattern in log_patterns:
            (entry,) = output_dir.glob(f"{pattern}/1")
            entry.unlink()
            entry.with_name(".1.crc").unlink()

    run(rows[1::3])
    if any(output_dir.glob(SINK_LOG)):
        # Spark's file sink cannot be interrupted from here, so roll back its logs to simulate an interruption.
        run(rows[2::3])
        delete_second_batch_log_entries(SINK_LOG, COMMIT_LOG)
        run()
        delete_second_batch_log_entries(COMMIT_LOG)
    else:
        with stop_before_publishing():
            run(rows[2::3])
        with stop_after_publishing():
            run()
    return run(rows[0::3])


@pytest.mark.parametrize(
    ("job", "streamed", "result", "statement"),
    [
        (reviews.annotate, "reviews", "scored_reviews", "stream_annotate_reviews"),
        (
            reviews.daily_accuracy,
            "reviews",
            "daily_accuracy",
            "stream_daily_model_accuracy",
        ),
        (reviews.leaderboard, "reviews", "leaderboard", "stream_food_leaderboard"),
        (
            reviews.edited_ratings,
            "review_edits",
            "restaurant_ratings",
            "stream_edited_ratings",
        ),
        (
            searches.answer_queries,
            "food_queries",
            "live_answers",
            "stream_answer_queries",
        ),
        (searches.food_demand, "food_queries", "food_demand", "stream_food_demand"),
        (
            searches.search_sessions,
            "food_queries",
            "sessions",
            "stream_search_sessions",
        ),
    ],
)
def test_stream_output_matches_batch_result(
    spark, small_dir, tmp_path, job, streamed, result, statement
):
    tables = {
        name: read_table_rows(small_dir, name)
        for name in [*samples.WORD_LISTS, *samples.ROWS_BY_TABLE]
    }
    expected = run_sql(small_dir, statement)
    output = run_with_restarts(spark, tmp_path, job, streamed, tables)
    assert_same_rows(output.read(result).select(expected.column_names), expected)


def test_ingest_writes_each_record_exactly_once(spark, tmp_path):
    output = run_with_restarts(
        spark, tmp_path, feed.ingest, "review_feed", samples.ROWS_BY_TABLE
    )
    assert sorted(row.line_id for row in output.read("feed_reviews").collect()) == [
        1,
        2,
        3,
    ]
    assert sorted(row.line_id for row in output.read("quarantine").collect()) == [
        4,
        5,
        6,
    ]
    jan_10 = date(2025, 1, 10)
    jan_11 = date(2025, 1, 11)
    expected_counts = [
        (jan_10, "ok", 3, 1),
        (jan_10, "bad_rating", 1, 0),
        (jan_11, "malformed", 2, 0),
    ]
    assert_same_rows(output.read(feed.INTAKE), expected_counts)


def test_directory_count_stays_bounded_across_batches(spark, settings, tmp_path):
    _, received_at, payload = samples.FEED[0]
    for line_id in range(MAX_CHANGE_SETS + 4):
        append_input_files(tmp_path, review_feed=[(line_id, received_at, payload)])
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    initial_paths = set(shared_dir.iterdir())
    with settings({"spark.sql.shuffle.partitions": 1, GRACE_SETTING: 0}):
        output = feed.ingest(
            Corpus(spark, tmp_path), tmp_path / "out", TriggerConfig(files_per_batch=1)
        )
    assert set(shared_dir.iterdir()) <= initial_paths
    assert sorted(row.line_id for row in output.read("feed_reviews").collect()) == list(
        range(MAX_CHANGE_SETS + 4)
    )
    assert all(
        len(list(table_dir.iterdir())) <= 4
        for table_dir in tmp_path.glob("out/_parts/*")
    )
    assert len(list(tmp_path.glob("out/_versions/*.json"))) == 2


def test_only_small_batches_are_repartitioned_before_scoring(spark, tmp_path):
    def is_repartitioned(trigger: TriggerConfig) -> bool:
        with patch.object(runner, "append") as mock_append:
            reviews.annotate(Corpus(spark, tmp_path), tmp_path / "out", trigger)
        return (
            "Repartition"
            in mock_append.call_args.args[1]._jdf.queryExecution().analyzed().toString()
        )

    append_input_files(tmp_path, **samples.WORD_LISTS)
    for review_id in range(spark.sparkContext.defaultParallelism):
        append_input_files(tmp_path, reviews=[(review_id,)])
    assert not is_repartitioned(TriggerConfig()) and is_repartitioned(
        TriggerConfig(files_per_batch=1)
    )


def test_incoming_reviews_are_classified_by_saved_model(spark, sample, tmp_path):
    output = run_with_restarts(
        spark,
        tmp_path,
        feed.classify,
        "review_feed",
        samples.WORD_LISTS | samples.ROWS_BY_TABLE,
    )
    valid_rows = [(1, "Good pie"), (2, "The pies were fine."), (3, None)]
    reviews_df = create_local_df(spark, valid_rows, "line_id bigint, review string")
    expected_df = Classifier.fit(
        filter_labelled(sample.vectors), sample.vocabulary
    ).classify(sample.cleaner.clean(reviews_df))
    assert_same_rows(
        output.read("predictions"),
        expected_df.select("line_id", "classifier_label", *PROBABILITY_COLUMNS),
        1e-4,
    )


def test_stream_fails_to_start_when_checkpoint_is_missing(spark, sample, tmp_path):
    with Output(spark, tmp_path).update(batches={"food_demand": 3}):
        pass
    with pytest.raises(RuntimeError, match="cannot tell what it has read"):
        searches.food_demand(sample, tmp_path)


def test_late_arriving_query_merges_two_sessions(spark, tmp_path):
    def ingest_and_get_sessions(*queries: tuple) -> list:
        rows = [
            (query_id, 1, text, utc(f"2025-01-01T{time}"))
            for query_id, text, time in queries
        ]
        output = searches.search_sessions(
            Corpus(spark, append_input_files(tmp_path, food_queries=rows)),
            tmp_path / "out",
        )
        return [row[3:6] for row in sorted(output.read("sessions").collect())]

    append_input_files(tmp_path, **samples.WORD_LISTS)
    assert ingest_and_get_sessions((1, "pie", "10:00"), (2, "sushi", "11:00")) == [
        (1, 0, "pie"),
        (1, 1, None),
    ]
    assert ingest_and_get_sessions((3, "pie", "10:30")) == [(3, 1, None)]


def test_restaurant_returns_to_leaderboard_when_leader_score_drops(spark, tmp_path):
    def ingest_and_get_leader(*rows: tuple) -> tuple:
        output = reviews.leaderboard(
            Corpus(spark, append_input_files(tmp_path, reviews=rows)),
            tmp_path / "out",
            places=1,
        )
        return tuple(
            output.read("leaderboard").select("restaurant", "reviews_found").first()
        )

    append_input_files(tmp_path, **samples.WORD_LISTS)
    assert ingest_and_get_leader(
        (1, "Alder", 4, "good pie"), (2, "Alder", 4, "good pie")
    ) == ("Alder", 2)
    assert ingest_and_get_leader((3, "Birch", 5, "great pie")) == ("Birch", 1)
    assert ingest_and_get_leader((4, "Birch", 1, "bad pie")) == ("Alder", 2)
