"""Test that publishing tables is atomic and never deletes files the run did not write."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from platewise.placement import create_local_df, materialize
from platewise.sources import formats, outputs
from platewise.sources.folders import (
    SHARED_FOLDER_SETTING,
    create_scratch_folder,
    get_shared_folder,
)
from platewise.sources.outputs import GRACE_SETTING, MAX_CHANGE_SETS, Output
from tests.support import assert_same_rows, get_physical_plan, stop_after_publishing


def test_rerun_replaces_table_without_deleting_files(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "notes.txt").write_text("not the job's")
    for n in (5, 4, 3):
        Output(spark, tmp_path).publish({"numbers": spark.range(n)})

    output = Output(spark, tmp_path)
    assert [Path(path).parent for path in output.locations("numbers")] == [
        tmp_path / "_parts" / "numbers"
    ]
    assert (
        output.read("numbers").count()
        == spark.read.parquet(f"{tmp_path}/numbers/current").count()
        == 3
    )
    assert [spark.read.parquet(path).count() for path in output.superseded()] == [
        5,
        5,
        4,
        4,
    ]
    assert (tmp_path / "numbers" / "notes.txt").exists()


@pytest.mark.parametrize("same_writer", [False, True])
def test_open_reader_keeps_snapshot_across_later_publishes(
    spark, tmp_path, same_writer
):
    writer, snapshots = Output(spark, tmp_path), {}
    for n in (5, 4, 3, 2):
        writer = (writer if same_writer else Output(spark, tmp_path)).publish(
            {"numbers": spark.range(n)}
        )
        snapshots[n] = Output(spark, tmp_path).read("numbers")
        assert spark.read.parquet(f"{tmp_path}/numbers/current").count() == n
        assert (
            spark.read.parquet(f"{tmp_path}/numbers", recursiveFileLookup=True).count()
            == n
        )
    for n, snapshot_df in snapshots.items():
        assert_same_rows(snapshot_df, zip(range(n)))


def test_writer_expires_only_its_own_parts_after_grace_period(
    spark, tmp_path, monkeypatch
):
    Output(spark, tmp_path).publish({"numbers": spark.range(9)})
    writer = Output(spark, tmp_path)
    for n, hour in enumerate([0, 1, 4, 8], start=1):
        monkeypatch.setattr(outputs, "monotonic", lambda hour=hour: 3600 * hour)
        writer.publish({"numbers": spark.range(n)})
    assert [spark.read.parquet(path).count() for path in writer.superseded()] == [
        9,
        9,
        2,
        3,
    ]


@pytest.mark.parametrize("file_format", formats.FORMATS)
def test_large_table_is_copied_by_executors(spark, tmp_path, monkeypatch, file_format):
    monkeypatch.setattr(outputs, "MAX_FILE_COPY_BYTES", 0)
    monkeypatch.delattr(outputs.Folder, "copy")
    df = create_local_df(
        spark,
        [(1, None), (2, ""), (3, ' two\n"lines", padded ')],
        "id int, text string",
    )
    with Output(spark, tmp_path).update() as update:
        update.replace("texts", df, file_format)
    assert_same_rows(
        formats.create_reader(spark, file_format)
        .schema(df.schema)
        .load(f"{tmp_path}/texts/current"),
        df,
    )


def test_publish_does_not_overwrite_unmanaged_folder(spark, tmp_path):
    spark.range(7).write.parquet(f"{tmp_path}/numbers/current")
    with pytest.raises(FileExistsError, match="not written by this job"):
        Output(spark, tmp_path).publish({"numbers": spark.range(1)})
    assert spark.read.parquet(f"{tmp_path}/numbers/current").count() == 7


def test_recovers_from_interruption_between_publish_and_move(spark, tmp_path):
    def get_row_counts() -> tuple[int, int]:
        return (
            Output(spark, tmp_path).read("a").count(),
            spark.read.parquet(f"{tmp_path}/a/current").count(),
        )

    Output(spark, tmp_path).publish({"a": spark.range(1)})
    with stop_after_publishing():
        Output(spark, tmp_path).publish({"a": spark.range(2)})
    assert get_row_counts() == (2, 1)
    Output(spark, tmp_path).publish({"b": spark.range(1)})
    assert get_row_counts() == (2, 2)


def test_key_lookup_scans_only_matching_parquet_pages(spark, tmp_path):
    output = Output(spark, tmp_path)
    with output.update() as update:
        update.upsert(
            "counts",
            spark.range(0, 1_000_000, 1, 2).selectExpr("id AS key", "1 AS n"),
            ["key"],
        )
    matched_df = output.read(
        "counts", keys=spark.range(7, 1_000_000, 600_000).toDF("key")
    )
    assert sorted(matched_df.collect()) == [(7, 1), (600_007, 1)]
    scan = (
        matched_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 50_000


def test_failed_run_preserves_previous_tables(spark, tmp_path):
    output = Output(spark, tmp_path).publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="stopped"):
        output.publish(
            {
                "a": spark.range(2),
                "b": spark.range(2).selectExpr("int(raise_error('stopped')) AS id"),
            }
        )
    assert [Output(spark, tmp_path).read(name).count() for name in "ab"] == [1, 1]
    assert output.superseded() == []


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Output(spark, tmp_path)
    second_writer = Output(spark, tmp_path)
    first_writer.publish({"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.publish({"a": spark.range(2)})
    assert Output(spark, tmp_path).read("a").count() == 1


def test_upserts_insert_update_and_delete_before_and_after_compaction(
    spark, settings, tmp_path
):
    with settings({GRACE_SETTING: 0}):
        output, expected = Output(spark, tmp_path), {}
    for step in range(MAX_CHANGE_SETS + 4):
        changes = {step: 1, step // 2: step, step - 3: 0}
        with output.update() as update:
            update.upsert(
                "counts",
                create_local_df(spark, changes.items(), "key int, n int"),
                ["key"],
                keep="n > 0",
            )
        expected = {key: n for key, n in (expected | changes).items() if n}
        assert_same_rows(Output(spark, tmp_path).read("counts"), expected.items())
    assert (
        len(list((tmp_path / "_parts" / "counts").iterdir()))
        == len(output.locations("counts"))
        == 3
    )


def test_small_upserts_do_not_rewrite_or_shuffle_large_base_table(
    spark, settings, tmp_path
):
    output = Output(spark, tmp_path).publish(
        {"counts": spark.range(200_000).selectExpr("1 AS n", "id AS key")}
    )

    def list_base_files() -> set[str]:
        return {file.name for file in Path(output.locations("counts")[0]).iterdir()}

    original_files = list_base_files()
    for step in range(MAX_CHANGE_SETS + 2):
        with output.update() as update:
            update.upsert(
                "counts",
                create_local_df(spark, [(step, step)], "n int, key bigint"),
                ["key"],
                keep="n > 0",
            )
    assert list_base_files() == original_files and len(output.locations("counts")) == 3

    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        matched_df = output.read("counts", keys=spark.range(0, 15, 5).toDF("key"))
        pre_shuffle_plan = (
            get_physical_plan(matched_df).split("FileScan")[0].split("Exchange")[-1]
        )
        assert "LeftSemi, BuildRight" in pre_shuffle_plan
        assert_same_rows(matched_df, [(5, 5), (1, 10)])


def test_intermediate_results_use_configured_shared_folder(spark, settings, tmp_path):
    with settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings({SHARED_FOLDER_SETTING: tmp_path}):
            assert Path(create_scratch_folder(spark, "trial")).parent == tmp_path
            materialize(spark.range(1))
    assert list(tmp_path.glob("*/rdd-*"))


def test_cluster_requires_shared_folder_setting():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)
