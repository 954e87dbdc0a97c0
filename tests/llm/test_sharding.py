import re
from collections import Counter
from math import comb
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from platewise.llm import queries, tables
from platewise.llm.sharding import (
    MAX_PARTITIONS,
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from platewise.llm.tables import GroupRowNumberer, rehash_duplicate_keys
from platewise.placement import BROADCAST_SETTING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def assert_round_robin_assignment(sharded_df, shards):
    assignments = sorted(collect_rows(sharded_df.select("slot", "shard")))
    assert assignments == [divmod(i, shards) for i in range(len(assignments))]


@pytest.mark.parametrize("scale", [1, 10**9])
def test_communication_matrix_has_exact_row_and_column_sums(scale):
    partition_sizes = [7 * scale, 0, 2 * scale, 21 * scale]
    shard_sizes = [10 * scale] * 3
    matrix = sample_communication_matrix(
        partition_sizes, shard_sizes, np.random.default_rng(0)
    )
    assert (
        matrix.min() >= 0
        and matrix.sum(axis=1).tolist() == partition_sizes
        and matrix.sum(axis=0).tolist() == shard_sizes
    )


def test_communication_matrix_entries_are_hypergeometric():
    rng, num_draws = np.random.default_rng(0), 4000
    frequencies = Counter(
        sample_communication_matrix([3, 5, 4], [4, 2, 6], rng)[1, 2]
        for _ in range(num_draws)
    )
    for k in range(6):
        assert frequencies[k] / num_draws == pytest.approx(
            comb(6, k) * comb(6, 5 - k) / comb(12, 5), abs=0.025
        )


def test_shuffle_is_uniform_and_depends_only_on_seed(spark):
    ids_df = spark.range(20_000).withColumnRenamed("id", "doc_id")
    sharded_df = shuffle_into_shards(ids_df, 7)
    assert_round_robin_assignment(sharded_df, 7)
    doc_id, shard, slot = np.array(sorted(collect_rows(sharded_df))).T
    assert (
        abs(np.corrcoef(doc_id, slot)[0, 1]) < 0.03
        and abs(np.corrcoef(slot[1:], slot[:-1])[0, 1]) < 0.03
    )
    adjacent_pair_counts = np.bincount(7 * shard[1:] + shard[:-1])
    assert (
        (adjacent_pair_counts - adjacent_pair_counts.mean()) ** 2
        / adjacent_pair_counts.mean()
    ).sum() < 80
    assert_same_rows(shuffle_into_shards(ids_df.repartition(5), 7), sharded_df)
    reseeded_rows = np.array(
        sorted(collect_rows(shuffle_into_shards(ids_df, 7, seed=1)))
    )
    assert np.mean(reseeded_rows[:, 1] == shard) == pytest.approx(1 / 7, abs=0.02)


@pytest.mark.parametrize("shards", [1, 4, 500])
def test_assigns_slots_to_all_edge_case_rows(spark, shards):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "no id")] * 30, *[(1, "again")] * 50]
    sharded_df = shuffle_into_shards(
        with_conflicting_columns(documents(spark, rows), "slot", "key", "partition"),
        shards,
    )
    assert_same_rows(sharded_df.select("doc_id", "text"), rows)
    assert_round_robin_assignment(sharded_df, shards)
    assert_conflicting_columns_preserved(sharded_df)


def test_duplicate_key_assignments_are_independent_of_partitioning(spark):
    rows = [(i % 3, str(i)) for i in range(60)]
    assert_same_rows(
        *(
            shuffle_into_shards(documents(spark, rows, num_partitions), 4)
            for num_partitions in (1, 5)
        )
    )


@pytest.mark.parametrize("shards", [1, 7, 64])
def test_assignments_match_python_reference_shuffle(spark, shards):
    ids_df = spark.range(5000).withColumnRenamed("id", "doc_id")
    hashes_df = ids_df.selectExpr("doc_id", "xxhash64(3, doc_id) AS key").selectExpr(
        "doc_id",
        "key",
        "xxhash64(key)",
        f"transform(sequence(0, {shards - 1}), shard -> xxhash64(key, shard))",
    )
    partitions = [[] for _ in range(MAX_PARTITIONS)]
    rows_by_shard = [[] for _ in range(shards)]
    for doc_id, key, _, sort_keys in sorted(
        hashes_df.collect(), key=lambda row: row[2]
    ):
        partitions[key % MAX_PARTITIONS].append((doc_id, sort_keys))
    shard_sizes = [len(range(shard, 5000, shards)) for shard in range(shards)]
    matrix = sample_communication_matrix(
        [len(rows) for rows in partitions], shard_sizes, np.random.default_rng(3)
    )
    for rows, send_counts in zip(partitions, matrix):
        for (doc_id, sort_keys), shard in zip(
            rows, np.repeat(range(shards), send_counts), strict=True
        ):
            rows_by_shard[shard].append((sort_keys[shard] % 2**64, doc_id))
    expected = [
        (row[1], shard, slot)
        for shard, rows in enumerate(rows_by_shard)
        for slot, row in enumerate(sorted(rows))
    ]
    assert_same_rows(shuffle_into_shards(ids_df, shards, seed=3), expected)


def test_payload_is_shuffled_only_once(spark, capsys):
    docs = spark.range(500).selectExpr("id AS doc_id", "repeat(string(id), 50) AS text")
    shuffle_into_shards(docs, 4).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert sum("extra_1" in columns for columns in exchange_inputs) == 1


def test_heavily_duplicated_row_is_distributed_evenly_across_shards(spark):
    skewed_df = spark.range(12_000).selectExpr("IF(id % 3 = 0, NULL, id) AS doc_id")
    sharded_df = shuffle_into_shards(skewed_df, 8)
    assert_round_robin_assignment(sharded_df, 8)
    duplicate_counts = Counter(
        shard
        for shard, in collect_rows(sharded_df.where("doc_id IS NULL").select("shard"))
    )
    assert duplicate_counts.total() == 4000 and all(
        420 < duplicate_counts[shard] < 580 for shard in range(8)
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {BROADCAST_SETTING: 2}],
    ids=["few repeated keys", "too many to broadcast"],
)
def test_rehash_changes_only_duplicate_keys_and_is_independent_of_partitioning(
    spark, settings, monkeypatch, limits
):
    monkeypatch.setattr(tables, "LARGEST_GROUPS", 2)
    df = spark.range(900).selectExpr(
        "IF(id < 600, id % 5, id) AS key", "IF(id < 600, id % 2, id) AS value"
    )
    expected = collect_rows(rehash_duplicate_keys(df.coalesce(1)))
    with settings(limits):
        assert_same_rows(rehash_duplicate_keys(df.repartition(7)), expected)
    assert (
        len({key for key, _ in expected}) == 900
        and sum(key == value for key, value in expected) == 300
    )
    assert_same_rows(df.select("value"), [row[1:] for row in expected])


def test_large_group_is_numbered_across_multiple_tasks(spark, settings):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = spark.range(10_000).withColumn("group", lit(0))
        numbered_df = GroupRowNumberer(df, "group", [10_000], xxhash64("id")).apply(
            df, "number"
        )
        row_numbers, partition_ids = zip(
            *collect_rows(numbered_df.select("number", spark_partition_id()))
        )
    assert (
        sorted(row_numbers) == list(range(10_000))
        and max(Counter(partition_ids).values()) < 3000
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(100), 3, key="id"), f"{tmp_path}/shards"
    )
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(34))


def test_empty_table(spark):
    assert shuffle_into_shards(documents(spark, []), 3).count() == 0


def test_query_does_not_process_rows_in_python(spark, medium_dir):
    result = queries.document_shards(spark, medium_dir)
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Python", "Arrow", "ExistingRDD")
    )
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 16, crc32(text), "rows", None) for doc_id, text in texts
    ]
    assert_same_rows(result.drop("shard", "slot"), expected)
    assert_round_robin_assignment(result, 40)
