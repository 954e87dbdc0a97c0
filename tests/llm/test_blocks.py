from itertools import islice

import numpy as np

from platewise.llm.blocks import FILE_BLOCKS, Blocks, Shelves, bucketing_hash
from platewise.placement import Workspace
from tests.support import get_physical_plan, collect_rows


def make_filler_documents(spark, num_splits):
    return spark.range(0, 4000, numPartitions=num_splits).selectExpr(
        "id AS doc_id", "repeat('word ', 40) AS text"
    )


def test_bucketing_hash_matches_spark_hash(spark):
    numbers_df = spark.range(500).selectExpr("id * 1234567890123 AS number")
    values, hashes = np.array(
        collect_rows(numbers_df.selectExpr("number", "hash(number)"))
    ).T
    assert bucketing_hash(values).tolist() == hashes.tolist()


def test_each_input_split_writes_one_file_and_is_read_by_one_task(spark):
    num_splits = spark.sparkContext.defaultParallelism + 3
    with Workspace(spark) as workspace:
        df = Blocks(
            make_filler_documents(spark, num_splits), workspace, block_bytes=8000
        ).rows
        blocks_df = df.groupBy("block").count()
        assert (
            len(df.inputFiles()) == num_splits
            and blocks_df.count() > 3 * num_splits
            and df.count() == 4000
        )
        assert (
            blocks_df.rdd.getNumPartitions() == num_splits
            and "Exchange" not in get_physical_plan(blocks_df)
        )


def test_single_split_is_repartitioned_across_all_cores(spark):
    with Workspace(spark) as workspace:
        df = Blocks(make_filler_documents(spark, 1), workspace, block_bytes=8000).rows
        assert len(df.inputFiles()) == spark.sparkContext.defaultParallelism


def test_block_ids_are_unique_and_oversized_split_overflows_to_next_bucket():
    buckets = Shelves(total=100_000, per_split=1)
    block_ids = np.array(
        [
            list(islice(buckets.block_names(split), 2 * FILE_BLOCKS))
            for split in (7, 800_007)
        ]
    )
    assert len(np.unique(block_ids)) == block_ids.size and block_ids.min() >= 0
    for split_block_ids in block_ids:
        assert (bucketing_hash(split_block_ids) % buckets.total).tolist() == [
            7
        ] * FILE_BLOCKS + [8] * FILE_BLOCKS
