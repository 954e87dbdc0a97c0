"""Data placement utilities: partitioning, materializing to shared storage and broadcasting."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from math import ceil
from threading import Condition
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.sources.folders import Folder, get_shared_folder
from platewise.sources.schemas import InvalidInputError

Item = TypeVar("Item")
Result = TypeVar("Result")
# Takes a DataFrame of keys and returns the matching stored rows.
Fetch = Callable[[DataFrame], DataFrame]

# Thresholds for choosing between a broadcast join and a shuffle join. They never affect results.
BROADCAST_SETTING = "spark.platewise.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 << 20
# Allows over ten million entries, far more than the vocabulary of any language.
MAX_WORD_LIST_BYTES = 512 << 20
MAX_SALTS = 64
POPULAR_KEYS = 1000
MAX_CONCURRENT_JOBS = 8
ROWS_PER_ITERATING_TASK = 100_000
MIN_ITERATING_TASKS = 2


class Workspace:
    """Stores intermediate Parquet tables in the shared folder, where they survive executor loss.

    The tables are deleted on exit from a `with` block, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, get_shared_folder(spark))

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove_created(except_for=set())

    def new_path(self) -> str:
        return f"{self._folder.new_scratch('table')}/rows"

    def store(self, table: DataFrame) -> DataFrame:
        """Materialize a table as Parquet, so later reads can prune columns and row groups."""
        path = self.new_path()
        table.write.parquet(path, compression="zstd")
        return table.sparkSession.read.schema(table.schema).parquet(path)


_short_lived_workspace: ContextVar[Workspace | None] = ContextVar(
    "short_lived", default=None
)


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete tables written by `materialize` or `store` in the block, including via `map_concurrently`."""
    with Workspace(spark) as workspace:
        token = _short_lived_workspace.set(workspace)
        try:
            yield
        finally:
            _short_lived_workspace.reset(token)


def keeping_only_result(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query function to eagerly checkpoint its result and delete its intermediate tables."""

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with short_lived_results(spark):
            # Unlike a folder of Parquet files, a checkpoint preserves row order.
            return query(spark, *args, **kwargs).checkpoint()

    return wrapper


def store(table: DataFrame) -> DataFrame:
    """Like `materialize`, but always write Parquet. Use for large tables that benefit from column pruning."""
    return (_short_lived_workspace.get() or Workspace(table.sparkSession)).store(table)


def materialize(table: DataFrame) -> DataFrame:
    """Compute a table once and save it to the shared checkpoint folder, where it survives executor loss."""
    if workspace := _short_lived_workspace.get():
        return workspace.store(table)
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size(table: DataFrame) -> tuple[int, int]:
    """Return a table's row count and approximate size in bytes, computed on the executors."""
    var_width_cols = [
        name
        for name, dtype in table.dtypes
        if dtype.startswith(("string", "binary", "array", "struct", "map"))
    ]
    width = sum(
        (
            coalesce(octet_length(table[name].cast("string")), lit(0))
            for name in var_width_cols
        ),
        lit(0),
    )
    ((n_rows, var_width_bytes),) = table.agg(count("*"), F.sum(width)).collect()
    return n_rows, 8 * n_rows * len(table.columns) + (var_width_bytes or 0)


def collect_word_list(table: DataFrame) -> pa.Table:
    """Collect a lexicon, dictionary or rule list to the driver. These tables do not grow with review volume.

    An oversized table is rejected before any rows are collected.
    """
    _, size = estimate_size(table)
    if size > MAX_WORD_LIST_BYTES:
        raise InvalidInputError(
            f"a table of {size >> 20} MB with the columns {table.columns} is no word list"
        )
    return table.toArrow()


def can_broadcast(table: DataFrame) -> bool:
    """Return whether a table is within the row and byte limits for broadcasting."""
    max_rows = int(
        table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS))
    )
    n_rows, size = estimate_size(table)
    return n_rows <= max_rows and size <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize one side of a join and broadcast it if it is small enough. Use for joins without key skew."""
    materialized = materialize(table)
    return broadcast(materialized) if can_broadcast(materialized) else materialized


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed table or stream to a smaller table, using a broadcast join or else a salted join."""
    lookup = materialize(table)
    return (
        rows.join(broadcast(lookup), key, how)
        if can_broadcast(lookup)
        else salted_join(rows, lookup, key, how)
    )


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join that salts `rows` to spread each key across tasks and replicates `table` per salt."""
    n_salts = min(MAX_SALTS, 4 * get_shuffle_partitions(rows.sparkSession))
    salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), lit(n_salts)))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), lit(n_salts - 1))))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def skew_aware_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join to a table that has a few narrow rows per key but may be too large even to salt.

    If the whole table cannot be broadcast, the `POPULAR_KEYS` most frequent keys still use a broadcast join, so their
    rows are not shuffled. The remaining keys, each with only a small share of the rows, use a shuffle join.
    """
    lookup = materialize(table)
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)
    key_counts = (
        rows.groupBy(col(key).alias("_popular"))
        .count()
        .orderBy(desc("count"), "_popular")
    )
    hot_keys = broadcast(materialize(key_counts.limit(POPULAR_KEYS)))
    is_hot_key = col(key).eqNullSafe(col("_popular"))
    hot_lookup = broadcast(lookup.join(hot_keys, is_hot_key, "left_semi"))
    hot_joined = rows.join(hot_keys, is_hot_key, "left_semi").join(hot_lookup, key, how)
    return hot_joined.unionByName(
        rows.join(hot_keys, is_hot_key, "left_anti").join(lookup, key, how)
    )


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a table or stream by `key`, assuming rows with the same key are identical.

    Spark drops duplicates before the shuffle in batch queries, but not in streaming ones. For streams, each Arrow
    batch is deduplicated first, so that a heavily duplicated row does not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    if df.isStreaming:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates([key])


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], columns: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side values, such as model weights."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def leaves_cores_idle(spark: SparkSession, tasks: int) -> bool:
    return tasks <= spark.sparkContext.defaultParallelism // 2


def repartition_if_small(table: DataFrame, key: str) -> DataFrame:
    """Repartition a table by `key` only if it has too few partitions to keep the cores busy."""
    spark = table.sparkSession
    is_small = leaves_cores_idle(spark, table.rdd.getNumPartitions())
    return (
        table.repartition(spark.sparkContext.defaultParallelism, key)
        if is_small
        else table
    )


def coalesce_for_iteration(table: DataFrame, rows: int) -> DataFrame:
    """Coalesce small partitions to reduce task overhead in a fit that runs one job per iteration."""
    return table.coalesce(
        max(MIN_ITERATING_TASKS, ceil(rows / ROWS_PER_ITERATING_TASK))
    )


_reservations: list[int] = []
_reservations_changed = Condition()


@contextmanager
def room_in_cache(spark: SparkSession, size: int) -> Iterator[None]:
    """Reserve `size` bytes of executor cache, blocking until they fit or there are no other reservations.

    Concurrent fits would otherwise evict each other's cached rows to disk and reread them on every iteration.
    """
    with _reservations_changed:
        _reservations_changed.wait_for(
            lambda: not _reservations or sum(_reservations) + size <= cache_size(spark)
        )
        _reservations.append(size)
    try:
        yield
    finally:
        with _reservations_changed:
            _reservations.remove(size)
            _reservations_changed.notify_all()


def cache_size(spark: SparkSession) -> int:
    """Return the application's total in-memory cache capacity in bytes."""
    memory_statuses = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toIndexedSeq()
    )
    return sum(memory_statuses.apply(i)._1() for i in range(memory_statuses.size()))


def map_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `work` to independent items in a thread pool, so the cluster stays busy while any one job waits."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run zero-argument callables with `map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
