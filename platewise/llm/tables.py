"""DataFrame utilities shared by the corpus operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from platewise.functions.arrays import nested_literal
from platewise.placement import (
    Workspace,
    can_broadcast,
    materialize,
    short_lived_results,
    get_shuffle_partitions,
)

SLICES_PER_PARTITION = 8
LARGEST_GROUPS = 1000


class PassthroughColumns:
    """Columns that an operator passes through unchanged, under temporary aliases to avoid name collisions.

    `reserved_cols` lists the columns that the operator reads or writes itself, which are excluded.
    """

    def __init__(self, df: DataFrame, *reserved_cols: str):
        passthrough_cols = [
            name for name in df.columns if name.lower() not in reserved_cols
        ]
        self.names = {
            f"extra_{index}": name for index, name in enumerate(passthrough_cols)
        }

    def stowed(self) -> list[Column]:
        return [column(name).alias(alias) for alias, name in self.names.items()]

    def restored(self) -> list[Column]:
        return [col(alias).alias(name) for alias, name in self.names.items()]


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def valid_text() -> Column:
    """Return the `text` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def words() -> Column:
    """Tokenize the `text` column on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(coalesce("text", lit("")), lit(r"[^\x20\x09-\x0D]+"), 0)


def id_and_text() -> list[Column]:
    return [col("doc_id").cast("long").alias("doc_id"), valid_text()]


def add_package_to_workers(spark: SparkSession) -> None:
    """Add this checkout to the workers' PYTHONPATH in local mode. On a cluster, the package must be installed."""
    sc = spark.sparkContext
    repo_root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and repo_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, repo_root])


def hash_fraction(*values: Column | str) -> Column:
    """Hash the values to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def join_skewed_groups(df: DataFrame, groups_df: DataFrame, *keys: str) -> DataFrame:
    """Join rows to their group's attributes without sending all rows of a hot key to one task.

    `groups_df` has one narrow row per group, with the group size in `members`. If it is too large to broadcast, only
    the top `LARGEST_GROUPS` groups are broadcast, so their rows still avoid a shuffle. The remaining rows use a
    shuffle join, where each group holds only a small fraction of the data.
    """
    materialized_df = materialize(groups_df)
    lookup_df = materialized_df.drop("members")
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys))
    hot_keys_df = _broadcast_largest_groups(materialized_df, *keys)
    non_skewed_df = df.join(hot_keys_df, list(keys), "left_anti").join(
        lookup_df, list(keys)
    )
    return df.join(hot_keys_df, list(keys)).unionByName(non_skewed_df)


def _broadcast_largest_groups(groups_df: DataFrame, *keys: str) -> DataFrame:
    return broadcast(
        groups_df.orderBy(desc("members"), *keys).limit(LARGEST_GROUPS).drop("members")
    )


def count_members() -> Column:
    return count("*").alias("members")


def content_hash(df: DataFrame) -> Column:
    """Hash all columns, casting to string to support any data type."""
    return xxhash64(*(column(name).cast("string") for name in df.columns))


def rehash_duplicate_keys(df: DataFrame) -> DataFrame:
    """Replace duplicate values of `key`, a 64-bit hash, with independent hashes.

    Each new key is derived from the row's content and its row number among identical rows, so it does not depend on
    the physical layout. Only rows with duplicate keys are materialized and numbered; if there are none, only the key
    column is read.
    """
    spark = df.sparkSession
    workspace = Workspace(df.sparkSession)
    duplicate_keys_df = workspace.store(
        df.groupBy("key").agg(count_members()).where("members > 1")
    )
    if duplicate_keys_df.isEmpty():
        return df
    if can_broadcast(duplicate_keys_df):
        unique_rows_df = df.join(broadcast(duplicate_keys_df), "key", "left_anti")
    else:
        unique_rows_df = df.join(
            _broadcast_largest_groups(duplicate_keys_df, "key"), "key", "left_anti"
        ).join(duplicate_keys_df, "key", "left_anti")
    salt = pmod(
        xxhash64(monotonically_increasing_id()),
        lit(SLICES_PER_PARTITION * get_shuffle_partitions(spark)),
    )
    offset = F.sum("count").over(Window.partitionBy("key").orderBy("salt")) - col(
        "count"
    )
    row_number = col("earlier") + F.row_number().over(
        Window.partitionBy("key", "salt").orderBy("key")
    )
    with short_lived_results(spark):
        duplicate_rows_df = join_skewed_groups(df, duplicate_keys_df, "key")
        salted_df = materialize(
            duplicate_rows_df.withColumns({"key": content_hash(df), "salt": salt})
        )
        offsets_df = (
            salted_df.groupBy("key", "salt")
            .count()
            .select("key", "salt", offset.alias("earlier"))
        )
        rehashed_df = salted_df.join(offsets_df, ["key", "salt"]).withColumn(
            "key", xxhash64("key", row_number)
        )
        return workspace.store(rehashed_df.select(*df.columns)).unionByName(
            unique_rows_df
        )


class GroupRowNumberer:
    """Assigns zero-based row numbers within groups of any size, ordered by a 64-bit hash.

    Group `g` has `sizes[g]` rows. Large groups are split into hash ranges (slices), a few per shuffle partition.
    Each slice is numbered independently, then offset by the row count of the preceding slices. The offset table is
    broadcast: it has at most one row per group plus `SLICES_PER_PARTITION` per shuffle partition.
    """

    def __init__(self, df: DataFrame, group: str, sizes: list[int], order_hash: Column):
        rows_per_slice = (
            sum(sizes)
            // (SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession))
            + 1
        )
        num_slices = nested_literal(
            [size // rows_per_slice + 1 for size in sizes], "array<long>"
        )[col(group).cast("int")]
        self._group = group
        self._order = shiftrightunsigned(order_hash, 1)
        self._slice = shiftright(shiftright(self._order, 32) * num_slices, 31)
        offset = F.sum("count").over(Window.partitionBy(group).orderBy("slice")) - col(
            "count"
        )
        counts_df = df.groupBy(group, self._slice.alias("slice")).count()
        self._offsets = broadcast(
            counts_df.select(group, "slice", offset.alias("earlier"))
        )

    def apply(self, df: DataFrame, name: str, *tiebreakers: Column | str) -> DataFrame:
        """Add row numbers as column `name`. `df` must have the constructor's rows, but may have extra columns."""
        slice_row_number = F.row_number().over(
            Window.partitionBy(self._group, "slice").orderBy(self._order, *tiebreakers)
        )
        sliced_df = df.withColumn("slice", self._slice).join(
            self._offsets, [self._group, "slice"]
        )
        return sliced_df.withColumn(name, col("earlier") + slice_row_number - 1).drop(
            "slice", "earlier"
        )
