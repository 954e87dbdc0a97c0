"""Exact row numbering and ranking within groups that may be too large for one task.

A window partitioned by dish or label processes each group in a single task, and a skewed group can hold most
of the data. These operators produce the same results with the work distributed evenly.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from platewise.functions.arrays import nested_literal
from platewise.placement import broadcast_if_small, materialize

HISTOGRAM_BITS = 10


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    out_col: str,
) -> DataFrame:
    """Return the top `k` rows per group, numbered from 1. Spark applies the limit in each task before the shuffle."""
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(out_col, position).where(col(out_col) <= k)


def with_position(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], out_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. The `by` columns must be non-null, and `order` must break all ties.

    Rows are evenly range-partitioned and sorted, regardless of group boundaries. A row's position is its position
    within its partition plus its group's row count in earlier partitions. The checkpoint keeps the partitioning
    stable, since Spark determines range boundaries by sampling.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy("_slice", *by).agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    last_position = F.sum("size").over(Window.partitionBy(*by).orderBy("_slice"))
    offsets = partition_stats.select(
        "_slice", *by, (last_position - col("last")).alias("_shift")
    )
    return partitioned.join(broadcast_if_small(offsets), ["_slice", *by]).select(
        *df.columns, (col("_serial") + col("_shift")).alias(out_col)
    )


def with_mean_rank(
    df: DataFrame, by: Sequence[str], value_col: str, id_col: str, out_col: str
) -> DataFrame:
    """Rank each group by `value_col`, assigning tied rows the mean of their positions.

    Ties can make up most of a group, so they are joined to their mean rank in bounded-size blocks to avoid skew.
    """
    keys = [*by, value_col]
    ranked = with_position(df, by, [value_col, id_col], "_position").withColumn(
        "_block", shiftright("_position", 16)
    )
    blocks = ranked.groupBy(*keys, "_block").agg(
        F.min("_position").alias("first"), F.max("_position").alias("last")
    )
    tie_window = Window.partitionBy(*keys)
    mean_rank = (F.min("first").over(tie_window) + F.max("last").over(tie_window)) / 2
    block_ranks = blocks.select(*keys, "_block", mean_rank.alias(out_col))
    return ranked.join(block_ranks, [*keys, "_block"]).select(*df.columns, out_col)


class KeyRange(NamedTuple):
    """An inclusive range of a group's keys: minimum, maximum and count."""

    low: int
    high: int
    size: int


def find_keys_at_ranks(
    df: DataFrame,
    group_col: str,
    key: Column,
    ranks_fn: Callable[[dict[str, KeyRange]], dict[str, Iterable[int]]],
) -> dict[str, list[int | None]]:
    """Find the exact n-th smallest keys for a small number of groups, without sorting or shuffling the rows.

    `key` must be a bigint. `ranks_fn` takes each group's key range and returns the 1-based ranks to look up;
    rank 0 yields None. Each pass builds a histogram of every unresolved range and narrows it to one bucket,
    about a thousandth of its width. A trillion uniformly distributed keys take about five passes.
    """
    keyed = df.select(col(group_col).alias("group"), key.alias("key"))
    range_aggs = [F.min("key"), F.max("key"), count("*")]
    ranges = {
        group: KeyRange(*stats)
        for group, *stats in keyed.groupBy("group").agg(*range_aggs).collect()
    }
    searches = {
        group: [_Search(ranges[group], rank) for rank in ranks]
        for group, ranks in ranks_fn(ranges).items()
    }

    while any(
        search.is_open
        for group_searches in searches.values()
        for search in group_searches
    ):
        open_ranges = {
            group: {s.within for s in states if s.is_open}
            for group, states in searches.items()
        }
        histograms = _compute_histograms(keyed, open_ranges)
        searches = {
            group: [
                s.narrowed(histograms[group, s.within.low]) if s.is_open else s
                for s in states
            ]
            for group, states in searches.items()
        }
    return {
        group: [search.key for search in states] for group, states in searches.items()
    }


class _Search(NamedTuple):
    """Search state for the `rank`-th smallest key in the range `within`."""

    within: KeyRange
    rank: int

    @property
    def is_open(self) -> bool:
        return 1 < self.rank < self.within.size and self.within.low < self.within.high

    @property
    def key(self) -> int | None:
        return {0: None, 1: self.within.low}.get(self.rank, self.within.high)

    def narrowed(self, buckets: list[KeyRange]) -> "_Search":
        rank = self.rank
        for bucket in sorted(buckets):
            if rank <= bucket.size:
                return _Search(bucket, rank)
            rank -= bucket.size
        raise RuntimeError("the table changed while it was being read")


def _compute_histograms(
    keyed: DataFrame, ranges: dict[str, set[KeyRange]]
) -> dict[tuple[str, int], list[KeyRange]]:
    """Return the non-empty histogram buckets of each range, keyed by group and the range's lower bound."""

    def to_bucket_spec(keys: KeyRange) -> dict:
        return dict(
            low=keys.low,
            high=keys.high,
            shift=max((keys.high - keys.low).bit_length() - HISTOGRAM_BITS, 0),
        )

    specs = {
        group: [to_bucket_spec(keys) for keys in group_ranges]
        for group, group_ranges in ranges.items()
    }
    group_specs = nested_literal(
        specs, "map<string,array<struct<low:bigint,high:bigint,shift:int>>>"
    )[col("group")]
    buckets = (
        keyed.select("group", "key", inline(group_specs))
        .where(col("key").between(col("low"), col("high")))
        .groupBy("group", "low", expr("shiftright(key, shift)"))
        .agg(F.min("key"), F.max("key"), count("*"))
    )
    histograms: dict[tuple[str, int], list[KeyRange]] = {}
    for group, low, _, *stats in buckets.collect():
        histograms.setdefault((group, low), []).append(KeyRange(*stats))
    return histograms
