"""Uniform shuffle into exactly sized shards using a hypergeometric communication matrix (Gustedt, 2008).

Under a uniformly random permutation, the row counts sent from each partition to each shard follow a multivariate
hypergeometric distribution, so this small matrix is sampled first. Each partition permutes its rows and assigns them
to shards according to its row of the matrix, then each shard permutes the rows it receives. Rows are processed with
built-in Spark functions only.

A partition is permuted by sorting on a hash, the `draw` column. Shard assignment therefore reduces to finding each
shard's range of `draw` values, which requires only the keys. The other columns are shuffled only once.
"""

from math import isqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    shiftright,
    xxhash64,
)

from platewise.functions.arrays import nested_literal
from platewise.llm.tables import (
    PassthroughColumns,
    GroupRowNumberer,
    column,
    rehash_duplicate_keys,
)
from platewise.placement import store

MAX_PARTITIONS = 64
# The matrix is sampled on the driver and broadcast, so its size is capped.
MAX_CELLS = 100_000
SIGN_BIT = -1 << 63


def shuffle_into_shards(
    df: DataFrame, shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Assign each row a `shard` and a contiguous, zero-based `slot` in it. Shard sizes differ by at most one row.

    Partitions and permutations are derived from seeded hashes of `key`, so the result is independent of the input's
    physical layout and task retries are deterministic. The key column is read more than once and must not change
    between reads.

    Every row gets a slot regardless of its content. Rows with duplicate keys (including null) and fully identical
    rows are randomized like any others and spread across tasks, at the cost of one extra shuffle of those rows only.
    Other columns are preserved unless their names collide with an output column. Empty input returns no rows.
    """
    if not 1 <= shards <= MAX_CELLS:
        raise ValueError(f"shards must be between 1 and {MAX_CELLS}")
    passthrough = PassthroughColumns(df, "shard", "slot")
    partition_sizes = [0] * min(MAX_PARTITIONS, MAX_CELLS // shards)
    keyed_df = df.select(
        xxhash64(lit(seed), column(key)).alias("key"), *passthrough.stowed()
    )
    # Rehashed keys can collide, so repeat until unique. Hashing a long is one-to-one, so `draw` is then unique too.
    while (rehashed_df := rehash_duplicate_keys(keyed_df)) is not keyed_df:
        keyed_df = rehashed_df
    keyed_df = keyed_df.withColumns(
        {"partition": pmod("key", lit(len(partition_sizes))), "draw": xxhash64("key")}
    )
    for partition, count in keyed_df.groupBy("partition").count().collect():
        partition_sizes[partition] = count
    shard_sizes = [
        (sum(partition_sizes) + shards - 1 - shard) // shards for shard in range(shards)
    ]
    matrix = sample_communication_matrix(
        partition_sizes, shard_sizes, np.random.default_rng(seed)
    )

    # Bucket the ranges by `zone` so each row joins against only a few. The lookup has at most three rows per cell.
    keyed_df = keyed_df.withColumn("zone", shiftright("draw", 64 - shards.bit_length()))
    ranges_df = broadcast(
        store(_assign_draw_ranges(keyed_df.select("partition", "zone", "draw"), matrix))
    )
    assigned_df = keyed_df.join(ranges_df, ["partition", "zone"]).where(
        "draw BETWEEN first_draw AND last_draw"
    )
    assigned_df = assigned_df.select("key", "shard", *passthrough.names)
    numbered_df = GroupRowNumberer(
        assigned_df, "shard", shard_sizes, xxhash64("key", "shard")
    ).apply(assigned_df, "slot", "key")
    return numbered_df.select(*passthrough.restored(), "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def sample_communication_matrix(
    partition_sizes: list[int], shard_sizes: list[int], rng: np.random.Generator
) -> np.ndarray:
    """Sample the partition-to-shard row counts. Matrix rows sum to `partition_sizes` and columns to `shard_sizes`."""
    matrix = np.zeros((len(partition_sizes), len(shard_sizes)), np.int64)
    capacities = list(shard_sizes)
    for partition, num_unassigned in enumerate(partition_sizes):
        remaining_capacity = sum(capacities)
        for shard, capacity in enumerate(capacities):
            remaining_capacity -= capacity
            num_assigned = matrix[partition, shard] = _sample_hypergeometric(
                capacity, remaining_capacity, num_unassigned, rng
            )
            capacities[shard] -= num_assigned
            num_unassigned -= num_assigned
    return matrix


def _assign_draw_ranges(draws_df: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Compute the inclusive range (`first_draw`, `last_draw`) assigned to each shard per partition and zone."""
    partition_sizes = matrix.sum(axis=1).tolist()
    # Bucketed range join: replicate each cell to every rank bucket it overlaps, so a row joins against only a few.
    bucket_size = sum(partition_sizes) // matrix.size + 1
    cells_df = draws_df.sparkSession.range(1).select(
        posexplode(
            nested_literal(matrix.cumsum(axis=1).tolist(), "array<array<long>>")
        ).alias("partition", "ends")
    )
    cells_df = (
        cells_df.select("*", posexplode("ends").alias("shard", "end"))
        .selectExpr(
            "partition", "shard", "coalesce(get(ends, shard - 1), 0) AS start", "end"
        )
        .where("start < end")
        .withColumn(
            "stretch",
            expr(
                f"explode(sequence(start DIV {bucket_size}, (end - 1) DIV {bucket_size}))"
            ),
        )
    )
    # GroupRowNumberer sorts hashes as unsigned. Flip the sign bit to match the signed ordering of `draw`.
    ranked_df = GroupRowNumberer(
        draws_df, "partition", partition_sizes, col("draw").bitwiseXOR(SIGN_BIT)
    ).apply(draws_df, "rank", "draw")
    return (
        ranked_df.withColumn("stretch", expr(f"rank DIV {bucket_size}"))
        .join(broadcast(cells_df), ["partition", "stretch"])
        .where("start <= rank AND rank < end")
        .groupBy("partition", "zone", "shard")
        .agg(F.min("draw").alias("first_draw"), F.max("draw").alias("last_draw"))
    )


def _sample_hypergeometric(
    num_good: int, num_bad: int, num_draws: int, rng: np.random.Generator
) -> int:
    """Sample a hypergeometric variate by inverting the CDF, since NumPy's sampler is limited to a billion items.

    Values more than ten standard deviations from the mode are skipped: their probability is below double precision.
    """
    mode = (num_draws + 1) * (num_good + 1) // (num_good + num_bad + 2)
    radius = 50 + 10 * isqrt(mode)
    low = max(0, num_draws - num_bad, mode - radius)
    high = min(num_draws, num_good, mode + radius)
    k = np.arange(low, high, dtype=float)
    pmf_ratios = (
        (num_good - k) * (num_draws - k) / ((k + 1) * (num_bad - num_draws + k + 1))
    )
    log_weights = np.append(0, np.log(pmf_ratios).cumsum())
    cumulative_weights = np.exp(log_weights - log_weights.max()).cumsum()
    return low + int(
        cumulative_weights.searchsorted(rng.random() * cumulative_weights[-1])
    )
