"""Shared vector search utilities. Each query batch is searched against each vector block in a task of bounded size."""

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.llm.tables import add_package_to_workers

QUERIES_PER_TASK = 32_768
QUERIES_PER_CHUNK = 256
# Number of vector components loaded per chunk when computing exact pair costs.
COMPONENTS_PER_CHUNK = 1 << 18
_LARGEST_DOUBLE = int(np.finfo(float).max)

# Takes a chunk of queries and returns their search results from one block.
Search = Callable[[pa.Table], pa.Table]


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Vectors":
        values = table["embedding"].combine_chunks().flatten().to_numpy()
        return cls(table["vec_id"].to_numpy(), values.reshape(len(table), -1))


class TopK:
    """Tracks the `k` lowest-cost candidates for each query, breaking ties by smaller ID.

    `worst` holds each query's pruning threshold as a double. Candidates with a higher cost are discarded.
    """

    def __init__(
        self,
        queries: Vectors,
        items: Vectors,
        k: int,
        cost_func: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ):
        self._queries = queries
        self._items = items
        self._k = k
        self._cost = cost_func
        self._kept = (
            np.empty(0, np.int64),
            np.empty(0, items.values.dtype),
            np.empty(0, np.int64),
        )
        self.worst = np.full(len(queries.ids), np.inf)
        self.verified = 0

    def offer(self, query_indices: np.ndarray, item_indices: np.ndarray) -> None:
        """Compute exact costs for the (query, item) index pairs and update the top k, excluding self-matches."""
        self.verified += len(query_indices)
        chunk_size = COMPONENTS_PER_CHUNK // self._items.values.shape[1] + 1
        candidates = [self._kept]
        for start in range(0, len(query_indices), chunk_size):
            query_idx, item_idx = (
                query_indices[start : start + chunk_size],
                item_indices[start : start + chunk_size],
            )
            ids, costs = self._items.ids[item_idx], self._cost(
                self._queries.values[query_idx], self._items.values[item_idx]
            )
            is_candidate = (as_doubles(costs) <= self.worst[query_idx]) & (
                ids != self._queries.ids[query_idx]
            )
            candidates.append(
                (ids[is_candidate], costs[is_candidate], query_idx[is_candidate])
            )
        sort_keys = [np.concatenate(parts) for parts in zip(*candidates)]
        order = np.lexsort(sort_keys)
        ids, costs, query_idx = (key[order] for key in sort_keys)
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        self.worst[query_idx[rank == self._k - 1]] = as_doubles(
            costs[rank == self._k - 1]
        )
        self._kept = tuple(key[rank < self._k] for key in (ids, costs, query_idx))

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query IDs, item IDs and costs of the current top-k results."""
        ids, costs, query_idx = self._kept
        return self._queries.ids[query_idx], ids, costs


def as_doubles(values: np.ndarray) -> np.ndarray:
    """Cast to doubles, clipping arbitrary-precision Python integers to the finite range."""
    return (
        values.clip(-_LARGEST_DOUBLE, _LARGEST_DOUBLE)
        if values.dtype == object
        else values
    ).astype(float)


def deduplicate_vectors(
    df: DataFrame, element_type: str, is_valid: Column
) -> DataFrame:
    """Return the `vec_id` and `embedding` of valid rows, keeping the smallest embedding for each ID."""
    embedding = col("embedding").cast(f"array<{element_type}>").alias("embedding")
    vectors_df = df.select(col("vec_id").cast("long").alias("vec_id"), embedding)
    valid_df = vectors_df.where("vec_id IS NOT NULL AND size(embedding) > 0").where(
        is_valid
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


class Tiling:
    """Hash-partitions vectors into blocks and queries into batches by ID, so identical vectors do not cause skew."""

    def __init__(self, queries_df: DataFrame, items_df: DataFrame, rows_per_block: int):
        add_package_to_workers(items_df.sparkSession)
        self._blocks = max(1, ceil(items_df.count() / rows_per_block))
        self._batches = max(1, ceil(queries_df.count() / QUERIES_PER_TASK))

    def meet(
        self,
        queries_df: DataFrame,
        items_df: DataFrame,
        build_index: Callable[[Vectors], Search],
        schema_ddl: str,
    ) -> DataFrame:
        """Index each block with `build_index` and search it with every query of the same dimension."""
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

        def group_by_tile(
            df: DataFrame,
            bucket_col: str,
            num_buckets: int,
            replica_col: str,
            num_replicas: int,
        ):
            bucketed_df = df.withColumns(
                {
                    "dimension": size("embedding"),
                    bucket_col: pmod(F.hash("vec_id"), num_buckets),
                }
            )
            replicated_df = bucketed_df.withColumn(
                replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
            )
            return replicated_df.groupBy("dimension", "block", "batch")

        def search_tile(query_batch: pa.Table, block: pa.Table) -> pa.Table:
            results = [schema.empty_table()]
            if len(query_batch) and len(block):
                search = build_index(Vectors.of(block.sort_by("vec_id")))
                query_batch = query_batch.sort_by("vec_id")
                for start in range(0, len(query_batch), QUERIES_PER_CHUNK):
                    results.append(
                        search(query_batch.slice(start, QUERIES_PER_CHUNK)).cast(schema)
                    )
            return pa.concat_tables(results)

        grouped_queries = group_by_tile(
            queries_df, "batch", self._batches, "block", self._blocks
        )
        grouped_items = group_by_tile(
            items_df, "block", self._blocks, "batch", self._batches
        )
        return grouped_queries.cogroup(grouped_items).applyInArrow(
            search_tile, schema_ddl
        )
