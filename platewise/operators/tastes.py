"""Find the restaurants that best match a user's full search history.

Joining users to rankings on the dish would produce a row for every user and every restaurant that serves anything
they like, heavily skewed towards a few popular dishes. Instead, histories are deduplicated, and batches of them are
cogrouped with blocks of restaurants in tasks of bounded size. Each task returns only its top-k matches.

A task scores the restaurants that serve a history's rarest dish first, and moves to the next dish only while a
restaurant without the earlier ones could still enter the top k (MaxScore, Turtle and Flood 1995). The result is exact.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from platewise.functions.batches import sent_whole
from platewise.functions.scores import DECIMALS
from platewise.operators.ordering import top_per_group
from platewise.placement import skew_aware_join, materialize

# Approximate number of ranking rows, and of history entries, per task.
TILE_ROWS = 1_000_000
# Maximum number of cells in a block's restaurant-by-dish matrix for each of those rows.
CELLS_PER_ROW = 12
# Chunk sizes within a task: cells of the history-by-dish matrix, and the two outer dimensions of one matrix product.
HISTORY_CELLS = 1 << 22
HISTORIES_AT_A_TIME = 32
RESTAURANTS_AT_A_TIME = 2048
_SCORE_SCALE = 10**DECIMALS


def count_queries_by_user(resolved: DataFrame) -> DataFrame:
    """Count the `queries` per known user and dish."""
    valid_queries = resolved.where("user_id IS NOT NULL AND food IS NOT NULL")
    return valid_queries.groupBy("user_id", "food").agg(count("*").alias("queries"))


def find_best_matches(
    demand: DataFrame, ranking: DataFrame, places: int = 3, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each user's top restaurants by `position`, breaking ties by ascending name.

    `match_score` is the restaurant's combined score for the requested dish, averaged over the user's queries. Missing
    dishes score 0, which rewards coverage. `restaurants_found` counts the restaurants ranked for any of the user's
    dishes; users with none are omitted. `tile_rows` does not affect the result.
    """
    entries = sort_array(collect_list(struct("food", "queries"))).alias("wishes")
    users = materialize(
        demand.groupBy("user_id")
        .agg(entries)
        .withColumn("history", sha2(to_json("wishes"), 256))
    )
    histories = materialize(users.select("history", "wishes").distinct())
    menus = ranking.groupBy("restaurant").agg(
        collect_list(struct("food", "combined_score")).alias("menu")
    )
    rows, dishes, restaurants = ranking.agg(
        count("*"), *map(approx_count_distinct, ["food", "restaurant"])
    ).first()
    cores = demand.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, ceil(max(rows, dishes * restaurants / CELLS_PER_ROW) / tile_rows))
    batches = max(
        ceil(cores / blocks),
        ceil((histories.agg(F.sum(F.size("wishes"))).first()[0] or 0) / tile_rows),
    )

    def hash_bucket(key: str, num_buckets: int) -> Column:
        return pmod(xxhash64(key), lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(num_buckets - 1)))

    history_batches = histories.withColumn(
        "batch", hash_bucket("history", batches)
    ).withColumn("block", explode_buckets(blocks))
    menu_blocks = menus.withColumn("block", hash_bucket("restaurant", blocks))
    tiles = history_batches.groupBy("batch", "block").cogroup(
        menu_blocks.withColumn("batch", explode_buckets(batches)).groupBy(
            "batch", "block"
        )
    )
    schema = "history string, restaurant string, match_score double, foods_served long, in_block long"
    candidates = materialize(tiles.applyInArrow(_matcher(places), schema))
    match_counts = candidates.groupBy("history").agg(
        F.sum("in_block").alias("restaurants_found")
    )
    top_matches = top_per_group(
        candidates, ["history"], [desc("match_score"), "restaurant"], places, "position"
    )
    profiles = users.select(
        "user_id",
        "history",
        aggregate("wishes.queries", lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "queries"
        ),
        F.size("wishes").cast("long").alias("foods_asked"),
    )
    return skew_aware_join(
        profiles, top_matches.join(match_counts, "history"), "history"
    ).select(
        "user_id",
        "position",
        "restaurant",
        "match_score",
        "foods_served",
        *profiles.columns[2:],
        "restaurants_found",
    )


def _matcher(places: int):
    """Build the per-tile matching function. It is a closure so that it is pickled by value for the executors."""

    def match(histories: pa.Table, restaurants: pa.Table) -> pa.Table:
        """Return each history's top restaurants in a block, with the block's candidate count on its first row."""
        types = dict(
            history=pa.string(), restaurant=pa.string(), match_score=pa.float64()
        )
        schema = pa.schema(types | dict(foods_served=pa.int64(), in_block=pa.int64()))
        if not len(histories) or not len(restaurants):
            return schema.empty_table()
        block, results = _RestaurantBlock(restaurants), []
        for batch in _split_into_chunks(
            histories, max(1, HISTORY_CELLS // (len(block.foods) + 1))
        ):
            entry_lists = batch["wishes"].combine_chunks()
            queries = np.zeros((len(batch), len(block.foods) + 1))
            entries = entry_lists.flatten()
            cells = entry_lists.value_parent_indices().to_numpy(), block.dish_numbers(
                entries.field("food")
            )
            np.add.at(queries, cells, entries.field("queries").to_numpy().astype(float))
            top_ids, scores = block.best(queries, places)
            history_ids, rank = np.nonzero(scores > -np.inf)
            top_ids = top_ids[history_ids, rank]
            scores = scores[history_ids, rank] / _SCORE_SCALE
            foods_served = (block.serves[top_ids] & (queries > 0)[history_ids]).sum(
                axis=1
            )
            in_block = np.where(rank == 0, block.candidates(queries)[history_ids], 0)
            columns = [
                batch["history"].take(history_ids),
                block.names.take(top_ids),
                scores,
                foods_served,
                in_block,
            ]
            results.append(pa.table(columns, schema=schema))
        return pa.concat_tables(results)

    return match


@sent_whole
class _RestaurantBlock:
    """A block of restaurants and their scores per dish, indexed in the order of their sorted `names`.

    An extra column after `foods` represents all dishes not served in the block. Methods take histories as `queries`,
    a history-by-dish matrix of query counts.
    """

    def __init__(self, restaurants: pa.Table):
        restaurants = restaurants.sort_by("restaurant")
        self.names = restaurants["restaurant"]
        menus = restaurants["menu"].combine_chunks()
        foods, scores = map(menus.flatten().field, ["food", "combined_score"])
        self.foods = foods.unique()
        cells = menus.value_parent_indices().to_numpy(), self.dish_numbers(foods)
        shape = ceil(len(self.names) / 64) * 64, len(self.foods) + 1
        self.units = np.zeros(shape)
        self.serves = np.zeros(shape, bool)
        # Scale scores to whole numbers so that sums are exact and equally good restaurants tie.
        self.units[cells], self.serves[cells] = (
            np.rint(scores.to_numpy() * _SCORE_SCALE),
            True,
        )
        self._serving, self._highest = [
            np.flatnonzero(col) for col in self.serves.T
        ], self.units.max(axis=0, initial=0)
        self._bits = np.ascontiguousarray(np.packbits(self.serves.T, axis=1)).view(
            np.uint64
        )

    def dish_numbers(self, foods: pa.Array) -> np.ndarray:
        return pc.index_in(foods, self.foods).fill_null(len(self.foods)).to_numpy()

    def candidates(self, queries: np.ndarray) -> np.ndarray:
        """Count the restaurants that serve any dish in each history, using bitsets of 64-bit words."""
        sizes = np.count_nonzero(queries, axis=1)
        counts = np.zeros(len(queries), np.int64)
        for size in np.unique(sizes):
            for chunk in _split_into_chunks(
                np.flatnonzero(sizes == size), HISTORIES_AT_A_TIME
            ):
                union = np.zeros((len(chunk), self._bits.shape[1]), np.uint64)
                for dishes in np.nonzero(queries[chunk])[1].reshape(len(chunk), size).T:
                    union |= self._bits[dishes]
                counts[chunk] = np.bitwise_count(union).sum(axis=1)
        return counts

    def best(self, queries: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each history's top restaurant indices and scaled scores. Unfilled positions score `-inf`."""
        top_ids = np.zeros((len(queries), places), np.int64)
        scores = np.full((len(queries), places), -np.inf)
        totals = queries.sum(axis=1)
        upper_bounds = queries @ self._highest
        for dish in np.argsort([len(postings) for postings in self._serving]):
            history_ids = np.flatnonzero(queries[:, dish])
            thresholds = scores[history_ids].min(axis=1, initial=np.inf)
            active = history_ids[
                _means(upper_bounds[history_ids], totals[history_ids]) >= thresholds
            ]
            for candidates in (
                _split_into_chunks(self._serving[dish], RESTAURANTS_AT_A_TIME)
                if len(active)
                else ()
            ):
                chunk_top = self._best_among(candidates, queries[active], places)
                top_ids[active], scores[active] = _merged(
                    (top_ids[active], scores[active]), chunk_top, places
                )
            upper_bounds[history_ids] -= (
                queries[history_ids, dish] * self._highest[dish]
            )
        return top_ids, scores

    def _best_among(
        self, candidates: np.ndarray, queries: np.ndarray, places: int
    ) -> tuple[np.ndarray, np.ndarray]:
        is_queried = queries.any(axis=0)
        scaled_scores = np.ascontiguousarray(self.units[candidates].T[is_queried])
        queries = queries[:, is_queried]
        top_ids = np.zeros((len(queries), places), np.int64)
        scores = np.zeros((len(queries), places))
        for chunk in _split_into_chunks(np.arange(len(queries)), HISTORIES_AT_A_TIME):
            weights = queries[chunk]
            rows = np.arange(len(chunk))
            dishes = np.flatnonzero(weights.any(axis=0))
            means = _means(
                weights[:, dishes] @ scaled_scores[dishes],
                weights.sum(axis=1, keepdims=True),
            )
            for rank in range(places):
                best = means.argmax(axis=1)
                top_ids[chunk, rank], scores[chunk, rank] = (
                    candidates[best],
                    means[rows, best],
                )
                means[rows, best] = -np.inf
        return top_ids, scores


@sent_whole
def _means(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Convert sums to means in place, rounding half up to whole numbers."""
    sums /= counts
    sums += 0.5
    return np.floor(sums, out=sums)


@sent_whole
def _merged(one: tuple, other: tuple, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge two top-k results of restaurant indices and scores row by row, deduplicating restaurants."""
    top_ids, scores = map(np.hstack, zip(one, other))
    rows = np.arange(len(scores))[:, None]
    order = np.lexsort((top_ids, -scores))
    top_ids = top_ids[rows, order]
    scores = scores[rows, order]
    scores[:, 1:][top_ids[:, 1:] == top_ids[:, :-1]] = -np.inf
    order = np.argsort(-scores, kind="stable")[:, :places]
    return top_ids[rows, order], scores[rows, order]


@sent_whole
def _split_into_chunks(rows: np.ndarray | pa.Table, size: int) -> list:
    return [rows[start : start + size] for start in range(0, len(rows), size)]
