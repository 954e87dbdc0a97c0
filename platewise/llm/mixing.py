"""Mix sources to target weights, in blocks of a fixed word count. Rows are processed only by built-in Spark functions.

1. Each source's documents are concatenated in a seeded order and split into numbered blocks.
2. Every slot of an output shard samples a source, so each shard's source counts are multinomial. Across all shards, a
   source is then over- or undersampled by about the square root of its count. Only the surplus slots, taken evenly
   from all shards, are reassigned, so that every source meets its target word count exactly.
3. A source's draws are numbered across shards, and a pseudorandom permutation, reseeded for every epoch, maps each
   number to a block index. Blocks are therefore sampled without replacement within an epoch.
4. Slots and blocks are joined on source and block index.

These steps need only the document sizes. Texts are joined in last, and only if they are requested.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from platewise.functions.arrays import bind
from platewise.llm.tables import (
    SLICES_PER_PARTITION,
    id_and_text,
    rehash_duplicate_keys,
    words,
)
from platewise.placement import broadcast_if_small, get_shuffle_partitions, store

SHUFFLE_ROUNDS = 24


class Mix(NamedTuple):
    """The output DataFrames of `Mixer.mix`.

    `documents` has each input row's `doc_id`, `source` and `size`, the number of words `taken` from it (including
    repeats), and its source's `source_size` and `target`.

    `blocks` has one row per `shard` and `slot`: its `source`, the `epoch` (pass over that source), the `block` index,
    `n_words`, and the document `spans` it contains, each with an `offset`, `doc_id`, `start` and `length`.

    `texts` has each slot's `text`, with words separated by spaces and documents by newlines.
    """

    documents: DataFrame
    blocks: DataFrame
    texts: DataFrame


@dataclass(frozen=True)
class Mixer:
    """Samples `scale` times the corpus's word count from its sources, in proportion to their weights.

    Each source is capped at `max_epochs` times its size; any shortfall is redistributed among the others by weight.
    Words are separated by ASCII whitespace. Only a source's last block, and the last one drawn from it, may be partial.
    The result depends on the seed and the input rows, but not on their partitioning.
    """

    scale: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 1024
    blocks_per_shard: int = 16_384
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.block_words, self.blocks_per_shard) < 1
            or min(self.scale, self.max_epochs) < 0
        ):
            raise ValueError(
                "blocks and shards cannot be empty, and scale and max_epochs cannot be negative"
            )

    def mix(self, docs: DataFrame, weights: DataFrame) -> Mix:
        """Mix documents (`doc_id`, `source`, `text`) according to a weights table (`source`, `weight`) of any size.

        A null source is treated as a regular source. Sources without a positive weight contribute nothing, and multiple
        weights for a source are summed. Null, empty and blank texts have size 0, and long texts span multiple blocks.
        Every row is a separate document, even if it has no id or duplicates another row. Other columns are ignored, and
        empty input gives empty output.
        """
        # Build a null-safe join key so that the null source also matches.
        source_key = coalesce(
            concat(lit("="), col("source").cast("string")), lit("")
        ).alias("origin")
        source_docs = docs.select(
            *id_and_text(), col("source").alias("source"), source_key
        )
        keyed_docs = rehash_duplicate_keys(
            source_docs.withColumn("key", xxhash64(lit(self.seed), "doc_id"))
        )
        doc_sizes = store(
            keyed_docs.withColumn("size", F.size(words()).cast("long")).drop("text")
        )
        sources = store(self._targets(doc_sizes, weights.select(source_key, "weight")))
        slots = self._slots(self._source_counts(sources), sources)

        def truncate_span(span: Column) -> Column:
            return span.withField(
                "length", least(span["length"], col("n_words") - span["offset"])
            )

        spans = transform(
            F.filter("spans", lambda span: span["offset"] < col("n_words")),
            truncate_span,
        )
        # Force a sort-merge join: Spark estimates the slots' size from their small input and would broadcast any number.
        blocks = (
            slots.hint("merge")
            .join(self._packed(doc_sizes), ["origin", "block"])
            .select(
                "shard",
                "slot",
                "source",
                "epoch",
                "block",
                "n_words",
                spans.alias("spans"),
            )
        )
        used_spans = blocks.select("shard", "slot", inline("spans"))
        words_taken = used_spans.groupBy("key").agg(F.sum("length").alias("taken"))
        doc_stats = _join_source_stats(
            doc_sizes, sources.select("origin", "source_size", "target")
        )
        documents = doc_stats.join(words_taken.hint("merge"), "key", "left").fillna(
            0, "taken"
        )
        columns = ["doc_id", "source", "size", "source_size", "target", "taken"]
        return Mix(
            documents.select(*columns),
            blocks,
            _extract_text_spans(used_spans, keyed_docs),
        )

    def _targets(self, doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute each source's `target`, that target rounded to whole `words`, and its `quota` of slots."""
        # Cast to decimal so that sums do not depend on row order.
        valid_weights = weights.withColumn(
            "weight", col("weight").try_cast("decimal(28,12)")
        ).where("weight > 0")
        source_sizes = doc_sizes.groupBy("origin", "source").agg(
            F.sum("size").alias("source_size")
        )
        source_weights = valid_weights.groupBy("origin").agg(
            F.sum("weight").alias("weight")
        )
        sources = store(
            source_sizes.join(source_weights, "origin", "left").fillna(0, "weight")
        )
        size = col("source_size")
        weight = col("weight")

        # Water-filling: the rate (words per unit of weight) only rises as sources hit their cap, so the loop terminates
        # once no new source is capped.
        rate, prev_capped_size = 0.0, None
        while True:
            is_capped = weight * rate >= size * self.max_epochs
            sum_cols = [size, when(is_capped, size), when(~is_capped, weight)]
            total_size, capped_size, uncapped_weight = (
                x or 0 for x in sources.agg(*map(F.sum, sum_cols)).first()
            )
            if capped_size == prev_capped_size or not uncapped_weight:
                break
            rate = max(
                rate,
                (self.scale * total_size - self.max_epochs * capped_size)
                / float(uncapped_weight),
            )
            prev_capped_size = capped_size

        def block_count_sql(word_count: str) -> str:
            return f"(({word_count} + {self.block_words - 1}) DIV {self.block_words})"

        quota = f"IF(words = 0, 0, words DIV source_size * n_blocks + {block_count_sql('words % source_size')})"
        return (
            sources.withColumn(
                "target", least(weight * rate, size * float(self.max_epochs))
            )
            .withColumns(
                {
                    "words": F.round("target").cast("long"),
                    "n_blocks": expr(block_count_sql("source_size")),
                }
            )
            .withColumn("quota", expr(quota))
        )

    def _source_counts(self, sources: DataFrame) -> DataFrame:
        """Compute the slot `count` per shard and source. Counts sum to each shard's size and each source's quota."""
        spark = sources.sparkSession
        quotas = sources.select("origin", "quota")
        quota_index = _TicketIndex(quotas)
        ticket = pmod(
            xxhash64(lit(self.seed), lit("source"), "id"), lit(max(quota_index.size, 1))
        )
        slots = spark.range(0, quota_index.size, 1, get_shuffle_partitions(spark))
        draw_counts = quota_index.count(
            slots.withColumns(
                {"shard": expr(f"id DIV {self.blocks_per_shard}"), "ticket": ticket}
            )
        )

        def scale_to_quota(cumulative_draws: str) -> Column:
            return expr(
                f"cast({cumulative_draws} AS decimal(19)) * least(quota, drawn) DIV drawn"
            )

        source_window = Window.partitionBy("origin")
        window_cols = {
            "before": _exclusive_prefix_sum("count", source_window.orderBy("shard")),
            "drawn": F.sum("count").over(source_window),
        }
        n_retained = (
            scale_to_quota("before + count") - scale_to_quota("before")
        ).alias("kept")
        capped_counts = store(
            draw_counts.join(quotas, "origin")
            .withColumns(window_cols)
            .select("shard", "origin", "count", n_retained)
        )

        deficit_index = _TicketIndex(
            quotas.union(capped_counts.select("origin", -col("kept")))
            .groupBy("origin")
            .sum("quota")
        )
        surplus = (
            capped_counts.groupBy("shard")
            .agg(F.sum(col("count") - col("kept")).alias("size"))
            .where("size > 0")
        )
        surplus_ranges = _with_start_offsets(
            surplus.withColumn("key", xxhash64("shard"))
        )
        free_slots = surplus_ranges.select(
            "shard", expr("explode(sequence(start, start + size - 1))").alias("number")
        )
        ticket = permute_index(
            col("number"), lit(max(deficit_index.size, 1)), lit(self.seed)
        )
        counts = capped_counts.select("shard", "origin", "kept").union(
            deficit_index.count(free_slots.withColumn("ticket", ticket))
        )
        return (
            counts.groupBy("shard", "origin")
            .agg(F.sum("kept").alias("count"))
            .where("count > 0")
        )

    def _slots(self, counts: DataFrame, sources: DataFrame) -> DataFrame:
        """Return one row per slot, with its assigned block and the number of words to take from it."""
        shard_window = Window.partitionBy("shard")
        block_size = self.block_words
        seed = lit(self.seed)
        draws = (
            counts.join(sources, "origin")
            .withColumn(
                "first_draw",
                _exclusive_prefix_sum(
                    "count", Window.partitionBy("origin").orderBy("shard")
                ),
            )
            # Each row explodes into thousands below, so prevent AQE from coalescing these small partitions.
            .repartition(get_shuffle_partitions(counts.sparkSession), "shard")
            .withColumn(
                "first_slot",
                _exclusive_prefix_sum("count", shard_window.orderBy("origin")),
            )
            .withColumn("n_slots", F.sum("count").over(shard_window))
            .selectExpr(
                "*", "explode(sequence(first_draw, first_draw + count - 1)) AS draw"
            )
            .selectExpr("*", "draw DIV n_blocks AS epoch", "draw % n_blocks AS turn")
        )
        epoch_pos = col("turn")
        size = col("source_size")
        n_full = expr(f"source_size DIV {block_size}")
        # The partial block is last in every epoch, so the word count before a draw can be derived from its index.
        block = when(
            epoch_pos < n_full,
            permute_index(epoch_pos, n_full, xxhash64(seed, "origin", "epoch")),
        ).otherwise(epoch_pos)
        remaining_words = (
            least(size, col("words") - col("epoch") * size) - epoch_pos * block_size
        )
        slot = permute_index(
            expr("first_slot + draw - first_draw"),
            col("n_slots"),
            xxhash64(seed, "shard"),
        )
        return draws.withColumns(
            {
                "slot": slot,
                "block": block,
                "n_words": least(remaining_words, lit(block_size)),
            }
        )

    def _packed(self, doc_sizes: DataFrame) -> DataFrame:
        """Pack each source's documents into blocks of `spans`. Their number is bounded by the source's word count."""
        block_size = self.block_words
        doc_offsets = _with_start_offsets(doc_sizes.where("size > 0"), "origin")
        block_idx = expr(
            f"explode(sequence(start DIV {block_size}, (start + size - 1) DIV {block_size}))"
        )
        doc_start = col("start")
        block_start = col("block") * block_size
        start = greatest(doc_start, block_start)
        end = least(doc_start + col("size"), block_start + block_size)
        offset_in_block = (start - block_start).alias("offset")
        offset_in_doc = (start - doc_start).alias("start")
        length = end - start
        spans = sort_array(
            collect_list(
                struct(
                    offset_in_block,
                    "doc_id",
                    offset_in_doc,
                    length.alias("length"),
                    "key",
                )
            )
        )
        return (
            doc_offsets.withColumn("block", block_idx)
            .groupBy("origin", "block")
            .agg(spans.alias("spans"))
        )


class _TicketIndex:
    """Range index for weighted sampling: maps tickets (integers in [0, `size`)) to sources, given a count per `origin`."""

    def __init__(self, counts: DataFrame):
        source_counts = (
            counts.toDF("origin", "size")
            .where("size > 0")
            .withColumn("key", xxhash64("origin"))
        )
        self._ranges = store(_with_start_offsets(source_counts))
        n_sources, self.size = self._ranges.agg(
            F.count("*"), coalesce(F.sum("size"), lit(0))
        ).first()
        self._stretch = (
            self.size
            // (
                n_sources
                + SLICES_PER_PARTITION * get_shuffle_partitions(counts.sparkSession)
            )
            + 1
        )

    def count(self, slots: DataFrame) -> DataFrame:
        """Count the slots in each `shard` whose `ticket` falls in each source's range.

        This is a binned range join. Each source is replicated to every bin that its range overlaps, so a ticket is
        compared with only a few sources, and a source that owns most tickets does not become a hot key.
        """
        bin_idx = expr(
            f"explode(sequence(start DIV {self._stretch}, (start + size - 1) DIV {self._stretch}))"
        )
        binned_ranges = broadcast_if_small(self._ranges.withColumn("stretch", bin_idx))
        joined = slots.selectExpr(
            "shard", "ticket", f"ticket DIV {self._stretch} AS stretch"
        ).join(binned_ranges, "stretch")
        return (
            joined.where("start <= ticket AND ticket < start + size")
            .groupBy("shard", "origin")
            .count()
        )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a keyed pseudorandom permutation of the integers in [0, `size`).

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012). Each round pairs up all indices and uses one hash
    bit per pair to decide whether to swap them, which works for any size and needs no lookup table.
    """

    def swap_or_not(current: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_num), size) - current, size)
        return when(
            xxhash64(key, round_num, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return aggregate(
        sequence(lit(1), lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _exclusive_prefix_sum(col_name: str, window: WindowSpec) -> Column:
    return F.sum(col_name).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        col_name
    )


def _with_hash_slice(df: DataFrame) -> DataFrame:
    """Add a `slice` bucket from the high bits of `key`, a 64-bit hash. There are a few slices per shuffle partition."""
    bits = (SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)).bit_length()
    return df.withColumn("slice", shiftright("key", 64 - bits))


def _with_start_offsets(df: DataFrame, *group_cols: str) -> DataFrame:
    """Add `start`, the exclusive prefix sum of `size` per group in `key` order. Slices are summed in parallel."""
    sliced = _with_hash_slice(df)
    totals = sliced.groupBy(*group_cols, "slice").agg(F.sum("size").alias("total"))
    slice_start = _exclusive_prefix_sum(
        "total", Window.partitionBy(*group_cols).orderBy("slice")
    ).alias("earlier")
    offset_in_slice = _exclusive_prefix_sum(
        "size", Window.partitionBy(*group_cols, "slice").orderBy("key", df.columns[0])
    )
    joined = sliced.join(
        totals.select(*group_cols, "slice", slice_start), [*group_cols, "slice"]
    )
    return joined.select(*df.columns, (col("earlier") + offset_in_slice).alias("start"))


def _join_source_stats(doc_sizes: DataFrame, source_stats: DataFrame) -> DataFrame:
    """Join documents to their source's stats, salting the key by hash slice to spread large sources across tasks."""
    sliced = _with_hash_slice(doc_sizes)
    return sliced.join(
        sliced.select("origin", "slice").distinct().join(source_stats, "origin"),
        ["origin", "slice"],
    )


def _extract_text_spans(used_spans: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Assemble each slot's text from its spans, splitting each referenced document into words only once."""

    def extract_spans(all_words: Column) -> Column:
        def with_text(span: Column) -> Column:
            return span.withField(
                "text",
                array_join(F.slice(all_words, span["start"] + 1, span["length"]), " "),
            )

        return transform("spans", with_text)

    span = expr(
        "struct(shard, slot, offset, int(start) AS start, int(length) AS length)"
    )
    spans_by_doc = used_spans.groupBy("key").agg(collect_list(span).alias("spans"))
    span_texts = keyed_docs.join(spans_by_doc.hint("merge"), "key").select(
        inline(bind(words(), extract_spans))
    )
    ordered_texts = sort_array(collect_list(struct("offset", "text")))["text"]
    return span_texts.groupBy("shard", "slot").agg(
        array_join(ordered_texts, "\n").alias("text")
    )
