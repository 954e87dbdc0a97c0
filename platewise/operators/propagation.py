"""Estimate valences for out-of-lexicon words by label propagation over a word adjacency graph."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    when,
)

from platewise.functions.arrays import map_adjacent, bind
from platewise.functions.scores import round_score
from platewise.functions.text import extract_unigrams
from platewise.placement import (
    can_broadcast,
    lookup_join,
    materialize,
    get_shuffle_partitions,
)

SHARES_PER_PARTITION = 8


def build_word_edges(cleaned: DataFrame) -> DataFrame:
    """Return `(word, neighbour, weight)` edges in both directions, weighted by adjacency count, without self-loops."""
    pairs = bind(
        extract_unigrams(col("clean_review")),
        lambda words: map_adjacent(
            words,
            lambda a, b: struct(least(a, b).alias("a"), greatest(a, b).alias("b")),
        ),
    )
    counts = (
        cleaned.select(inline(pairs))
        .where("a != b")
        .groupBy("a", "b")
        .agg(count("*").alias("weight"))
    )
    return counts.select(
        stack(lit(2), "a", "b", "b", "a").alias("word", "neighbour"), "weight"
    )


def propagate_valence(
    edges: DataFrame, valence_lexicon: DataFrame, steps: int = 10
) -> DataFrame:
    """Update each out-of-lexicon word to the weighted mean of its neighbours for `steps` iterations, starting from 0.

    Lexicon words are fixed seeds, so a word's edges to them are pre-aggregated into one row with a constant weighted
    sum, `pull`. Each iteration is then one join and one aggregation over the remaining edges. These are evenly
    range-partitioned by word, so most of the aggregation happens map-side, before the shuffle.
    """
    seeds = valence_lexicon.select("word", "valence")
    non_seed_edges = (
        lookup_join(edges, seeds, "word", "left")
        .where("valence IS NULL")
        .drop("valence")
    )
    source = when(col("valence").isNull(), col("neighbour")).otherwise(col("word"))
    in_edges = materialize(
        lookup_join(
            non_seed_edges,
            seeds.withColumnRenamed("word", "neighbour"),
            "neighbour",
            "left",
        )
        .withColumn("source", source)
        .repartitionByRange("word", "source")
        .groupBy("word", "source")
        .agg(
            count("*").alias("links"),
            F.sum("weight").alias("weight"),
            F.sum(col("weight") * col("valence")).alias("pull"),
        )
    )

    def average_by_word(edge_values: DataFrame) -> DataFrame:
        contribution = coalesce("pull", col("weight") * col("value"))
        return edge_values.groupBy("word").agg(
            F.sum("links").alias("neighbours"),
            F.sum("weight").alias("link_weight"),
            (F.sum(contribution) / F.sum("weight")).alias("value"),
        )

    words = average_by_word(in_edges.withColumn("value", lit(0.0)))
    skew_join = (
        None
        if can_broadcast(words.select("word", "value"))
        else make_skew_join(in_edges)
    )
    for _ in range(steps - 1):
        values = words.select(col("word").alias("source"), "value")
        words = average_by_word(
            skew_join(values)
            if skew_join
            else in_edges.join(broadcast(values), "source", "left")
        )
    return words.select(
        "word",
        "neighbours",
        "link_weight",
        round_score(col("value")).alias("proposed_valence"),
    )


def make_skew_join(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins edges to their `source` values, salting hot keys to spread them across tasks.

    A hot key has more than a fixed fraction of all edges, so there are at most `SHARES_PER_PARTITION` per shuffle
    partition, few enough to broadcast. Its edges are split into salt buckets, and only its value is replicated to each.
    """
    bucket_size = (
        edges.count()
        // (SHARES_PER_PARTITION * get_shuffle_partitions(edges.sparkSession))
        + 1
    )
    salt_counts = edges.groupBy("source").agg(
        ceil(count("*") / bucket_size).alias("shares")
    )
    hot_keys = broadcast(materialize(salt_counts.where("shares > 1")))
    n_salts = coalesce("shares", lit(1))
    salted = (
        edges.join(hot_keys, "source", "left")
        .withColumn("share", pmod(F.hash("word"), n_salts))
        .drop("shares")
    )

    def join_values(df: DataFrame) -> DataFrame:
        replicas = df.join(hot_keys, "source", "left").withColumn(
            "share", explode(sequence(lit(0), n_salts - 1))
        )
        return salted.join(replicas, ["source", "share"], "left").drop(
            "share", "shares"
        )

    return join_values
