"""Map spelling variants of restaurant names to a canonical name."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lower,
    min_by,
    struct,
    try_divide,
    when,
)

from platewise.functions.text import is_blank, normalize_whitespace
from platewise.placement import skew_aware_join, materialize


def build_name_mapping(reviews: DataFrame) -> DataFrame:
    """Return one row per `restaurant` spelling, with its review count `n` and canonical `unified_name`.

    Spellings are grouped if they differ only in case, whitespace or Unicode composition. The canonical name is the
    normalized form with the most reviews, with ties broken by first occurrence. `spellings`, `unified_n` and
    `unified_avg_rating` are group-level aggregates. Null and blank names are excluded.

    Reviews are pre-aggregated by spelling, so later steps only process distinct names.
    """
    counts = reviews.groupBy("restaurant").agg(
        count("*").alias("n"),
        F.min("review_id").alias("first"),
        F.sum("rating").alias("stars"),
        count("rating").alias("rated"),
    )
    normalized = counts.where(~is_blank(col("restaurant"))).withColumn(
        "tidy", normalize_name(col("restaurant"))
    )
    spellings = materialize(normalized.withColumn("group", lower("tidy")))
    candidates = spellings.groupBy("group", "tidy").agg(
        count("*").alias("spellings"),
        F.min("first").alias("first"),
        *(F.sum(name).alias(name) for name in ("n", "stars", "rated")),
    )
    canonical_names = candidates.groupBy("group").agg(
        min_by("tidy", struct(-col("n"), "first")).alias("unified_name"),
        F.sum("spellings").alias("spellings"),
        F.sum("n").alias("unified_n"),
        try_divide(F.sum("stars"), F.sum("rated")).alias("unified_avg_rating"),
    )
    return spellings.join(canonical_names, "group").select(
        "restaurant",
        "unified_name",
        "n",
        "spellings",
        "unified_n",
        "unified_avg_rating",
    )


def renamed(reviews: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace restaurant names with their canonical names. Blank names become null; unmapped names are unchanged.

    Only the spellings that change are joined. They are usually few enough to avoid shuffling the reviews.
    """
    changes = mapping.where("restaurant != unified_name").select(
        "restaurant", "unified_name"
    )
    name = coalesce(
        "unified_name", when(~is_blank(col("restaurant")), col("restaurant"))
    )
    return skew_aware_join(reviews, changes, "restaurant", "left").withColumn(
        "restaurant", name
    )[reviews.columns]


def normalize_name(name: Column) -> Column:
    """Trim and collapse whitespace, then apply Unicode NFC normalization in a UDF, as Spark has no built-in for it."""

    @arrow_udf("string")
    def normalize_nfc(names: pa.Array) -> pa.Array:
        return pa.array(
            [
                value and unicodedata.normalize("NFC", value)
                for value in names.to_pylist()
            ],
            pa.string(),
        )

    return normalize_nfc(normalize_whitespace(name))
