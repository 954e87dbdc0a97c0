"""Incremental sessionisation of user queries, one batch at a time.

All operations use spans: intervals of one user's queries with no gap longer than the session timeout. Queries are
pre-aggregated into one span per half hour, so even a shared account adds at most 48 rows per day to the per-user window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, struct, unix_seconds

from platewise.functions.times import seconds_between
from platewise.placement import Fetch, materialize

SESSION_GAP_SECONDS = 30 * 60
SESSION_KEY = ["user_id", "session_start"]


def compute_session_updates(
    fetch_stored: Fetch | None, resolved: DataFrame
) -> DataFrame:
    """Return the sessions created, extended or merged by new queries.

    A stored session that is merged into one with an earlier start is returned as a tombstone with 0 `queries`.
    """
    spans = materialize(_build_half_hour_spans(resolved)).withColumn(
        "is_new", lit(True)
    )
    if fetch_stored is not None:
        spans = spans.unionByName(
            fetch_stored(spans.select("user_id")).withColumn("is_new", lit(False))
        )

    user_window = Window.partitionBy("user_id").orderBy("session_start", "is_new")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        seconds_between(previous_end, col("session_start")) > SESSION_GAP_SECONDS
    )
    session_window = Window.partitionBy("user_id", "visit")
    affected_spans = (
        spans.withColumn("follows_pause", exceeds_gap)
        .withColumn("visit", count_if("follows_pause").over(user_window))
        .withColumns(
            {
                "is_touched": F.max("is_new").over(session_window),
                "visit_start": F.min("session_start").over(session_window),
            }
        )
        .where("is_touched")
    )
    merged = _merge_spans(affected_spans, col("visit"))
    superseded = affected_spans.where(
        ~col("is_new") & (col("session_start") > col("visit_start"))
    )
    return merged.unionByName(
        superseded.withColumn("queries", lit(0)).select(*merged.columns)
    )


def _build_half_hour_spans(resolved: DataFrame) -> DataFrame:
    query_spans = resolved.select(
        "user_id",
        col("asked_at").alias("session_start"),
        col("asked_at").alias("session_end"),
        lit(1).alias("queries"),
        col("food").isNull().cast("int").alias("unknown_queries"),
        col("query_id").alias("last_query_id"),
        col("food").alias("last_food"),
    )
    return _merge_spans(
        query_spans, floor(unix_seconds("session_start") / SESSION_GAP_SECONDS)
    )


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    merged = spans.groupBy("user_id", group_key).agg(
        F.min("session_start").alias("session_start"),
        F.max(struct("session_end", "last_query_id", "last_food")).alias("last"),
        F.sum("queries").alias("queries"),
        F.sum("unknown_queries").alias("unknown_queries"),
    )
    return merged.select(
        *SESSION_KEY,
        "last.session_end",
        "queries",
        "unknown_queries",
        "last.last_food",
        "last.last_query_id"
    )
