"""Idempotent, order-independent upserts and deletes for stored reviews.

Each stored review records its last applied edit, and deleted reviews remain as tombstones. Stale and duplicate
edits are therefore detected and ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, struct

from platewise.placement import Fetch, broadcast_if_small, materialize


def to_stored_reviews(reviews: DataFrame) -> DataFrame:
    """Convert unedited reviews to the stored schema by adding the edit metadata columns."""
    return reviews.withColumns(
        {
            "last_edit_id": lit(None).cast("long"),
            "edited_at": lit(None).cast("timestamp"),
            "is_deleted": lit(False),
        }
    )


def filter_not_deleted(stored: DataFrame) -> DataFrame:
    """Filter out soft-deleted reviews."""
    return stored.where(~col("is_deleted"))


def resolve_edits(fetch_stored: Fetch, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edits that take effect, in the stored schema, and the stored rows they replace.

    Each review keeps its latest `edited_at`, then its highest `edit_id`; any edit supersedes an unedited row.
    """
    latest_edits = _get_latest_edits(edits)
    stored = fetch_stored(latest_edits.select("review_id"))
    current = stored.select(
        "review_id",
        _version().alias("stored_version"),
        struct(*stored.columns).alias("replaced"),
    )
    is_newer = col("replaced.last_edit_id").isNull() | (
        _version() > col("stored_version")
    )
    changes = materialize(
        latest_edits.join(current, "review_id", "left").where(is_newer)
    )
    return changes.select(*latest_edits.columns), changes.where(
        col("replaced").isNotNull()
    ).select("replaced.*")


def apply_edits(reviews: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits to reviews without edit metadata, for jobs that do not maintain a stored table."""
    latest_edits = _get_latest_edits(edits)
    unchanged = reviews.join(
        broadcast_if_small(latest_edits.select("review_id")), "review_id", "left_anti"
    )
    return unchanged.unionByName(
        filter_not_deleted(latest_edits).select(*reviews.columns)
    )


def count_changes(changes: DataFrame, replaced: DataFrame) -> DataFrame:
    """Return one row with the `inserted`, `replaced` and `deleted` review counts for a `resolve_edits` result."""
    existing = filter_not_deleted(replaced).select(
        "review_id", lit(True).alias("existed")
    )
    existed = col("existed").isNotNull()
    exists = ~col("is_deleted")
    return changes.join(existing, "review_id", "left").agg(
        count_if(exists & ~existed).alias("inserted"),
        count_if(exists & existed).alias("replaced"),
        count_if(~exists & existed).alias("deleted"),
    )


def update_totals(
    fetch_stored: Fetch,
    key_cols: Sequence[str],
    added: DataFrame,
    removed: DataFrame | None = None,
) -> DataFrame:
    """Return `stored + added - removed` for the keys in `added` or `removed`. Non-key columns must be additive."""
    sum_fields = [field for field in added.schema if field.name not in key_cols]
    deltas = added
    if removed is not None:
        deltas = added.unionByName(
            removed.withColumns({field.name: -col(field.name) for field in sum_fields})
        )
    deltas = materialize(deltas)
    stored = fetch_stored(deltas.select(*key_cols)).select(*added.columns)
    totals = [
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in sum_fields
    ]
    return stored.unionByName(deltas).groupBy(*key_cols).agg(*totals)


def _get_latest_edits(edits: DataFrame) -> DataFrame:
    normalized = (
        edits.withColumnRenamed("edit_id", "last_edit_id")
        .withColumn("is_deleted", col("edit_kind") == "delete")
        .drop("edit_kind")
    )
    latest = max_by(struct(*normalized.columns), _version()).alias("winner")
    return materialize(normalized.groupBy("review_id").agg(latest).select("winner.*"))


def _version() -> Column:
    return struct("edited_at", "last_edit_id")
