"""Date and time helpers that use UTC regardless of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 24 * 60 * 60


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(instant), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds between two timestamps, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC regardless of the system time zone."""
    return lit(dt.replace(tzinfo=dt.tzinfo or timezone.utc))
