"""Parsing and validation for the raw feed of incoming reviews, one JSON object per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from platewise.functions.arrays import eval_once
from platewise.functions.text import is_blank
from platewise.functions.times import SECONDS_PER_DAY, seconds_between, utc_day
from platewise.placement import deduplicate
from platewise.sources.schemas import REVIEW_CONTENT_COLUMNS

OK = "ok"
_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse a batch or streaming feed into one row per `line_id` with a validation `status`.

    The status is the first failed check (malformed, bad_restaurant, bad_rating, bad_time) or ok. Valid lines
    populate the review columns and invalid lines keep their `payload`. A bad payload never fails the job.
    """
    # Spark's parser ignores content after the first JSON value. To detect it, wrap the payload in an array with
    # a trailing sentinel it cannot contain: the sentinel is second only if the payload is exactly one value.
    sentinel = xxhash64("payload").cast("string")
    wrapped = try_parse_json(
        concat(lit("["), "payload", lit(',"'), sentinel, lit('"]'))
    )
    lines = deduplicate(feed, "line_id").withColumn("parsed", eval_once(wrapped))

    def get_field(name: str, data_type: str = "string") -> Column:
        return try_variant_get("parsed", f"$[0].{name}", data_type)

    extracted = lines.withColumns(
        {
            "is_object": col("payload").rlike(r"\A\s*\{")
            & (try_variant_get("parsed", "$[1]", "string") == sentinel),
            "rating_type": schema_of_variant(get_field("rating", "variant")),
            **{name: get_field(name) for name in REVIEW_CONTENT_COLUMNS},
        }
    )
    rating = col("rating")
    posted_at = col("posted_at")
    typed_columns = {
        "restaurant": col("restaurant"),
        "rating": when(
            col("rating_type").isin("BIGINT", "STRING") & rating.isin(*"12345"),
            rating.try_cast("int"),
        ),
        "review": col("review"),
        "posted_at": when(
            posted_at.rlike(_UTC_TIMESTAMP_PATTERN), posted_at.try_cast("timestamp")
        ),
    }
    status = (
        when(~coalesce("is_object", lit(False)), "malformed")
        .when(is_blank(col("restaurant")), "bad_restaurant")
        .when(rating.isNotNull() & typed_columns["rating"].isNull(), "bad_rating")
        .when(posted_at.isNotNull() & typed_columns["posted_at"].isNull(), "bad_time")
        .otherwise(OK)
    )
    is_ok = col("status") == OK
    return extracted.withColumn("status", eval_once(status)).select(
        "line_id",
        "received_at",
        "status",
        *(when(is_ok, value).alias(name) for name, value in typed_columns.items()),
        when(~is_ok, col("payload")).alias("payload"),
    )


def get_accepted_reviews(lines: DataFrame) -> DataFrame:
    """Return the valid lines of a parsed feed as reviews."""
    return lines.where(col("status") == OK).select(
        "line_id", "received_at", *REVIEW_CONTENT_COLUMNS
    )


def get_quarantined_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines of a parsed feed with their payload and error status."""
    return lines.where(col("status") != OK).select(
        "line_id", "received_at", "status", "payload"
    )


def count_daily_intake(lines: DataFrame) -> DataFrame:
    """Count total and late lines by UTC arrival day and status. Late means received over a day after posting."""
    is_late = seconds_between(col("posted_at"), col("received_at")) > SECONDS_PER_DAY
    return lines.groupBy(
        utc_day(col("received_at")).alias("received_day"), "status"
    ).agg(count("*").alias("lines"), count_if(is_late).alias("late_lines"))
