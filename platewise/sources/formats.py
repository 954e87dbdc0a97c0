"""Parquet, CSV and JSON Lines readers and writers configured for lossless round trips."""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

FORMATS = ("parquet", "csv", "json")

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_OPTIONS | _TIMESTAMP_OPTIONS,
    "json": _TIMESTAMP_OPTIONS | {"ignoreNullFields": False},
}
_READ_OPTIONS = {
    "parquet": {},
    # An unquoted empty CSV field is null and a quoted one is an empty string. Spark only distinguishes them
    # when `nullValue` is non-empty, so use a random sentinel that will not occur in the data.
    "csv": _CSV_OPTIONS
    | {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
    "json": {"mode": "FAILFAST"},
}


def require_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )


def create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Create a writer that preserves whitespace, line breaks, microseconds, and null versus empty strings."""
    require_format(file_format)
    return df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])


def create_reader(
    spark: SparkSession, file_format: str, single_line: bool = False
) -> DataFrameReader:
    """Create a reader matching `create_writer`. It fails on schema mismatches instead of returning nulls.

    A multiline CSV file is not splittable and is read by a single task. If no values contain line breaks, set
    `single_line` so that multiple tasks can read the file in parallel.
    """
    require_format(file_format)
    overrides = {"multiLine": False} if single_line else {}
    return spark.read.format(file_format).options(
        **_READ_OPTIONS[file_format] | overrides
    )
