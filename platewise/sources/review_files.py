"""Reader for external review files that use their own column names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from platewise.sources import formats
from platewise.sources.schemas import SCHEMAS, InvalidInputError, require_columns


def read_review_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    columns: Mapping[str, str] | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Read Parquet, CSV (with a header) or JSON Lines files as a review table, leaving values unchanged.

    `columns` maps each review column to its source column name, and must cover all five. JSON Lines files have no
    header to validate, so missing fields are read as null. See `formats.create_reader` for `single_line`.
    """
    schema = SCHEMAS["reviews"]
    columns = dict(zip(schema.names, schema.names)) if columns is None else columns
    unmapped = [name for name in schema.names if name not in columns]
    if unmapped:
        raise InvalidInputError(f"the column mapping lacks {', '.join(unmapped)}")

    expected = StructType(
        [StructField(columns[field.name], field.dataType) for field in schema]
    )
    read_schema = expected
    if file_format == "parquet":
        read_schema = spark.read.parquet(path).schema
    elif file_format == "csv":
        # CSV columns are resolved by position, so the read schema must follow the header order.
        header = formats.create_reader(spark, "csv").load(path).schema
        read_schema = StructType(
            [
                expected[field.name] if field.name in expected.names else field
                for field in header
            ]
        )
    require_columns(read_schema, expected, path)

    source_df = (
        formats.create_reader(spark, file_format, single_line)
        .schema(read_schema)
        .load(path)
    )
    return source_df.select(
        *(col(_quote_identifier(columns[name])).alias(name) for name in schema.names)
    )


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"
