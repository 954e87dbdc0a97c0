"""Input tables, stored at `<folder>/<name>.parquet` as a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from platewise.sources.folders import Folder
from platewise.sources.schemas import SCHEMAS, require_columns


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select a table's declared columns in schema order. Raise if any is missing or has the wrong type."""
    require_columns(df.schema, SCHEMAS[name], name)
    return df.select(*SCHEMAS[name].names)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table and enforce its declared schema."""
    return conform_to_schema(spark.read.parquet(f"{folder}/{name}.parquet"), name)


def create_table(df: DataFrame, folder: str, name: str) -> None:
    """Write a new table. Raise if it already exists."""
    conform_to_schema(df, name).write.parquet(
        f"{folder}/{name}.parquet", mode="errorifexists"
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema. Existing files must match the schema."""
    path = f"{folder}/{name}.parquet"
    if _has_files(spark, folder, name):
        read_table(spark, folder, name)
    if Folder(spark, folder).is_file(f"{name}.parquet"):
        # The file source accepts only directories and globs, so match a single file with a glob.
        path = f"{folder}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def estimate_tasks_per_batch(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None
) -> int:
    """Estimate the number of read tasks per micro-batch from the table's existing files."""
    if not _has_files(spark, folder, name):
        return 0
    backlog = read_table(spark, folder, name)
    num_files = max(len(backlog.inputFiles()), 1)
    return (
        backlog.rdd.getNumPartitions()
        * min(files_per_batch or num_files, num_files)
        // num_files
    )


def _has_files(spark: SparkSession, folder: str, name: str) -> bool:
    input_folder = Folder(spark, folder)
    return input_folder.is_file(f"{name}.parquet") or bool(
        input_folder.names(f"{name}.parquet/*.parquet")
    )
