"""Helpers for building input tables and comparing results."""

import math
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from platewise.plans import sql
from platewise.sources.folders import Folder
from platewise.sources.schemas import SCHEMAS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted trailing columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def append_input_files(input_dir: Path, **tables: Iterable[tuple]) -> str:
    """Append one Parquet file to each named input table and return the input directory."""
    for name, rows in tables.items():
        table_dir = Path(input_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(input_dir)


def read_table_rows(input_dir: str, name: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{input_dir}/{name}.parquet", columns=SCHEMAS[name].names)
    )


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def run_sql(input_dir: str, query_name: str) -> pa.Table:
    """Run the named query's SQL statement in DuckDB against the tables in the input directory."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{input_dir}/{table_name}.parquet")
            )
        return connection.sql(sql.build_statement(query_name)).to_arrow_table()


def assert_same_rows(actual, expected, tolerance: float = 2e-9) -> None:
    """Assert that rows match, ignoring order. The tolerance allows for engines rounding ties differently."""

    def sort_rows(rows) -> list[tuple]:
        return sorted(collect_rows(rows), key=_row_sort_key)

    def values_match(a, b) -> bool:
        return (
            math.isclose(a, b, abs_tol=tolerance)
            if isinstance(a, float) and b is not None
            else a == b
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple) -> list[str]:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in non_float_values
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans():
    """Capture the physical plans of checkpoints and writes in the block, which the final result's plan omits."""
    plans = []

    def with_plan_capture(action):
        def wrapper(df: DataFrame):
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    patches = {
        "checkpoint": with_plan_capture(ClassicDataFrame.checkpoint),
        "write": property(with_plan_capture(ClassicDataFrame.write.fget)),
    }
    with patch.multiple(ClassicDataFrame, **patches):
        yield plans


@contextmanager
def stop_before_publishing():
    """Inject a failure after the job writes all its files but before it publishes any of them."""
    with patch.object(
        Folder, "create_text", side_effect=OSError("stopped")
    ), pytest.raises(Exception, match="stopped"):
        yield


@contextmanager
def stop_after_publishing():
    """Inject a failure after the stream publishes a micro-batch but before Spark commits it to the checkpoint."""
    create_text = Folder.create_text

    def publish_then_fail(*args) -> None:
        create_text(*args)
        raise OSError("stopped")

    with patch.object(Folder, "create_text", publish_then_fail), pytest.raises(
        Exception, match="stopped"
    ):
        yield
