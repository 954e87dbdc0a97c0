"""Check that every query with a SQL statement returns the same rows in Spark and DuckDB."""

import re

import pytest

from platewise.placement import map_concurrently
from platewise.plans import sql
from platewise.plans.catalog import QUERIES
from tests.support import assert_same_rows, get_physical_plan, recorded_plans, run_sql


@pytest.mark.parametrize(
    "name", [name for name in sql.list_statements() if name in QUERIES]
)
def test_query_matches_duckdb(spark, name, sample_dir, small_dir, empty_dir):
    def assert_matches_duckdb(input_dir: str) -> None:
        expected = run_sql(input_dir, name)
        result_df = QUERIES[name](spark, input_dir)
        assert result_df.columns == expected.column_names
        plans.append(get_physical_plan(result_df))
        assert_same_rows(result_df, expected)

    with recorded_plans() as plans:
        map_concurrently(
            spark, assert_matches_duckdb, [sample_dir, small_dir, empty_dir]
        )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )
