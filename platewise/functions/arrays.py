"""Helpers for writing expressions over a row's token array."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    explode,
    from_json,
    get,
    lit,
    struct,
    transform,
    when,
)


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `expr` once and pass the result to `func`.

    An expression inside an array lambda is re-evaluated for every element, and the optimizer may inline a plain
    column there too. Binding it keeps the cost linear in the length of the text.
    """
    return transform(array(expr), lambda bound: func(bound))[0]


def eval_once(expr: Column) -> Column:
    """Wrap an expensive column expression so that it is evaluated once per row.

    The optimizer inlines a plain column's expression into every filter that references it. A generator blocks
    that inlining, while filters on other columns are still pushed down to the scan.
    """
    return explode(array(expr))


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add several expensive columns using `eval_once`. Python UDF columns share one worker per task."""
    staged = df.withColumns({f"_new_{name}": expr for name, expr in columns.items()})
    packed = eval_once(struct(*(col(f"_new_{name}").alias(name) for name in columns)))
    unpacked = staged.withColumn("_together", packed).withColumns(
        {name: col("_together")[name] for name in columns}
    )
    return unpacked.drop("_together", *(f"_new_{name}" for name in columns))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM in one call instead of one call per element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def indices_where(
    items: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indices of the `items` that satisfy `predicate(item, index)`."""
    return array_compact(
        transform(items, lambda item, index: when(predicate(item, index), index))
    )


def map_adjacent(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Apply `combine` to each pair of adjacent elements."""
    return array_compact(
        transform(items, lambda item, i: when(i > 0, combine(get(items, i - 1), item)))
    )


def total(numbers: Column) -> Column:
    """Sum an array of doubles, returning 0 if it is empty."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)
