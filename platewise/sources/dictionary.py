"""Validation and search term extraction for the dish dictionary `(food, food_order, terms)`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, exists, explode, size, transform

from platewise.functions.text import is_blank, strip
from platewise.sources.schemas import InvalidInputError

_MAX_ERRORS_SHOWN = 10


def usable_terms() -> Column:
    """Trim and deduplicate a dish's `terms`. Blank terms are dropped because they would match any text."""
    return F.filter(
        array_distinct(transform("terms", lambda term: strip(term))),
        lambda term: term != "",
    )


def explode_search_terms(keywords: DataFrame) -> DataFrame:
    """Explode `usable_terms` into one row per food and term."""
    return keywords.select("food", explode(usable_terms()).alias("term"), "food_order")


def validate_dictionary(keywords: DataFrame) -> None:
    """Raise `InvalidInputError` if `food` or `food_order` contains duplicates."""
    values = keywords.select("food", col("food_order").cast("string")).unpivot(
        [], None, "column", "value"
    )
    duplicates = (
        values.coalesce(1)
        .groupBy("column", "value")
        .count()
        .where("count > 1")
        .orderBy("column", "value")
    )
    examples = duplicates.take(_MAX_ERRORS_SHOWN)
    if examples:
        raise InvalidInputError(
            "; ".join(f"{row.column} {row.value!r} is repeated" for row in examples)
        )


def find_dictionary_issues(keywords: DataFrame) -> DataFrame:
    """Return `(food, rejected_terms, has_terms)` for foods with blank terms or no valid terms."""
    return keywords.select(
        "food",
        F.filter("terms", lambda term: is_blank(term)).alias("rejected_terms"),
        exists("terms", lambda term: ~is_blank(term)).alias("has_terms"),
    ).where((size("rejected_terms") > 0) | ~col("has_terms"))
