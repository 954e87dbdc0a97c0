"""Column expressions that format rankings for display."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bround,
    concat,
    greatest,
    least,
    length,
    lit,
    repeat,
    replace,
    rpad,
    substring,
    when,
)

from platewise.functions.arrays import nested_literal
from platewise.functions.text import strip

MAX_STARS = 5
ELLIPSIS = "..."


def snippet(text: Column, width: int = 120) -> Column:
    """Truncate text longer than `width` to that many characters, including a trailing ellipsis."""
    truncated = concat(substring(text, 1, width - len(ELLIPSIS)), lit(ELLIPSIS))
    return when(length(text) > width, truncated).otherwise(text)


def abbreviate_name(name: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply (long form, short form) replacements in order, then strip the result."""
    replacements = nested_literal(
        [list(rule) for rule in rules], "array<array<string>>"
    )
    return strip(
        aggregate(replacements, name, lambda acc, rule: replace(acc, rule[0], rule[1]))
    )


def rank_tag(rank: Column) -> Column:
    """Format a rank as 1st, 2nd, 3rd, then #4, #5 and so on."""
    ordinal = when(rank == 1, "1st").when(rank == 2, "2nd").when(rank == 3, "3rd")
    return ordinal.otherwise(concat(lit("#"), rank.cast("string")))


def score_band(score: Column) -> Column:
    """Bucket a 0-10 score as high, middle or low."""
    return when(score >= 7, "high").when(score >= 4, "middle").otherwise("low")


def star_bar(rating: Column) -> Column:
    """Format a rating as one asterisk per star, padded to five characters with dots. Rounds half to even."""
    stars = greatest(lit(0), least(lit(MAX_STARS), bround(rating))).cast("int")
    return when(rating.isNotNull(), rpad(repeat(lit("*"), stars), MAX_STARS, "."))
