"""Word list validation, to catch entries that would silently skew a model or fail a job mid-run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from platewise.sources.dictionary import validate_dictionary
from platewise.sources.lexicons import HEDGE, IDIOM, PHRASE_KINDS, ROLES
from platewise.sources.schemas import InvalidInputError

_MAX_ERRORS_SHOWN = 10


def validate_word_list(df: DataFrame, name: str) -> DataFrame:
    """Validate a word list and return it unchanged. Raise on out-of-range values, unknown roles or duplicate dishes."""
    if name == "food_keywords":
        validate_dictionary(df)
    if rules := _get_validation_rules(name):
        errors = [
            when(~coalesce(is_valid, lit(False)), message)
            for message, is_valid in rules.items()
        ]
        violations = df.select(
            df.columns[0], explode(array_compact(array(*errors))).alias("fault")
        )
        if examples := violations.orderBy(*violations.columns).take(_MAX_ERRORS_SHOWN):
            raise InvalidInputError(
                f"{name}: "
                + "; ".join(f"{entry!r}: {message}" for entry, message in examples)
            )
    return df


def _get_validation_rules(name: str) -> dict[str, Column]:
    """Map each error message to the condition that a valid entry must satisfy."""
    if name == "valence_lexicon":
        return {
            "valence is 0 or beyond -4 to 4": col("valence").between(-4, 4)
            & (col("valence") != 0)
        }
    if name == "rule_words":
        return {"role is unknown": col("role").isin(*ROLES)}
    if name == "polarity_lexicon":
        return {
            "polarity is beyond -1 to 1": col("polarity").between(-1, 1),
            "subjectivity is beyond 0 to 1": col("subjectivity").between(0, 1),
            "intensity is not above 0": (col("intensity") > 0)
            & (col("intensity") < float("inf")),
        }
    if name == "special_phrases":
        kind, value = col("kind"), col("value")
        return {
            "kind is unknown": kind.isin(*PHRASE_KINDS),
            "value is 0 or not finite": (value != 0) & (F.abs(value) < float("inf")),
            "an idiom's value is beyond -4 to 4": (kind != IDIOM)
            | value.between(-4, 4),
            "a hedge's value is not below 0": (kind != HEDGE) | (value < 0),
        }
    return {}
