"""Schema definitions for all input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class InvalidInputError(ValueError):
    """Raised when an input table fails validation."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CONTENT_TYPES = dict(
    restaurant=StringType(),
    rating=IntegerType(),
    review=StringType(),
    posted_at=TimestampType(),
)
REVIEW_CONTENT_COLUMNS = tuple(_CONTENT_TYPES)

SCHEMAS = {
    "reviews": _build_schema(review_id=LongType(), **_CONTENT_TYPES),
    "review_feed": _build_schema(
        line_id=LongType(), received_at=TimestampType(), payload=StringType()
    ),
    "review_edits": _build_schema(
        edit_id=LongType(),
        review_id=LongType(),
        edit_kind=StringType(),
        edited_at=TimestampType(),
        **_CONTENT_TYPES,
    ),
    "food_queries": _build_schema(
        query_id=LongType(),
        user_id=LongType(),
        query_text=StringType(),
        asked_at=TimestampType(),
    ),
    "food_keywords": _build_schema(
        food=StringType(), food_order=LongType(), terms=ArrayType(StringType())
    ),
    "stop_words": _build_schema(word=StringType()),
    "lemmas": _build_schema(word=StringType(), lemma=StringType()),
    "valence_lexicon": _build_schema(word=StringType(), valence=DoubleType()),
    "rule_words": _build_schema(word=StringType(), role=StringType()),
    "polarity_lexicon": _build_schema(
        word=StringType(),
        sense=IntegerType(),
        polarity=DoubleType(),
        subjectivity=DoubleType(),
        intensity=DoubleType(),
        is_modifier=BooleanType(),
    ),
    "name_rules": _build_schema(
        rule_order=LongType(), long_form=StringType(), short_form=StringType()
    ),
    "special_phrases": _build_schema(
        phrase=StringType(), kind=StringType(), value=DoubleType()
    ),
}


def require_columns(actual: StructType, expected: StructType, source: str) -> None:
    """Raise `InvalidInputError` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise InvalidInputError(f"{source}: {'; '.join(errors)}")
