"""The three sentiment labels, and the rules that map ratings and scores to them."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, count_if, get, lit, when

NEGATIVE, NEUTRAL, POSITIVE = LABELS = ("Negative", "Neutral", "Positive")
# Scores with an absolute value below this threshold are Neutral.
NEUTRAL_MARGIN = 0.05


def rating_label(rating: Column) -> Column:
    """Label a rating: Positive for four stars or more, Neutral for exactly three, else Negative; null if unrated."""
    return (
        when(rating >= 4, POSITIVE)
        .when(rating == 3, NEUTRAL)
        .when(rating.isNotNull(), NEGATIVE)
    )


def valence_label(score: Column, margin: Column | float = NEUTRAL_MARGIN) -> Column:
    """Label a valence score. A score exactly on the margin is not Neutral."""
    return (
        when(score >= margin, POSITIVE)
        .when(score <= -margin, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def polarity_label(score: Column, margin: Column | float = NEUTRAL_MARGIN) -> Column:
    """Label a polarity score. A score exactly on the margin is Neutral."""
    return (
        when(score > margin, POSITIVE)
        .when(score < -margin, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def label_id(label: Column) -> Column:
    """Encode a label as its fixed id: 0 for Negative, 1 for Neutral and 2 for Positive."""
    return (array_position(lit(list(LABELS)), label) - 1).cast("int")


def label_name(code: Column) -> Column:
    """Decode a label id to its name."""
    return get(lit(list(LABELS)), code)


def label_counts(label: Column) -> list[Column]:
    """Return the aggregates `negative`, `neutral` and `positive`, which count the rows with each label."""
    return [count_if(label == name).alias(name.lower()) for name in LABELS]
