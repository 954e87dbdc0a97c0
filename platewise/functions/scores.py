"""Averaging and blending sentiment scores.

Scores are summed as decimals to keep ranks deterministic, since floating-point sums depend on row order.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

DECIMALS = 9


class BlendWeights(NamedTuple):
    """The weight of each model in the combined score."""

    valence: float = 0.4
    polarity: float = 0.3
    classifier: float = 0.3

    def without(self, model: str) -> "BlendWeights":
        """Return the weights with `model` set to zero and the rest renormalized to sum to 1."""
        remaining = self._replace(**{model: 0.0})
        return BlendWeights(*(weight / sum(remaining) for weight in remaining))


def valence_to_decimal(score: Column) -> Column:
    """Cast a valence score, which has four decimal places, to an exact decimal."""
    return score.cast("decimal(8,4)")


def polarity_to_decimal(score: Column) -> Column:
    """Cast a polarity or subjectivity score, which has nine decimal places, to an exact decimal."""
    return score.cast("decimal(14,9)")


def round_score(value: Column) -> Column:
    """Round to nine decimal places and cast to double."""
    return F.round(value, DECIMALS).cast("double")


def round_double(value: Column, decimals: int = DECIMALS) -> Column:
    """Round a double like `F.round`, using its slow decimal path only for near-ties and very large values."""
    scaled = value * 10.0**decimals
    use_fast_path = (F.abs(scaled - rint(scaled)) < 0.499) & (F.abs(scaled) < 1e12)
    # Adding 0.0 normalizes negative zero to match `F.round`.
    return when(use_fast_path, rint(scaled) / 10.0**decimals + 0.0).otherwise(
        F.round(value, decimals)
    )


def scale_to_unit(score: Column) -> Column:
    """Rescale a score from [-1, 1] to [0, 1]."""
    return (score + 1) / 2


def scale_to_ten(score: Column) -> Column:
    """Rescale a score from [-1, 1] to [0, 10]."""
    return round_score((score + 1) * 5)


def combined_score(
    valence: Column,
    polarity: Column,
    positive_ratio: Column,
    weights: BlendWeights = BlendWeights(),
) -> Column:
    """Blend mean valence, mean polarity and the classifier's ratio of positive reviews into a 0-10 score."""
    lexicon_score = weights.valence * scale_to_unit(
        valence
    ) + weights.polarity * scale_to_unit(polarity)
    return round_score(10 * (lexicon_score + weights.classifier * positive_ratio))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 where the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
