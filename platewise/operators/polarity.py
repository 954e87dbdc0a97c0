"""Phrase-based polarity model, based on De Smedt and Daelemans (JMLR 2012).

A phrase is a sequence of lexicon words in which all but the last are modifiers ("really very good"). Its polarity
and subjectivity are those of its last word, scaled by the preceding word. A text's score is the mean over its phrases.
"""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

from platewise.functions.arrays import eval_once, with_columns_once
from platewise.functions.batches import (
    TokenBatch,
    field,
    has_field,
    sent_whole,
    structs,
)
from platewise.functions.labels import polarity_label
from platewise.functions.scores import round_score, round_double
from platewise.functions.text import tokenize
from platewise.operators.lookup import WordLookup
from platewise.sources.lexicons import NEGATOR, average_senses

# Multipliers applied to a phrase's polarity.
EXCLAMATION_FACTOR = 1.25
NEGATION_FACTOR = -0.5

SCORE_COLUMNS = ("polarity", "subjectivity")
_PHRASES_SCHEMA = (
    "array<struct<position: int, phrase: string, word: string, is_modifier: boolean, negated: boolean, "
    "polarity: double, subjectivity: double>>"
)


class PolarityModel:
    """Score raw text using a polarity lexicon with one row per word and sense, and the negators in `rule_words`."""

    def __init__(self, polarity_lexicon: DataFrame, rule_words: DataFrame):
        negators = rule_words.where(col("role") == NEGATOR).select(
            "word", lit(True).alias("is_negator")
        )
        self._lookup = WordLookup(average_senses(polarity_lexicon), negators)

    def explain(self, reviews: DataFrame, text_col: str = "review") -> DataFrame:
        """Return one row per phrase, with `position`, `phrase`, `negated`, `polarity` and `subjectivity`."""
        return self._per_phrase(
            reviews, text_col, "position", "phrase", "negated", *SCORE_COLUMNS
        )

    def last_words(self, reviews: DataFrame, text_col: str = "review") -> DataFrame:
        """Return one row per phrase, with its last `word`, that word's `is_modifier` flag, `negated` and `polarity`."""
        return self._per_phrase(
            reviews, text_col, "word", "is_modifier", "negated", "polarity"
        )

    def _per_phrase(self, reviews: DataFrame, text_col: str, *fields: str) -> DataFrame:
        phrases = self._lookup.apply(
            col(text_col), tokenize, _extract_phrases, _PHRASES_SCHEMA
        )
        phrase = col("_phrase")
        cols = [
            (
                round_score(phrase[name]) if name in SCORE_COLUMNS else phrase[name]
            ).alias(name)
            for name in fields
        ]
        return reviews.withColumn("_phrase", explode(phrases)).select(
            *reviews.columns, *cols
        )

    def score(self, reviews: DataFrame, text_col: str = "review") -> DataFrame:
        """Add `polarity`, `subjectivity` and `polarity_label`. Both scores are 0 for text with no phrases."""
        return self.conclude(
            reviews.withColumn("_means", eval_once(self.reading(text_col))), "_means"
        )

    def reading(self, text_col: str = "review") -> Column:
        """Compute the unrounded means of `SCORE_COLUMNS` over the phrases. This is the expensive step of `score`."""
        return self._lookup.apply(
            col(text_col), tokenize, _means, "polarity double, subjectivity double"
        )

    def conclude(self, reviews: DataFrame, means_col: str) -> DataFrame:
        """Replace `means_col`, the output of `reading`, with rounded scores and a label. The final step of `score`."""
        scored = with_columns_once(
            reviews,
            {name: round_double(col(means_col)[name]) for name in SCORE_COLUMNS},
        )
        return scored.withColumn(
            "polarity_label", polarity_label(col("polarity"))
        ).drop(means_col)


@sent_whole
def _phrases(tokens: TokenBatch, entries: pa.Array) -> SimpleNamespace:
    """Return each phrase's `start` and `last` token index, `negated` and scores, plus the indices of all `words`."""
    word_indices = np.flatnonzero(has_field(entries, "polarity")[tokens.which])
    follows_modifier = np.append(
        False, field(entries, "is_modifier", False)[tokens.which]
    )
    follows_modifier[tokens.bounds] = False
    start = word_indices[~follows_modifier[word_indices]]
    row = tokens.row[start]
    stop = np.minimum(np.append(start, len(tokens.which))[1:], tokens.bounds[row + 1])
    last = word_indices[word_indices.searchsorted(stop) - 1]

    multichar_indices = np.append(
        -1,
        np.flatnonzero(pc.utf8_length(tokens.spellings).to_numpy()[tokens.which] > 1),
    )
    previous = multichar_indices[multichar_indices.searchsorted(start) - 1]
    negated = (previous >= tokens.bounds[row]) & has_field(entries, "is_negator")[
        tokens.which[previous]
    ]
    intensity = np.where(
        last > start, field(entries, "intensity", 1.0)[tokens.which[last - 1]], 1.0
    )

    def scale_score(name: str) -> np.ndarray:
        value = field(entries, name, 0.0)[tokens.which[last]]
        # "Not very good" is milder than "not good", so negation inverts the modifier's intensity.
        scaled = np.where(
            negated & (last == start + 1), value / intensity, value * intensity
        )
        return np.where(last == start, value, scaled.clip(-1, 1))

    exclamations = np.flatnonzero(
        pc.equal(tokens.spellings, "!").to_numpy(zero_copy_only=False)[tokens.which]
    )
    polarity = scale_score("polarity")
    boosts = exclamations.searchsorted(stop) - exclamations.searchsorted(start + 1)
    active = np.flatnonzero(boosts)
    while len(active):
        prev_polarity = polarity[active]
        polarity[active] = (prev_polarity * EXCLAMATION_FACTOR).clip(-1, 1)
        boosts[active] -= 1
        active = active[
            (boosts[active] > 0) & (abs(polarity[active] - prev_polarity) > 0)
        ]
    scores = dict(
        polarity=polarity * np.where(negated, NEGATION_FACTOR, 1.0),
        subjectivity=scale_score("subjectivity"),
    )
    return SimpleNamespace(
        start=start, last=last, negated=negated, words=word_indices, **scores
    )


@sent_whole
def _extract_phrases(tokens: TokenBatch, entries: pa.Array) -> pa.Array:
    spans = _phrases(tokens, entries)
    offsets = np.append(spans.words.searchsorted(spans.start), len(spans.words)).astype(
        np.int32
    )
    phrase_structs = structs(
        position=(spans.start - tokens.bounds[tokens.row[spans.start]] + 1).astype(
            np.int32
        ),
        phrase=pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, tokens.spellings.take(tokens.which[spans.words])
            ),
            " ",
        ),
        word=tokens.spellings.take(tokens.which[spans.last]),
        is_modifier=pc.struct_field(entries, "is_modifier").take(
            tokens.which[spans.last]
        ),
        negated=spans.negated,
        polarity=spans.polarity,
        subjectivity=spans.subjectivity,
    )
    return tokens.lists(spans.start, phrase_structs)


@sent_whole
def _means(tokens: TokenBatch, entries: pa.Array) -> pa.Array:
    spans = _phrases(tokens, entries)
    counts = np.maximum(tokens.sums(spans.start), 1)
    return structs(
        **{
            name: tokens.sums(spans.start, getattr(spans, name)) / counts
            for name in SCORE_COLUMNS
        }
    )
