"""Text preprocessing for the classifier: tokenization, stop word removal and lemmatization."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from platewise.functions.batches import TokenBatch, has_field, sent_whole
from platewise.functions.text import alphabetic_tokens
from platewise.operators.lookup import WordLookup


class TextCleaner:
    """Extracts alphabetic tokens, removes stop words and lemmatizes the rest."""

    def __init__(self, stop_words: DataFrame, lemmas: DataFrame):
        stop_flags = stop_words.select("word", lit(True).alias("is_stop"))
        self._lookup = WordLookup(stop_flags, lemmas.select("word", "lemma"))

    def words(self, reviews: DataFrame, text_col: str = "review") -> DataFrame:
        """Add `words`, keeping order and duplicates. Stop words are removed first, so a lemma may still be one."""
        lemmatized = self._lookup.apply(
            col(text_col), alphabetic_tokens, _lemmatize, "array<string>"
        )
        return reviews.withColumn("words", lemmatized)

    def clean(self, reviews: DataFrame, text_col: str = "review") -> DataFrame:
        """Add `clean_review`: the words joined by spaces, or the empty string if there are none."""
        clean_text = self._lookup.apply(
            col(text_col), alphabetic_tokens, _lemmatize_to_text, "string"
        )
        return reviews.withColumn("clean_review", clean_text)


@sent_whole
def _lemmatize(tokens: TokenBatch, entries: pa.Array) -> pa.Array:
    lemmas = pc.if_else(
        entries.is_valid(),
        pc.struct_field(entries, "lemma").cast(pa.string()),
        tokens.spellings,
    )
    keep_mask = lemmas.is_valid().to_numpy(zero_copy_only=False) & ~has_field(
        entries, "is_stop"
    )
    positions = np.flatnonzero(keep_mask[tokens.which])
    return tokens.lists(positions, lemmas.take(tokens.which[positions]))


@sent_whole
def _lemmatize_to_text(tokens: TokenBatch, entries: pa.Array) -> pa.Array:
    return pc.binary_join(_lemmatize(tokens, entries), " ")
