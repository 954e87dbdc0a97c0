"""Rule-based valence model, based on VADER (Hutto and Gilbert, ICWSM 2014).

Each lexicon word contributes its valence, adjusted for capitalization, the three preceding tokens and its
position relative to a contrast word. The sum, plus punctuation emphasis, is normalized to [-1, 1].
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    col,
    inline,
    least,
    lit,
    signum,
    sqrt,
    when,
)

from platewise.functions.arrays import eval_once
from platewise.functions.batches import (
    TokenBatch,
    field,
    has_field,
    sent_whole,
    structs,
)
from platewise.functions.labels import valence_label
from platewise.functions.scores import round_double
from platewise.functions.splitting import Tokenizer
from platewise.functions.text import count_char, null_to_empty, pieces
from platewise.operators.lookup import Rule, WordLookup
from platewise.placement import collect_word_list
from platewise.sources.lexicons import (
    BOOSTER,
    CONTRAST,
    DAMPENER,
    HEDGE,
    IDIOM,
    MULTIPLIER,
    NEGATOR,
)

# The model's published constants.
ALL_CAPS_INCREMENT = 0.733
BOOSTER_INCREMENT = 0.293
BOOST_BY_DISTANCE = [1.0, 0.95, 0.9]
NEGATION_FACTOR = -0.74
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
PER_EXCLAMATION, MAX_EXCLAMATIONS = 0.292, 4
PER_QUESTION, MANY_QUESTIONS = 0.18, 0.96
NORMALIZATION_ALPHA = 15

# A token is not all caps if it contains a lowercase letter or a word with no uppercase letters.
_NOT_ALL_CAPS_PATTERN = r"\p{Ll}|(^| )[^\p{Lu} ]*( |$)"
_WORDS_SCHEMA = "array<struct<position: int, word: string, contribution: double>>"


class ValenceModel:
    """Scores raw text using `valence_lexicon (word, valence)` and `rule_words (word, role)`.

    `extra_word_lists` do not affect scores. Their columns are available to the rules passed to `apply`.
    """

    def __init__(
        self,
        valence_lexicon: DataFrame,
        rule_words: DataFrame,
        *extra_word_lists: DataFrame
    ):
        self._lookup = WordLookup(
            *self._word_lists(valence_lexicon, rule_words),
            *extra_word_lists,
            ignore_case=True
        )

    def explain(self, reviews: DataFrame, text_col: str = "review") -> DataFrame:
        """Return one row per lexicon word in each text, with its `position`, `word` and `contribution`."""
        return self.with_words(reviews, text_col, "_words").select(
            *reviews.columns, inline("_words")
        )

    def with_words(
        self, reviews: DataFrame, text_col: str = "review", output_col: str = "words"
    ) -> DataFrame:
        """Add an array column with the per-word contributions that `explain` returns as rows."""
        return reviews.withColumn(
            output_col,
            eval_once(self.apply(_list_contributions, _WORDS_SCHEMA, text_col)),
        )

    def apply(self, rule: Rule, data_type: str, text_col: str = "review") -> Column:
        """Apply `rule` to the model's tokens and their lookup entries, which it can pass to `contributions`."""
        return self._lookup.apply(col(text_col), self._tokenizer(), rule, data_type)

    def score(self, reviews: DataFrame, text_col: str = "review") -> DataFrame:
        """Add `valence_score`, rounded to four decimals, and `valence_label`. Null text scores 0."""
        return self.conclude(
            reviews.withColumn("_sum", eval_once(self.reading(text_col))),
            "_sum",
            text_col,
        )

    def reading(self, text_col: str = "review") -> Column:
        """Sum the word contributions. This is the expensive step of `score`."""
        return self.apply(_sum_contributions, "double", text_col)

    def conclude(
        self, reviews: DataFrame, sum_col: str, text_col: str = "review"
    ) -> DataFrame:
        """Finish scoring by replacing `sum_col`, the output of `reading`, with the score and label columns."""
        total = col(sum_col)
        emphasized = total + signum(total) * _punctuation_emphasis(
            null_to_empty(col(text_col))
        )
        normalized = round_double(total / sqrt(total * total + NORMALIZATION_ALPHA), 4)
        scored = reviews.withColumn(sum_col, round_double(total)).withColumn(
            sum_col, emphasized
        )
        scored = scored.withColumn("valence_score", eval_once(normalized)).drop(sum_col)
        return scored.withColumn("valence_label", valence_label(col("valence_score")))

    def _word_lists(
        self, valence_lexicon: DataFrame, rule_words: DataFrame
    ) -> list[DataFrame]:
        role = col("role")
        rules = rule_words.select(
            "word",
            when(role == BOOSTER, BOOSTER_INCREMENT)
            .when(role == DAMPENER, -BOOSTER_INCREMENT)
            .alias("boost"),
            when(
                role == NEGATOR,
                array_repeat(lit(NEGATION_FACTOR), len(BOOST_BY_DISTANCE)),
            ).alias("factors"),
            (role == CONTRAST).alias("is_contrast"),
        )
        return [valence_lexicon.select("word", "valence"), rules]

    def _tokenizer(self) -> Tokenizer:
        return pieces


class PhraseValenceModel(ValenceModel):
    """Valence model extended with a table of `special_phrases (phrase, kind, value)`.

    Phrases are matched left to right, longest first. Each match becomes one token, and its individual words lose
    their valences and roles. An idiom acts as a lexicon word, a hedge as a dampener with its own strength, and a
    multiplier applies to the next token only. Text with no phrases gets the same score as in the base model.
    """

    def __init__(
        self,
        valence_lexicon: DataFrame,
        rule_words: DataFrame,
        special_phrases: DataFrame,
    ):
        self._phrases = special_phrases
        self._join_phrases = _make_phrase_joiner(special_phrases)
        super().__init__(valence_lexicon, rule_words)

    def _word_lists(
        self, valence_lexicon: DataFrame, rule_words: DataFrame
    ) -> list[DataFrame]:
        kind, value = col("kind"), col("value")
        phrases = self._phrases.select(
            col("phrase").alias("word"),
            when(kind == IDIOM, value).alias("valence"),
            when(kind == HEDGE, value).alias("boost"),
            when(kind == MULTIPLIER, array(value, lit(1.0), lit(1.0))).alias("factors"),
        )
        base_lists = super()._word_lists(valence_lexicon, rule_words)
        return [
            *(word_list.join(phrases, "word", "left_anti") for word_list in base_lists),
            phrases,
        ]

    def _tokenizer(self) -> Tokenizer:
        return lambda text: self._join_phrases(pieces(text))


def _make_phrase_joiner(special_phrases: DataFrame) -> Callable[[Column], Column]:
    """Build a UDF that joins each phrase's tokens with spaces, checking only positions where a phrase can start."""
    phrases = collect_word_list(special_phrases.where(col("phrase").contains(" ")))[
        "phrase"
    ].to_pylist()
    by_first_word: dict[str, list[list[str]]] = {}
    for words in sorted(
        (phrase.split(" ") for phrase in phrases), key=len, reverse=True
    ):
        by_first_word.setdefault(words[0], []).append(words)
    phrases_bc = special_phrases.sparkSession.sparkContext.broadcast(by_first_word)

    @arrow_udf("array<string>")
    def join_phrases(rows: pa.Array) -> pa.Array:
        tokens = rows.flatten()
        row_offsets = rows.offsets.to_numpy() - rows.offsets[0].as_py()
        encoded = tokens.dictionary_encode()
        vocabulary = [token.lower() for token in encoded.dictionary.to_pylist()]
        token_ids = encoded.indices.to_numpy()
        words = np.array(vocabulary, object)[token_ids].tolist()
        is_boundary = np.ones(len(tokens) + 1, bool)
        starts = np.flatnonzero(
            np.array([word in phrases_bc.value for word in vocabulary], bool)[token_ids]
        )
        for start, row_end in zip(
            starts.tolist(),
            row_offsets[row_offsets.searchsorted(starts, "right")].tolist(),
        ):
            for phrase in phrases_bc.value[words[start]] if is_boundary[start] else ():
                if words[start : min(start + len(phrase), row_end)] == phrase:
                    is_boundary[start + 1 : start + len(phrase)] = False
                    break
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.cast(pa.string())), " "
        )
        return pa.ListArray.from_arrays(
            offsets.searchsorted(row_offsets).astype(np.int32), joined
        )

    return join_phrases


@sent_whole
def contributions(
    tokens: TokenBatch, entries: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the lexicon words in the token batch and the contribution of each."""
    has_valence = has_field(entries, "valence")
    has_boost = has_field(entries, "boost")
    indices = np.flatnonzero((has_valence & ~has_boost)[tokens.which])
    row_ids = tokens.row[indices]
    is_non_caps = pc.match_substring_regex(
        tokens.spellings, _NOT_ALL_CAPS_PATTERN
    ).to_numpy(zero_copy_only=False)[tokens.which]
    has_non_caps_token = tokens.sums(np.flatnonzero(is_non_caps)) > 0
    caps_boosts = np.where(
        has_non_caps_token[tokens.row] & ~is_non_caps, ALL_CAPS_INCREMENT, 0.0
    )

    boosts = field(entries, "boost", 0.0)
    factors = np.ones((len(entries), len(BOOST_BY_DISTANCE)))
    factors[
        pc.match_substring_regex(tokens.spellings, "[nN]'[tT]").to_numpy(
            zero_copy_only=False
        )
    ] = NEGATION_FACTOR
    entry_factors = pc.struct_field(entries, "factors").flatten().to_numpy()
    factors[has_field(entries, "factors")] = entry_factors.reshape(
        -1, len(BOOST_BY_DISTANCE)
    )

    values = _increase_magnitude(
        field(entries, "valence", 0.0)[tokens.which[indices]], caps_boosts[indices]
    )
    for gap, weight in enumerate(BOOST_BY_DISTANCE):
        prev_indices = np.maximum(indices - 1 - gap, 0)
        prev_ids = tokens.which[prev_indices]
        can_modify = (indices - gap > tokens.bounds[row_ids]) & ~has_valence[prev_ids]
        boosted = _increase_magnitude(
            values, (boosts[prev_ids] + caps_boosts[prev_indices]) * weight
        )
        values = np.where(
            can_modify,
            np.where(has_boost[prev_ids], boosted, values * factors[prev_ids, gap]),
            values,
        )

    contrast_indices = np.flatnonzero(
        np.append(field(entries, "is_contrast", False)[tokens.which], True)
    )
    first_contrast = contrast_indices[contrast_indices.searchsorted(tokens.bounds)][
        row_ids
    ]
    conditions = [
        first_contrast >= tokens.bounds[row_ids + 1],
        indices < first_contrast,
        indices > first_contrast,
    ]
    return indices, values * np.select(
        conditions, [1.0, BEFORE_CONTRAST, AFTER_CONTRAST], 1.0
    )


@sent_whole
def _list_contributions(tokens: TokenBatch, entries: pa.Array) -> pa.Array:
    indices, values = contributions(tokens, entries)
    positions = (indices - tokens.bounds[tokens.row[indices]] + 1).astype(np.int32)
    words = pa.array(
        [token.lower() for token in tokens.spellings.to_numpy(zero_copy_only=False)],
        pa.string(),
    )
    return tokens.lists(
        indices,
        structs(
            position=positions,
            word=words.take(tokens.which[indices]),
            contribution=values,
        ),
    )


@sent_whole
def _sum_contributions(tokens: TokenBatch, entries: pa.Array) -> pa.Array:
    return pa.array(tokens.sums(*contributions(tokens, entries)))


@sent_whole
def _increase_magnitude(values: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    """Move `values` away from zero by `amounts`."""
    return np.where(values < 0, values - amounts, values + amounts)


def _punctuation_emphasis(text: Column) -> Column:
    exclamation_boost = (
        least(count_char(text, "!"), lit(MAX_EXCLAMATIONS)) * PER_EXCLAMATION
    )
    n_questions = count_char(text, "?")
    return exclamation_boost + when(n_questions <= 1, 0.0).when(
        n_questions > 3, MANY_QUESTIONS
    ).otherwise(n_questions * PER_QUESTION)
