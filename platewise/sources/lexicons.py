"""Utilities for merging the five word lists."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bool_or, col, lit

from platewise.functions.scores import round_score

NEGATOR, BOOSTER, DAMPENER, CONTRAST = ROLES = (
    "negator",
    "booster",
    "dampener",
    "contrast",
)
IDIOM, HEDGE, MULTIPLIER = PHRASE_KINDS = ("idiom", "hedge", "multiplier")
SENSE_COLUMNS = ("polarity", "subjectivity", "intensity")
# Word lists required by each pipeline step.
CLEANING_LISTS = ("stop_words", "lemmas")
VALENCE_LISTS = ("valence_lexicon", "rule_words")
SCORING_LISTS = (*VALENCE_LISTS, "polarity_lexicon")
DICTIONARY = "food_keywords"


def average_senses(polarity_lexicon: DataFrame) -> DataFrame:
    """Average each word's scores across its senses and flag whether any sense is a modifier."""
    means = [
        avg(col(name).cast("decimal(24,15)")).cast("double").alias(name)
        for name in SENSE_COLUMNS
    ]
    return (
        polarity_lexicon.coalesce(1)
        .groupBy("word")
        .agg(*means, bool_or("is_modifier").alias("is_modifier"))
    )


def merge_word_properties(
    stop_words: DataFrame,
    lemmas: DataFrame,
    valence_lexicon: DataFrame,
    rule_words: DataFrame,
    polarity_lexicon: DataFrame,
) -> DataFrame:
    """Full outer join the word lists on `word`, returning one row per word with all its properties."""
    stop_flags = stop_words.distinct().withColumn("is_stop", lit(True))
    senses = average_senses(polarity_lexicon).withColumns(
        {name: round_score(col(name)) for name in SENSE_COLUMNS}
    )
    word_lists = [stop_flags, lemmas, valence_lexicon, rule_words, senses]
    return reduce(
        lambda left, right: left.join(right, "word", "full"), word_lists
    ).fillna({"is_stop": False})
