"""Text tokenization and normalization. Whitespace always means Unicode whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    trim,
)

from platewise.functions.arrays import map_adjacent, bind

_SPACE = r"\p{IsWhite_Space}"
_VISIBLE = r"\P{IsWhite_Space}"

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_JOINER = r"[-'/.]"
# English clitics that are split off the end of a word.
_CLITIC = rf"(?:n't|'s|'m|'d|'ll|'re|'ve)(?!{_JOINER}?{WORD_CHARACTER})"
_WORD_PATTERN = rf"{WORD_CHARACTER}(?:(?!{_CLITIC})(?:{WORD_CHARACTER}|{_JOINER}(?={WORD_CHARACTER})))*+"
# Java lookbehind counts UTF-16 code units, so {1,2} is needed to match letters outside the Basic Multilingual Plane.
_APOSTROPHE_SUFFIX = rf"(?<={WORD_CHARACTER}{{1,2}})'{WORD_CHARACTER}++"
_ANY_TOKEN = f"{_WORD_PATTERN}|{_APOSTROPHE_SUFFIX}|{_VISIBLE}"
_LETTERS = rf"\p{{L}}(?:(?!{_CLITIC})\p{{L}})*+(?:(?={_CLITIC})|(?!{_JOINER}?{WORD_CHARACTER}))"
# Fast path: try the most common tokens first. The general patterns would match the same tokens.
_PLAIN_WORD = r"[a-z]++(?=[ ,!?]|\. )"
_TOKEN = f"({_PLAIN_WORD}|[.,!?]|{_ANY_TOKEN}) ?"
_ALPHABETIC_TOKEN = f"(?:({_PLAIN_WORD}|{_LETTERS})|{_ANY_TOKEN})[ .,!?]*+"
# Equivalent token pattern for Python's `re`, valid for lowercase ASCII text without whitespace.
ASCII_TOKEN = f"{_WORD_PATTERN.removesuffix('+')}|(?<=[a-z0-9])'[a-z0-9]+|.".replace(
    WORD_CHARACTER, "[a-z0-9]"
)
# Non-ASCII character classes that these patterns distinguish, keyed by an ASCII character that is treated the same.
ASCII_SUBSTITUTES = {"x": r"\p{L}", "0": r"\p{M}\p{N}", " ": _SPACE}

_PUNCTUATION = r"\p{Punct}"
_CORE = rf"[^{_PUNCTUATION}{_SPACE}]"
_PIECE = rf"(?:{_PUNCTUATION}++(?={_CORE}{_PUNCTUATION}*+{_CORE}))?+({_CORE}{_VISIBLE}*{_CORE}|{_VISIBLE}{{2,}}+){_PUNCTUATION}*+ ?"


def null_to_empty(text: Column) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return trim(regexp_replace(text, f"{_SPACE}+", " "))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return ~null_to_empty(text).rlike(_VISIBLE)


def count_char(text: Column, char: str) -> Column:
    """Count the occurrences of a single ASCII character."""
    return octet_length(text) - octet_length(replace(text, lit(char), lit("")))


def tokenize(text: Column) -> Column:
    """Split text into lowercase words, clitics and individual non-word characters, in order.

    Hyphens, apostrophes, slashes and periods are kept inside a word ("top-notch", "and/or", "4.5"), and one
    trailing clitic is split off ("Won't" becomes "wo" and "n't").
    """
    return regexp_extract_all(lower(null_to_empty(text)), lit(_TOKEN), 1)


def alphabetic_tokens(text: Column) -> Column:
    """Return the tokens from `tokenize` that contain only letters."""
    return array_remove(
        regexp_extract_all(lower(null_to_empty(text)), lit(_ALPHABETIC_TOKEN), 1), ""
    )


def pieces(text: Column) -> Column:
    """Return the whitespace-delimited tokens of two or more characters, preserving case.

    Surrounding ASCII punctuation is stripped unless fewer than two characters would remain, which preserves emoticons.
    """
    return regexp_extract_all(null_to_empty(text), lit(_PIECE), 1)


def split_sentences(text: Column) -> Column:
    """Split on line feeds, and after a period, exclamation mark or question mark followed by whitespace."""
    return split(text, rf"\n|(?<=[.!?])(?={_SPACE})")


def extract_unigrams(clean_text: Column) -> Column:
    """Return the words in cleaned text that are longer than one character."""
    return F.filter(
        split(null_to_empty(clean_text), " "), lambda word: length(word) > 1
    )


def extract_unigrams_and_bigrams(clean_text: Column) -> Column:
    """Return the unigrams from `extract_unigrams`, followed by their space-joined bigrams."""

    def append_bigrams(words: Column) -> Column:
        return concat(
            words,
            map_adjacent(words, lambda first, second: concat(first, lit(" "), second)),
        )

    return bind(extract_unigrams(clean_text), append_bigrams)
