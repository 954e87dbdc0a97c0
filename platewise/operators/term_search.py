"""Multi-pattern string matching: find which literal terms occur in each text."""

import unicodedata
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_or,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    shiftright,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from platewise.functions.arrays import bind, nested_literal, eval_once
from platewise.functions.batches import by_slices
from platewise.functions.text import null_to_empty
from platewise.placement import collect_word_list, salted_join, store

MAX_LINEAR_SCAN_TERMS = 10
KEY_TOKENS = 3
# The Bloom filter's false positive rate is about 1%. Beyond 16 million terms its size is capped and the rate rises.
FILTER_BITS_PER_KEY = 16
MAX_FILTER_BYTES = 32 << 20
# A term that occurs as a whole word yields the same tokens within a text as it does on its own.
_TOKEN_PATTERN = "[a-z0-9]+|[^ ]"


class TermSearch:
    """Matcher for a dictionary of non-empty, lower-case `term`s with optional metadata columns.

    Small dictionaries use a linear scan. That costs text length times dictionary size, and Spark has no built-in
    multi-pattern search, so larger dictionaries are broadcast as an Aho-Corasick automaton that scans each text
    once. Batch and streaming DataFrames use the same code path.
    """

    def __init__(self, terms: DataFrame):
        self._terms = terms
        self._rows = collect_word_list(terms)

    def find(
        self, df: DataFrame, output: str, text: Column, whole_words: bool = False
    ) -> DataFrame:
        """Add an array of the dictionary rows whose term occurs in the lower-cased text, each listed once.

        With `whole_words`, a match counts only if it is not adjacent to a letter, mark or number.
        """
        return df.withColumn(output, eval_once(self.hits(text, whole_words)))

    def hits(self, text: Column, whole_words: bool = False) -> Column:
        """Return the array `find` adds. It can share a Python worker with other columns, but a filter recomputes it."""
        lowered = lower(null_to_empty(text))
        if self._rows.num_rows <= (0 if whole_words else MAX_LINEAR_SCAN_TERMS):
            return bind(lowered, self._test_each)
        return self._scanner(whole_words)(lowered)

    def _test_each(self, text: Column) -> Column:
        entries = nested_literal(
            self._rows.to_pylist(), ArrayType(self._terms.schema).simpleString()
        )
        return F.filter(entries, lambda entry: text.contains(entry["term"]))

    def _scanner(self, whole_words: bool):
        automaton = ahocorasick.Automaton()
        for row_id, term in enumerate(self._rows["term"].to_pylist()):
            _, row_ids = automaton.get(term, (0, ()))
            automaton.add_word(term, (len(term), (*row_ids, row_id)))
        automaton.make_automaton()
        entries = self._rows.to_struct_array().combine_chunks()
        broadcast = self._terms.sparkSession.sparkContext.broadcast(
            (automaton, entries)
        )
        is_whole_word = _make_word_boundary_check()

        def scan_slice(texts: pa.Array) -> pa.Array:
            automaton, entries = broadcast.value
            offsets, matches = [0], []
            for text in texts.to_numpy(zero_copy_only=False):
                text_matches = set()
                for last, (length, row_ids) in automaton.iter(text):
                    if not whole_words or is_whole_word(
                        text, last + 1 - length, last + 1
                    ):
                        text_matches.update(row_ids)
                matches.extend(text_matches)
                offsets.append(len(matches))
            return pa.ListArray.from_arrays(
                offsets, entries.take(pa.array(matches, pa.int32()))
            )

        def find_terms(texts: pa.Array) -> pa.Array:
            return by_slices(scan_slice, texts)

        return arrow_udf(find_terms, ArrayType(self._terms.schema))


def match_whole_words_by_join(
    reviews: DataFrame, terms: DataFrame, output: str
) -> DataFrame:
    """Add an array of the `term`s found as whole words in each review, for dictionaries too large for one machine.

    A term is a candidate for reviews that contain its first few tokens consecutively. A Bloom filter drops nearly all
    other n-grams map-side, and reviews with none left are never shuffled. Candidates are then verified with the same
    word boundary check as in `TermSearch`. `reviews` is read twice.
    """
    lowered = lower(null_to_empty(col("review")))
    is_whole_word = _make_word_boundary_check()

    def hash_ngrams(tokens: Column) -> Column:
        def hash_ngrams_at(_: Column, index: Column) -> Column:
            return array(
                *(
                    xxhash64(F.slice(tokens, index + 1, count + 1))
                    for count in range(KEY_TOKENS)
                )
            )

        return array_distinct(flatten(transform(tokens, hash_ngrams_at)))

    def contains_term(text: str, term: str) -> bool:
        start = text.find(term)
        while start >= 0 and not is_whole_word(text, start, start + len(term)):
            start = text.find(term, start + 1)
        return start >= 0

    @arrow_udf("array<string>")
    def verify_candidates(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), candidates.to_pylist())
        return pa.array(
            [
                [term for term in row_terms or [] if contains_term(text, term)]
                for text, row_terms in pairs
            ],
            candidates.type,
        )

    term_keys = terms.select(
        "term",
        xxhash64(F.slice(_extract_tokens(col("term")), 1, KEY_TOKENS)).alias("key"),
    )
    keyed = reviews.withColumn(
        "_keys", eval_once(bind(_extract_tokens(lowered), hash_ngrams))
    )
    keyed = keyed.withColumn("_keys", _build_bloom_filter(term_keys)(col("_keys")))
    prefiltered = store(keyed.where(size("_keys") > 0))
    review_keys = prefiltered.select("review_id", explode("_keys").alias("key"))
    candidates = (
        salted_join(review_keys, term_keys, "key")
        .groupBy("review_id")
        .agg(collect_set("term").alias(output))
    )
    verified = prefiltered.join(candidates, "review_id", "left").withColumn(
        output, verify_candidates.asNondeterministic()(lowered, output)
    )
    unmatched = keyed.where(size("_keys") == 0).withColumn(
        output, array().cast("array<string>")
    )
    return unmatched.unionByName(verified).drop("_keys")


def _build_bloom_filter(term_keys: DataFrame) -> Callable[[Column], Column]:
    """Build a UDF that filters an array of hashes to those that may be a `key` in `term_keys`.

    Each key sets three bits in one 64-bit word. The words are aggregated on the executors, and their number is capped.
    """
    num_words = min(
        term_keys.count() * FILTER_BITS_PER_KEY // 64 + 1, MAX_FILTER_BYTES // 8
    )
    bits = expr(
        " | ".join(f"shiftleft(1L, int(key >> {shift} & 63))" for shift in (0, 6, 12))
    )
    word_bits = (
        term_keys.groupBy(pmod(shiftright("key", 18), lit(num_words)))
        .agg(bit_or(bits))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[word_bits[0].to_numpy()] = word_bits[1].to_numpy()
    broadcast = term_keys.sparkSession.sparkContext.broadcast(words)

    @arrow_udf("array<long>")
    def filter_hashes(hashes: pa.Array) -> pa.Array:
        keys = hashes.flatten().to_numpy()
        masks = 1 << (keys & 63) | 1 << (keys >> 6 & 63) | 1 << (keys >> 12 & 63)
        hit_indices = np.flatnonzero(
            broadcast.value[(keys >> 18) % num_words] & masks == masks
        )
        offsets = hit_indices.searchsorted(
            hashes.offsets.to_numpy() - hashes.offsets[0].as_py()
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), keys[hit_indices])

    return filter_hashes.asNondeterministic()


def _extract_tokens(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _make_word_boundary_check() -> Callable[[str, int, int], bool]:
    """Build the shared whole-word predicate. It is a closure so that it is pickled by value along with its caller."""

    def is_whole_word(text: str, start: int, end: int) -> bool:
        neighbours = text[max(start - 1, 0) : start] + text[end : end + 1]
        return all(
            unicodedata.category(neighbour)[0] not in "LMN" for neighbour in neighbours
        )

    return is_whole_word
