"""TF-IDF features over the unigrams and bigrams of `clean_review`."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    get,
    inline,
    sort_array,
    transform,
    unwrap_udt,
)

from platewise.functions.arrays import bind, nested_literal, indices_where
from platewise.functions.batches import (
    TokenBatch,
    by_slices,
    sent_whole,
    slices,
    structs,
)
from platewise.functions.scores import round_score
from platewise.functions.text import extract_unigrams_and_bigrams
from platewise.operators.ordering import top_per_group
from platewise.placement import create_local_df

MAX_TERMS = 500


class Term(NamedTuple):
    term: str
    total_count: int
    review_count: int
    idf: float


class Vocabulary:
    """A fixed set of terms with their inverse document frequencies. Vector indices follow code point order."""

    def __init__(self, entries: Iterable[Term]):
        self.entries = sorted(entries)
        self.terms = [entry.term for entry in self.entries]

    @classmethod
    def fit(cls, cleaned: DataFrame, max_terms: int = MAX_TERMS) -> "Vocabulary":
        """Build a vocabulary from the most frequent terms in the reviews."""
        return cls.from_counts(
            aggregate_term_totals(cleaned), cleaned.count(), max_terms
        )

    @classmethod
    def from_counts(
        cls, totals: DataFrame, num_reviews: int, max_terms: int = MAX_TERMS
    ) -> "Vocabulary":
        """Build a vocabulary from the `aggregate_term_totals` of `num_reviews` reviews, breaking ties by term order.

        Unlike MLlib, this adds 1 to the IDF, so a term that occurs in every review keeps a nonzero weight.
        """
        ranked = totals.orderBy(desc("total_count"), "term").select(
            "term", "total_count", "review_count"
        )
        return cls(
            Term(*row, log((1 + num_reviews) / (1 + row.review_count)) + 1)
            for row in ranked.take(max_terms)
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Vocabulary":
        """Load a vocabulary from the output of `to_table`."""
        return cls(Term(*row) for row in table.select(*Term._fields).collect())

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (term, index, *stats) for index, (term, *stats) in enumerate(self.entries)
        ]
        schema = "term string, term_index int, total_count bigint, review_count bigint, idf double"
        return create_local_df(spark, rows, schema)

    def top(self, max_terms: int) -> "Vocabulary":
        """Return a vocabulary of the most frequent terms, equivalent to refitting with a smaller `max_terms`."""
        return Vocabulary(
            sorted(self.entries, key=lambda entry: -entry.total_count)[:max_terms]
        )

    def vectorize(self, cleaned: DataFrame) -> DataFrame:
        """Add `features`: an L2-normalized sparse vector, or a zero vector if the review has no vocabulary term."""
        return cleaned.withColumn(
            "features", arrow_udf(self.vectorizer(), VectorUDT())("clean_review")
        )

    def vectorizer(self) -> Callable[[pa.Array], pa.Array]:
        """Return the Arrow function used by `vectorize`, which maps cleaned texts to sparse vector structs."""
        # MLlib needs at least one dimension; the empty placeholder term never matches.
        terms = pa.array(self.terms or [""])
        idf = np.array([entry.idf for entry in self.entries] or [1.0])

        def vectorize_slice(texts: pa.Array) -> pa.Array:
            batch_terms, term_ids, row_ids = _find_term_occurrences(texts)
            indices = pc.index_in(batch_terms, terms).fill_null(-1).to_numpy()[term_ids]
            packed_keys, counts = np.unique(
                (row_ids * len(idf) + indices)[indices >= 0], return_counts=True
            )
            row_ids, indices = np.divmod(packed_keys, len(idf))
            weights = counts * idf[indices]
            offsets = row_ids.searchsorted(np.arange(len(texts) + 1)).astype(np.int32)
            return structs(
                type=np.zeros(len(texts), np.int8),
                size=np.full(len(texts), len(idf), np.int32),
                indices=pa.ListArray.from_arrays(offsets, indices.astype(np.int32)),
                values=pa.ListArray.from_arrays(
                    offsets,
                    weights / np.sqrt(np.bincount(row_ids, weights**2))[row_ids],
                ),
            )

        def tfidf(texts: pa.Array) -> pa.Array:
            return by_slices(vectorize_slice, texts)

        return tfidf

    def weights(self, vectors: DataFrame) -> DataFrame:
        """Explode `features` into one row per entry, with its `term` and `weight`."""
        entries = vectors.select(
            "*",
            inline(arrays_zip(*unpack_sparse_vector(col("features")))).alias(
                "_at", "weight"
            ),
        )
        term = nested_literal(self.terms, "array<string>")[col("_at")]
        return entries.select(
            *vectors.drop("features").columns, term.alias("term"), "weight"
        )


@sent_whole
def _find_term_occurrences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct unigrams and bigrams of cleaned texts, plus the term and row index of each occurrence."""
    tokens = TokenBatch(pc.split_pattern(texts.fill_null(""), " "))
    words = tokens.spellings
    is_multichar = pc.utf8_length(tokens.spellings).to_numpy()[tokens.which] > 1
    word_ids = tokens.which[is_multichar].astype(np.int64)
    row_ids = tokens.row[is_multichar]
    starts = np.flatnonzero(row_ids[1:] == row_ids[:-1])
    bigrams = pa.array(
        word_ids[starts] << 32 | word_ids[starts + 1]
    ).dictionary_encode()
    first, second = np.divmod(bigrams.dictionary.to_numpy(), 1 << 32)
    terms = pa.concat_arrays(
        [words, pc.binary_join_element_wise(words.take(first), words.take(second), " ")]
    )
    return (
        terms,
        np.append(word_ids, bigrams.indices.to_numpy() + len(words)),
        np.append(row_ids, row_ids[starts]),
    )


def unpack_sparse_vector(vector: Column) -> tuple[Column, Column]:
    """Return the indices and values of a sparse vector as two array columns."""
    fields = unwrap_udt(vector)
    return fields["indices"], fields["values"]


def count_terms_per_review(cleaned: DataFrame) -> DataFrame:
    """Return one row per review and distinct `term`, with its occurrence count `n`.

    Each review's terms are sorted and run-length encoded within the row, which avoids shuffling
    the corpus.
    """

    def run_length_encode(terms: Column) -> Column:
        def build_runs(ends: Column) -> Column:
            lengths = transform(
                ends,
                lambda end, run: coalesce(end - get(ends, run - 1), end + 1).cast(
                    "long"
                ),
            )
            return arrays_zip(transform(ends, lambda end: terms[end]), lengths)

        return bind(
            indices_where(
                terms, lambda term, index: ~term.eqNullSafe(get(terms, index + 1))
            ),
            build_runs,
        )

    counts = bind(
        sort_array(extract_unigrams_and_bigrams(col("clean_review"))), run_length_encode
    )
    return cleaned.select("*", inline(counts).alias("term", "n"))


def aggregate_term_totals(cleaned: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each term's corpus frequency (`total_count`) and document frequency (`review_count`).

    Batches are pre-aggregated map-side, so Spark sums one row per distinct term instead of one per occurrence.
    """

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (batch,) in chain.from_iterable(map(slices, batches)):
            terms, term_ids, row_ids = _find_term_occurrences(batch["clean_review"])
            packed_keys, counts = np.unique(
                row_ids << 32 | term_ids, return_counts=True
            )
            row_ids, term_ids = np.divmod(packed_keys, 1 << 32)
            term_counts = pa.table(
                {"term": term_ids, "n": counts}
                | {name: batch[name].take(row_ids) for name in group_cols}
            )
            sums = term_counts.group_by(
                ["term", *group_cols], use_threads=False
            ).aggregate([("n", "sum"), ("n", "count")])
            decoded = sums.select([*group_cols, "n_sum", "n_count"]).append_column(
                "term", terms.take(sums["term"])
            )
            yield from decoded.to_batches()

    schema = cleaned.selectExpr(
        *group_cols, "0L AS n_sum", "0L AS n_count", "'' AS term"
    ).schema.toNullable()
    partials = cleaned.select(*group_cols, "clean_review").mapInArrow(
        count_batch_terms, schema
    )
    return partials.groupBy("term", *group_cols).agg(
        F.sum("n_sum").alias("total_count"), F.sum("n_count").alias("review_count")
    )


def get_top_weighted_terms(
    vectors: DataFrame, vocabulary: Vocabulary, group_col: str, k: int = 10
) -> DataFrame:
    """Return each group's top `k` terms by `mean_weight` over all its `reviews`, with their rank in `position`."""
    weights = vocabulary.weights(vectors.select(group_col, "features"))
    sums = weights.groupBy(group_col, "term").agg(F.sum("weight").alias("sum"))
    sizes = vectors.groupBy(group_col).agg(count("*").alias("reviews"))
    means = sums.join(sizes, group_col).withColumn(
        "mean_weight", round_score(col("sum") / col("reviews"))
    )
    top_terms = top_per_group(
        means, [group_col], [desc("mean_weight"), "term"], k, "position"
    )
    return top_terms.select(group_col, "reviews", "position", "term", "mean_weight")
