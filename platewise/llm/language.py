"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use voting over one-vs-one linear support vector machines (SVMs). Each within-family SVM is trained on only
its two languages, so its weights focus on what distinguishes these closely related languages. The features are the
relative frequencies of hashed byte n-grams (n = 2 to 4) over the full lower-cased text.

Languages without a listed family are clustered by the similarity of those frequencies. Families are sized so that n
languages need O(n^(4/3)) SVMs rather than O(n^2): about 800 for 150 languages. Each SVM takes at most 128 kB, so the
size of the broadcast model grows with the number of languages but not with the corpus.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import approx_count_distinct, broadcast, col, row_number

from platewise.llm.tables import (
    PassthroughColumns,
    hash_fraction,
    add_package_to_workers,
    valid_text,
)
from platewise.llm.texts import (
    chunk_ranges,
    map_text_chunks,
    in_chunks,
    to_utf8_buffers,
)
from platewise.placement import create_local_df, short_lived_results, store

UNDETERMINED = "und"
# ISO 639-1 codes of languages that are easily mistaken for one another.
FAMILIES = {
    "baltic": ["lt", "lv"],
    "celtic": ["br", "cy", "ga", "gd"],
    "finnic": ["et", "fi"],
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "malayic": ["id", "ms"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "turkic": ["az", "kk", "ky", "tk", "tr", "uz"],
}

FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
# Number of buckets that features are reduced to in a language profile.
PROFILE_SIZE = 4096
# Baseline limit on languages per family. The limit is raised for very large language sets.
FAMILY_CAPACITY = 12
TEXT_BYTES_PER_BATCH = 1 << 19
PENALTY = 10.0
EPOCHS = 12
SNIPPET_WORDS = (2, 4, 8)
MARGIN_SLOPE = 2.0

_SPACE = 0x20
_LETTERS_ONLY = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)

# Sparse feature vector of a text: (distinct feature indices, occurrences per byte).
Frequencies = tuple[np.ndarray, np.ndarray]
# (family name, member languages)
Family = tuple[str, list[str]]


@dataclass(frozen=True)
class Jury:
    """One-vs-one ensemble of linear SVMs.

    `weights` has one column per pair of `classes`, in `combinations` order. A positive margin favours the first class.
    Only features used by at least one SVM get their own row; `rows` maps all other features to a shared row of zeros.
    """

    classes: list[str]
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, classes: list[str], svm_weights: list[np.ndarray]) -> "Jury":
        dense = np.array(svm_weights, np.float16).reshape(-1, FEATURES)
        is_used = dense.any(axis=0)
        weights = np.vstack([np.zeros((1, len(dense)), np.float16), dense.T[is_used]])
        return cls(classes, (is_used.cumsum() * is_used).astype(np.int32), weights)

    def margins(self, vectors: list[Frequencies]) -> np.ndarray:
        """Return the decision margins, with one row per SVM and one column per text."""
        active_weights = (
            self.weights.take(self.rows.take(features), axis=0)
            for features, _ in vectors
        )
        return np.array(
            [freqs @ weights for (_, freqs), weights in zip(vectors, active_weights)],
            float,
        ).T

    def vote(self, vectors: list[Frequencies]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted class index and a confidence based on that class's smallest pairwise margin."""
        votes = np.zeros((len(self.classes), len(vectors)))
        min_margins = np.full(votes.shape, np.inf)
        for (first, second), margin in zip(
            combinations(range(len(self.classes)), 2), self.margins(vectors)
        ):
            for class_idx, class_margin in ((first, margin), (second, -margin)):
                votes[class_idx] += class_margin > 0
                min_margins[class_idx] = np.minimum(
                    min_margins[class_idx], class_margin
                )
        confidence = (1 + np.tanh(MARGIN_SLOPE * min_margins / 2)) / 2
        predicted = (2 * votes + confidence).argmax(axis=0)
        return predicted, confidence[predicted, np.arange(len(vectors))]


@dataclass(frozen=True)
class LanguageModel:
    between_families: Jury
    within_family: list[Jury]

    @property
    def languages(self) -> list[str]:
        return [
            language
            for classifier in self.within_family
            for language in classifier.classes
        ]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score` columns, computed only from each row's full `text`.

        The score is the product of the two stages' confidences: near 1 if both are confident, about 0.25 if both are
        ambiguous. Ties are broken by the larger margin, then by the first class name. Null texts and texts without
        letters get `und` with score 0, as does every text if the model has no languages. Duplicate rows are kept, empty
        input gives empty output, and other columns pass through unless their names clash with an output column.
        """
        add_package_to_workers(docs.sparkSession)
        passthrough = PassthroughColumns(docs, "lang_pred", "score")
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def classify(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            return pa.concat_arrays(
                [
                    model._judge(texts[rows])
                    for rows in chunk_ranges(texts, TEXT_BYTES_PER_BATCH)
                ]
            )

        predictions = docs.select(
            *passthrough.stowed(),
            map_text_chunks(classify, "lang_pred string, score double").alias("found")
        )
        return predictions.select(*passthrough.restored(), "found.*")

    def _judge(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, r"\pL")
        ).to_numpy()
        if len(valid_rows) and self.within_family:
            vectors_by_row = dict(
                zip(valid_rows, compute_feature_frequencies(texts.take(valid_rows)))
            )
            family_indices, scores[valid_rows] = self.between_families.vote(
                list(vectors_by_row.values())
            )
            for family_idx in np.unique(family_indices):
                classifier, family_rows = (
                    self.within_family[family_idx],
                    valid_rows[family_indices == family_idx],
                )
                predicted, confidence = classifier.vote(
                    [vectors_by_row[row] for row in family_rows]
                )
                labels[family_rows] = np.array(classifier.classes, object)[predicted]
                scores[family_rows] *= confidence
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def fit_language_model(
    labelled: DataFrame,
    texts_per_language: int = 500,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on `text` and `lang`, sampling at most `texts_per_language` distinct texts per language by hash.

    Rows with a null language or no letters are ignored; if none remain, the model has no languages. Each text is
    augmented with a few short snippets to improve accuracy on short documents. Each SVM is trained in a single task.

    Any number of languages is supported. A label such as `en-GB` is looked up in `families` by its primary subtag.
    """
    add_package_to_workers(labelled.sparkSession)
    valid_docs = labelled.select(col("lang").cast("string").alias("lang"), valid_text())
    valid_docs = valid_docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = dict(
        valid_docs.groupBy("lang").agg(approx_count_distinct("text")).collect()
    )
    sample = _sample_texts(valid_docs, counts, texts_per_language)
    examples = sample.mapInArrow(
        _generate_examples,
        "lang string, place int, variant int, features binary, values binary",
    )
    model_families, unlisted = _match_listed_families(sorted(counts), families)
    with short_lived_results(labelled.sparkSession):
        if unlisted:
            examples = store(examples)
            model_families = _cluster_families(
                model_families, unlisted, _build_language_profiles(examples)
            )
        class_pairs = list(
            combinations((languages for _, languages in model_families), 2)
        )
        class_pairs += [
            ([a], [b])
            for _, languages in model_families
            for a, b in combinations(languages, 2)
        ]
        svm_weights = iter(
            _train_pairwise_svms(examples, class_pairs, texts_per_language)
            if class_pairs
            else []
        )

    def build_classifier(classes: list[str]) -> Jury:
        return Jury.of(classes, [next(svm_weights) for _ in combinations(classes, 2)])

    return LanguageModel(
        build_classifier([name for name, _ in model_families]),
        [build_classifier(languages) for _, languages in model_families],
    )


def _family_count(n_languages: int) -> int:
    """Return the number of equal-sized families that minimises the number of SVMs."""
    return ceil((n_languages**2 / 2) ** (1 / 3))


def _family_capacity(n_languages: int) -> int:
    return max(FAMILY_CAPACITY, 2 * n_languages // max(_family_count(n_languages), 1))


def _match_listed_families(
    languages: list[str], families: Mapping[str, Sequence[str]]
) -> tuple[list[Family], list[str]]:
    """Return the matched families and the unlisted languages. Members of an over-capacity family count as unlisted."""
    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    groups = {}
    for language in languages:
        name = family_by_language.get(language) or family_by_language.get(
            re.split("[-_]", language.lower())[0]
        )
        groups.setdefault(name, []).append(language)
    listed = {
        name: members
        for name, members in groups.items()
        if name and len(members) <= _family_capacity(len(languages))
    }
    return list(listed.items()), [
        language for name in groups if name not in listed for language in groups[name]
    ]


def _build_language_profiles(examples: DataFrame) -> dict[str, np.ndarray]:
    """Build a unit-norm profile per language. The dot product of two profiles is their Bhattacharyya coefficient."""

    def build_profile(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        features, freqs = (
            b"".join(group[name].to_numpy()) for name in ("features", "values")
        )
        buckets = np.frombuffer(features, np.uint32) % PROFILE_SIZE
        sums = np.bincount(buckets, np.frombuffer(freqs, np.float32), PROFILE_SIZE)
        return pa.table(
            {
                "lang": group["lang"][:1],
                "profile": [np.sqrt(sums / sums.sum()).tobytes()],
            }
        )

    profiles = (
        examples.where("variant = 0")
        .groupBy("lang")
        .applyInArrow(build_profile, "lang string, profile binary")
    )
    return {language: np.frombuffer(values) for language, values in profiles.collect()}


def _cluster_families(
    listed: list[Family], unlisted: list[str], profiles: dict[str, np.ndarray]
) -> list[Family]:
    """Group languages into families by average-linkage agglomerative clustering.

    Merging stops at the target cluster count, or when no merge fits the family capacity. Unlisted languages may join a
    listed family, but two listed families are never merged. A new family is named after its first language.
    """
    names = [*(name for name, _ in listed), *unlisted]
    clusters = [
        *(list(languages) for _, languages in listed),
        *([language] for language in unlisted),
    ]
    sizes = np.array([len(languages) for languages in clusters])
    sums = np.array(
        [
            sum(profiles.get(lang, np.zeros(PROFILE_SIZE)) for lang in languages)
            for languages in clusters
        ]
    )
    dot_products = sums @ sums.T
    capacity = _family_capacity(sizes.sum())
    for _ in range(len(unlisted) - _family_count(len(unlisted))):
        pair_counts = np.outer(sizes, sizes)
        can_merge = np.triu((pair_counts > 0) & (sizes[:, None] + sizes <= capacity), 1)
        can_merge[:, : len(listed)] = False
        if not can_merge.any():
            break
        target, source = divmod(
            np.where(can_merge, dot_products / pair_counts.clip(1), -1).argmax(),
            len(clusters),
        )
        clusters[target] += clusters[source]
        sizes[target], sizes[source] = len(clusters[target]), 0
        dot_products[target] += dot_products[source]
        dot_products[:, target] += dot_products[:, source]
    return [
        (name, sorted(languages))
        for name, languages, size in zip(names, clusters, sizes)
        if size
    ]


def _sample_texts(
    docs: DataFrame, counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language. A loose hash pre-filter keeps the shuffle small."""
    fractions = [
        (language, (1.3 * sample_size + 30) / max(count, 1))
        for language, count in counts.items()
    ]
    candidates = docs.join(
        broadcast(
            create_local_df(docs.sparkSession, fractions, "lang string, share double")
        ),
        "lang",
    )
    candidates = (
        candidates.where(hash_fraction("text") < col("share"))
        .select("lang", "text")
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(hash_fraction("text")))
    return candidates.withColumn("place", rank).where(col("place") <= sample_size)


def _train_pairwise_svms(
    examples: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    texts_per_language: int,
) -> list[np.ndarray]:
    """Train one SVM per class pair. To keep tasks small, a class's languages share `2 * texts_per_language` texts."""
    assignment_rows = [
        (language, pair_idx, sign, ceil(2 * texts_per_language / len(languages)))
        for pair_idx, pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), pair)
        for language in languages
    ]
    assignments = create_local_df(
        examples.sparkSession,
        assignment_rows,
        "lang string, duel int, sign int, last_place int",
    )
    pair_examples = examples.join(broadcast(assignments), "lang").where(
        "place <= last_place"
    )
    svms = (
        pair_examples.groupBy("duel")
        .applyInArrow(_fit_svm, "duel int, weights binary")
        .toArrow()
        .sort_by("duel")
    )
    return [
        np.frombuffer(weights.as_buffer(), np.float16) for weights in svms["weights"]
    ]


def _generate_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield sparse feature vectors for each text and for a few evenly spaced snippets of it."""
    for chunk in in_chunks(batches):
        word_lists = [text.split() for text in chunk["text"].to_pylist()]
        snippets = [
            pa.array(
                [
                    " ".join(words[len(words) * i // (len(SNIPPET_WORDS) + 1) :][:size])
                    for words in word_lists
                ]
            )
            for i, size in enumerate(SNIPPET_WORDS, 1)
        ]
        for variant, texts in enumerate([chunk["text"], *snippets]):
            features, freqs = (
                [arr.tobytes() for arr in arrays]
                for arrays in zip(*compute_feature_frequencies(texts))
            )
            variants = np.full(len(chunk), variant, np.int32)
            names = ["lang", "place", "variant", "features", "values"]
            yield pa.record_batch(
                [chunk["lang"], chunk["place"], variants, features, freqs], names
            )


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by(
        [(name, "ascending") for name in ("lang", "place", "variant")]
    )
    features = [
        np.frombuffer(packed, np.uint32).astype(np.intp)
        for packed in examples["features"].to_numpy()
    ]
    values = [
        sign * np.frombuffer(packed, np.float32)
        for sign, packed in zip(
            examples["sign"].to_pylist(), examples["values"].to_numpy()
        )
    ]
    squared_norms = np.array([vector @ vector for vector in values])
    weights = np.zeros(FEATURES, np.float32)
    duals = np.zeros(len(values))
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(np.flatnonzero(squared_norms)):
            margin_violation = 1 - weights[features[i]] @ values[i]
            step = min(
                max(margin_violation / squared_norms[i], -duals[i]), PENALTY - duals[i]
            )
            if step:
                duals[i] += step
                weights[features[i]] += step * values[i]
    return pa.table(
        {
            "duel": examples["duel"][:1],
            "weights": [weights.astype(np.float16).tobytes()],
        }
    )


def compute_feature_frequencies(texts: pa.Array) -> list[Frequencies]:
    """Return a sparse vector of n-gram frequencies for each full text."""
    features, offsets = _extract_ngram_features(texts)
    vectors = []
    for start, end in pairwise(offsets.tolist()):
        distinct, counts = np.unique(features[:, start:end], return_counts=True)
        vectors.append((distinct[:-1], counts[:-1].astype(np.float32) / (end - start)))
    return vectors


def _extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed 2-, 3- and 4-gram starting at each byte, along with the text offsets.

    Runs of non-letter ASCII characters collapse to one space. N-grams that extend past the end of a text get the
    sentinel `FEATURES`, which sorts last.
    """
    data, offsets = to_utf8_buffers(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
        )
    )
    data = _LETTERS_ONLY.take(data)
    is_repeated_space = np.append(False, (data[1:] == _SPACE) & (data[:-1] == _SPACE))
    is_repeated_space[offsets[:-1]] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_repeated_space), offsets)
    data = np.append(data[~is_repeated_space], np.zeros(3, np.uint8))
    ngrams = data[:-3].astype(np.uint32)
    features = np.empty((3, len(ngrams)), np.uint32)
    for lookahead, hashes in enumerate(features, 1):
        ngrams <<= 8
        ngrams |= data[lookahead : lookahead + len(ngrams)]
        np.multiply(ngrams, np.uint32(0x9E3779B1), out=hashes)
        hashes >>= 32 - FEATURE_BITS
        hashes[np.maximum(offsets[1:, None] - 1 - np.arange(lookahead), 0)] = FEATURES
    return features, offsets
