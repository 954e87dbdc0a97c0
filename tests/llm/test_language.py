"""Tests for language identification. Languages are synthetic and share most syllables within a family."""

import math
import random
import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from platewise.llm import language, queries
from platewise.llm.language import fit_language_model
from platewise.placement import create_local_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

NORTH = "sk ar vin gul bj or ne ta".split()
SOUTH = "la mi ro que sa do ci ne".split()
SYLLABLES = {
    "n1": [*NORTH, "ø"],
    "n2": [*NORTH, "ö"],
    "n3": [*NORTH, "ey"],
    "s1": [*SOUTH, "ção"],
    "s2": [*SOUTH, "ción"],
    "unlisted": "да ли мо ре ку".split(),
}
LANGUAGE_FAMILIES = {"north": ["n1", "n2", "n3"], "south": ["s1", "s2"]}
LABELLED_SCHEMA = "lang string, text string"


def generate_sentences(seed, count, words=30):
    rng = random.Random(seed)
    return [
        (
            lang,
            " ".join(
                "".join(rng.choices(syllables, k=rng.randint(1, 3)))
                for _ in range(words)
            ),
        )
        for lang, syllables in SYLLABLES.items()
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def training(spark):
    edge_cases = [
        (None, "no label"),
        ("n1", None),
        ("n1", ""),
        ("digits", "123"),
        ("s1", "a"),
    ]
    return with_conflicting_columns(
        create_local_df(
            spark,
            generate_sentences(0, 120) + generate_sentences(0, 1) * 300 + edge_cases,
            LABELLED_SCHEMA,
        ),
        "share",
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, 80, LANGUAGE_FAMILIES)


def test_trains_one_vs_one_classifiers_between_and_within_families(model):
    assert model.between_families.classes == ["north", "south", "unlisted"]
    assert [
        clf.weights.shape[1] for clf in (model.between_families, *model.within_family)
    ] == [3, 3, 1, 0]
    assert model.languages == list(SYLLABLES)


def test_distinguishes_related_languages_in_unseen_texts(spark, model):
    rows = collect_rows(
        model.predict(
            create_local_df(spark, generate_sentences(1, 50), LABELLED_SCHEMA)
        ).select("lang", "lang_pred", "score")
    )
    assert np.mean([actual == predicted for actual, predicted, _ in rows]) >= 0.97
    assert all(
        actual[0] == predicted[0] and 0 < score <= 1
        for actual, predicted, score in rows
    )


def test_training_does_not_depend_on_partitioning(training, model):
    retrained_model = fit_language_model(training.repartition(7), 80, LANGUAGE_FAMILIES)
    assert np.array_equal(
        retrained_model.between_families.weights, model.between_families.weights
    )


def test_predict_handles_edge_case_texts(spark, model):
    texts = dict(generate_sentences(2, 1))
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \U0001f355"),
        (None, texts["s1"].upper()),
        (5, "да"),
        (5, "да"),
    ]
    rows += [(6, texts["n2"] * 300 + texts["s2"] * 3000)]
    result_df = model.predict(with_conflicting_columns(documents(spark, rows), "score"))
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (None, "s1"),
        (5, "unlisted"),
        (5, "unlisted"),
        (6, "s2"),
    ]
    assert_same_rows(result_df.select("doc_id", "lang_pred"), expected)
    assert_same_rows(result_df.where("score = 0").select("doc_id"), [(1,), (2,), (3,)])
    assert_conflicting_columns_preserved(result_df)
    assert (
        get_physical_plan(result_df.where("score > 0.5")).count("ArrowEvalPython") == 1
    )


def test_prediction_does_not_depend_on_other_rows_in_batch(spark, model):
    rows = list(enumerate(text for _, text in generate_sentences(3, 5, words=2)))
    assert_same_rows(
        model.predict(documents(spark, rows, 1)),
        model.predict(documents(spark, rows, 9)),
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("xx", "only")], ("xx", 1.0))]
)
def test_training_with_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(create_local_df(spark, rows, LABELLED_SCHEMA))
    assert_same_rows(
        model.predict(documents(spark, [(1, "text")])), [(1, "text", *expected)]
    )
    assert model.predict(documents(spark, [])).count() == 0


def compute_reference_features(text: str) -> dict[int, float]:
    normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    ngrams = [
        normalized[start : start + size]
        for size in (2, 3, 4)
        for start in range(len(normalized) - size + 1)
    ]
    counts = Counter(
        int.from_bytes(ngram, "big") * 0x9E3779B1 % 2**32 >> 16 for ngram in ngrams
    )
    return {feature: count / len(normalized) for feature, count in counts.items()}


def compute_reference_vote(
    clf: language.Jury, features: dict[int, float]
) -> tuple[int, float]:
    class_margins = [[] for _ in clf.classes]
    for pair_index, (margins_a, margins_b) in enumerate(combinations(class_margins, 2)):
        margin = sum(
            freq * float(clf.weights[clf.rows[feature], pair_index])
            for feature, freq in features.items()
        )
        margins_a.append(margin)
        margins_b.append(-margin)
    class_scores = [
        (sum(m > 0 for m in margins), min(margins, default=math.inf))
        for margins in class_margins
    ]
    return class_scores.index(max(class_scores)), 1 / (
        1 + math.exp(-2 * max(class_scores)[1])
    )


def test_features_and_votes_match_reference(spark, model):
    texts = [
        *(text for _, text in generate_sentences(4, 4, words=3)),
        "a",
        "SKAR, 12 la-mi!\n да",
    ]
    for text, (features, freqs) in zip(
        texts, language.compute_feature_frequencies(pa.array(texts))
    ):
        assert dict(zip(features.tolist(), freqs.tolist())) == pytest.approx(
            compute_reference_features(text)
        )
    expected = []
    for doc_id, text in enumerate(texts):
        family_index, family_score = compute_reference_vote(
            model.between_families, compute_reference_features(text)
        )
        lang_index, lang_score = compute_reference_vote(
            model.within_family[family_index], compute_reference_features(text)
        )
        expected.append(
            (
                doc_id,
                text,
                model.within_family[family_index].classes[lang_index],
                family_score * lang_score,
            )
        )
    assert_same_rows(
        model.predict(documents(spark, list(enumerate(texts)))), expected, 1e-5
    )


def test_families_are_learned_for_150_unlisted_languages(spark):
    rng = random.Random(9)

    def generate_syllables(count: int) -> list[str]:
        return ["".join(rng.choices(ascii_lowercase, k=3)) for _ in range(count)]

    def generate_rows(count: int) -> list[tuple]:
        return [
            (lang, " ".join(rng.choices(vocab, k=50)))
            for lang, vocab in vocabs.items()
            for _ in range(count)
        ]

    family_syllables = [generate_syllables(6) for _ in range(25)]
    vocabs = {
        f"x{i:03d}": family_syllables[i % 25] + generate_syllables(3)
        for i in range(150)
    }
    model = fit_language_model(
        create_local_df(spark, generate_rows(4), LABELLED_SCHEMA), texts_per_language=4
    )
    classifiers = [model.between_families, *model.within_family]
    assert (
        sorted(model.languages) == sorted(vocabs)
        and sum(clf.weights.shape[1] for clf in classifiers) < 800
    )
    assert all(
        set(Counter(int(lang[1:]) % 25 for lang in clf.classes).values()) == {6}
        for clf in classifiers[1:]
    )
    rows = collect_rows(
        model.predict(create_local_df(spark, generate_rows(2), LABELLED_SCHEMA)).select(
            "lang", "lang_pred", "score"
        )
    )
    assert (
        np.mean(
            [actual == predicted and score > 0.3 for actual, predicted, score in rows]
        )
        >= 0.98
    )


def test_regional_labels_match_family_unless_size_limit_is_exceeded():
    labels = ["de_AT", "en-US", "eng", *(f"es-{i}" for i in range(20))]
    assert language._match_listed_families(labels, language.FAMILIES) == (
        [("germanic", labels[:2])],
        labels[2:],
    )


def test_query_is_accurate_and_ignores_held_out_labels(spark, medium_dir, tmp_path):
    true_labels = dict(read_parquet_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = collect_rows(queries.language_predictions(spark, medium_dir))
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _, _ in rows
    )
    assert (
        np.mean(
            [
                predicted == true_labels[doc_id]
                for doc_id, held_out, predicted, _ in rows
                if held_out
            ]
        )
        >= 0.98
    )
    corrupted_lang = when(
        F.crc32(col("doc_id").cast("string")) % 4 == 2, "xx"
    ).otherwise(col("lang"))
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    docs_df.withColumn("lang", corrupted_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(queries.language_predictions(spark, str(tmp_path)), rows)
