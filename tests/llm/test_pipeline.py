"""The documents and the credential in these tests are synthetic."""

import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from platewise.llm.queries import WORD_TOKENIZER
from platewise.llm.segments import read_tokenizer
from platewise.placement import Workspace, create_local_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, n_chars long"
SYLLABLES = {
    "en": "th ing er and wh ou sh".split(),
    "fr": "eau é que oi ment ç eux".split(),
}
SECRET = "04dbebab91ab85687d33eeaaf9ac699e"


def generate_text(seed, num_words=80, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


PASSAGE = generate_text("passage", 55)
CLEAN_DOCUMENTS = [
    (doc_id, generate_text(doc_id, lang=lang), lang)
    for doc_id, lang in enumerate(["en", "fr"] * 20, 100)
]
CLEAN_DOCUMENTS += [
    (140, generate_text("long", 6000), "en"),
    (None, generate_text("no id"), "en"),
]
DIRTY_DOCUMENTS = [
    (1, None, "en"),
    (2, "", "en"),
    (3, "12 34 !!", None),
    (4, generate_text("copied"), "en"),
    (4, generate_text("copied"), "en"),
    (5, generate_text("copied").upper(), "en"),
    (6, generate_text("copied") + " thither", "en"),
    (7, f"{generate_text('first')}\n{PASSAGE}", "en"),
    (8, f"{PASSAGE}\n\n{generate_text('second')}", "en"),
    (9, PASSAGE, "en"),
    (10, f"{generate_text('leak')} token={SECRET}", "en"),
    (11, generate_text("unlabelled", lang="fr"), None),
]
EXPECTED_RETAINED_DOCUMENTS = [
    (4, generate_text("copied"), "en"),
    (7, f"{generate_text('first')}\n{PASSAGE}", "en"),
    (8, generate_text("second"), "en"),
    (10, f"{generate_text('leak')} token=[REDACTED]", "en"),
    (11, generate_text("unlabelled", lang="fr"), "fr"),
    *CLEAN_DOCUMENTS,
]


def with_char_counts(rows):
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    docs = create_local_df(
        spark, with_char_counts(DIRTY_DOCUMENTS + CLEAN_DOCUMENTS), DOCUMENTS_SCHEMA
    )
    docs = with_conflicting_columns(docs, "score", "n_words", "place")
    columns, retained_ids = docs.columns, []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = Workspace(spark).store(stage(spark, docs, "unused"))
        assert docs.columns == columns
        retained_ids.append(
            sorted(row[0] for row in collect_rows(docs.where("doc_id < 100")))
        )
    assert retained_ids == [
        [4, 4, 5, 6, 7, 8, 9, 10, 11],
        [4, 7, 8, 9, 10, 11],
        [4, 7, 8, 10, 11],
        [4, 7, 8, 10, 11],
    ]
    assert_same_rows(
        docs.select("doc_id", "text", "lang", "n_chars"),
        with_char_counts(EXPECTED_RETAINED_DOCUMENTS),
    )
    assert_conflicting_columns_preserved(docs)
    assert collect_rows(docs.select("score", "n_words", "place").distinct()) == [
        ("own score", "own n_words", "own place")
    ]


def test_end_to_end_run_packs_exactly_the_retained_documents(spark, tmp_path):
    create_local_df(
        spark, with_char_counts(DIRTY_DOCUMENTS + CLEAN_DOCUMENTS), DOCUMENTS_SCHEMA
    ).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = collect_rows(
        corpus_pipeline.run(spark, str(tmp_path))
        .orderBy("piece")
        .select("doc_id", "ids")
    )
    tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    assert {doc_id for doc_id, _ in pieces} == {
        row[0] for row in EXPECTED_RETAINED_DOCUMENTS
    }
    for doc_id, text, _ in EXPECTED_RETAINED_DOCUMENTS:
        token_ids = np.frombuffer(
            b"".join(
                token_bytes
                for piece_doc_id, token_bytes in pieces
                if piece_doc_id == doc_id
            ),
            "<u4",
        )
        assert token_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


def test_skewed_id_is_partially_deduplicated_before_shuffle(spark, settings):
    skewed_rows = [(1, generate_text(seed, 8), "en") for seed in range(300)]
    other_rows = [(2, skewed_rows[7][1], "en"), (3, generate_text("other"), "en")]
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        docs = Workspace(spark).store(
            create_local_df(
                spark, with_char_counts(skewed_rows + other_rows), DOCUMENTS_SCHEMA
            )
        )
        deduplicated_df = corpus_pipeline.keep_one_of_each_group(spark, docs, "unused")
        _, partial_marker, upstream_plan = get_physical_plan(deduplicated_df).partition(
            "Partial"
        )
        assert partial_marker and "Exchange" not in upstream_plan.partition("Scan")[0]
        assert_same_rows(
            deduplicated_df, with_char_counts([min(skewed_rows), other_rows[1]])
        )


def test_dropping_few_duplicates_does_not_shuffle_text(spark, settings):
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        docs = create_local_df(
            spark,
            with_char_counts([(1, "a b", "en"), (2, "A b", "en"), (3, "c", "en")]),
            DOCUMENTS_SCHEMA,
        )
        deduplicated_df = corpus_pipeline.keep_one_of_each_group(spark, docs, "unused")
        assert "Exchange hashpartitioning" not in get_physical_plan(deduplicated_df)
        assert_same_rows(deduplicated_df.select("doc_id"), [(1,), (3,)])


LONG_TEXT = " ".join(
    f"{word}{i}" for i, word in enumerate(generate_text("very long", 60_000).split())
)
BLANK_DOCUMENTS = [(1, None, "en"), (2, "", "en"), (3, " \n", None), (4, None, None)]
REPEATED = (5, f"{generate_text('twice')} token={SECRET}", "en")
WITHOUT_ID = (None, PASSAGE, "en")
EDGE_CASE_DOCUMENTS = [
    *BLANK_DOCUMENTS,
    REPEATED,
    REPEATED,
    WITHOUT_ID,
    WITHOUT_ID,
    (6, PASSAGE, "en"),
    (7, f"{LONG_TEXT} {PASSAGE}", "en"),
]
EXPECTED_BY_STAGE = {
    "language_id": EDGE_CASE_DOCUMENTS[4:],
    "near_duplicates": [*BLANK_DOCUMENTS, *EDGE_CASE_DOCUMENTS[5:]],
    "substring_dedup": [*EDGE_CASE_DOCUMENTS[:-1], (7, f"{LONG_TEXT} ", "en")],
    "secret_scan": [
        *BLANK_DOCUMENTS,
        *[(5, f"{generate_text('twice')} token=[REDACTED]", "en")] * 2,
        *EDGE_CASE_DOCUMENTS[6:],
    ],
}


@pytest.mark.parametrize("name", EXPECTED_BY_STAGE)
def test_stage_handles_null_empty_long_and_duplicate_rows(spark, name):
    docs = with_conflicting_columns(
        create_local_df(spark, with_char_counts(EDGE_CASE_DOCUMENTS), DOCUMENTS_SCHEMA),
        "keeps_one",
        "secrets",
        "removed",
    )
    result = Workspace(spark).store(
        dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, docs, "unused")
    )
    assert result.columns == docs.columns
    assert_same_rows(
        result.select(docs.columns[:4]), with_char_counts(EXPECTED_BY_STAGE[name])
    )
    assert_conflicting_columns_preserved(result)


def test_packing_handles_null_empty_long_and_duplicate_rows(spark):
    docs = with_conflicting_columns(
        create_local_df(spark, with_char_counts(EDGE_CASE_DOCUMENTS), DOCUMENTS_SCHEMA),
        "ids",
        "length",
        "offset",
        "key",
    )
    pieces = corpus_pipeline.pack_sequences(spark, docs, "unused").select(
        "doc_id", "length", "sequence_id", "offset"
    )
    tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    rows = collect_rows(pieces)
    sizes = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)) + 1)
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    expected = [
        (doc_id, min(4096, size - start))
        for doc_id, size in sizes
        for start in range(0, size, 4096)
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    sequence_lengths = Counter()
    for _, length, sequence_id, offset in sorted(rows, key=lambda row: row[2:]):
        assert offset == sequence_lengths[sequence_id] <= 4096 - length
        sequence_lengths[sequence_id] += length


def test_language_id_supports_many_languages(spark):
    rng = random.Random(0)
    vocabularies = [
        ["".join(rng.choices(ascii_lowercase, k=4)) for _ in range(5)]
        for _ in range(150)
    ]
    rows = [
        (
            doc_id,
            " ".join(vocabularies[doc_id % 150] * (4 + doc_id // 150)),
            f"x{doc_id % 150}",
        )
        for doc_id in range(300)
    ]
    docs = create_local_df(
        spark,
        with_char_counts([*rows[:150], *((*row[:2], None) for row in rows[150:])]),
        DOCUMENTS_SCHEMA,
    )
    assert_same_rows(
        corpus_pipeline.keep_known_languages(spark, docs, "unused"),
        with_char_counts(rows),
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_stage_tolerates_invalid_utf8(spark, name, stage):
    malformed_df = spark.sql(
        f"SELECT 1L AS doc_id, string(X'61FF62C3') || ' token={SECRET}' AS text, 'en' AS lang"
    )
    assert Workspace(spark).store(stage(spark, malformed_df, "unused")).count() == 1


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = create_local_df(
        spark, [(1, "word", None, 4), (2, "12", None, 2)], DOCUMENTS_SCHEMA
    )
    assert_same_rows(
        corpus_pipeline.keep_known_languages(spark, docs, "unused"),
        [(1, "word", None, 4)],
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_empty_table(spark, name, stage):
    assert (
        Workspace(spark)
        .store(stage(spark, create_local_df(spark, [], DOCUMENTS_SCHEMA), "unused"))
        .count()
        == 0
    )
