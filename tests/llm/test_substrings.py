import random
from unittest.mock import patch

import pytest

from platewise.llm import queries, substrings
from platewise.llm.substrings import doubling_lengths, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    mutate_words,
    assert_conflicting_columns_preserved,
    digest,
    documents,
    generate_words,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def assert_matches_brute_force(spark, rows, window=13, **kwargs):
    result = collect_rows(
        remove_repeated_passages(documents(spark, rows), window, **kwargs)
    )
    actual = [
        (doc_id, n_words, n_removed, " ".join(brute_force.words(text)))
        for doc_id, text, n_words, n_removed, _ in result
    ]
    assert_same_rows(actual, brute_force.deduplicate_substrings(rows, window))


def test_lengths_double_up_to_window_size():
    assert doubling_lengths(4, 13) == [4, 8, 13]
    assert doubling_lengths(1, 8) == [1, 2, 4, 8]
    assert doubling_lengths(4, 3) == [3]


def test_removes_passage_only_from_later_documents_and_preserves_whitespace(spark):
    rows = [
        (5, "intro\n\na b\tc\nend  a b c"),
        (-2, " a b c a b c\n"),
        (7, "A b c"),
        (9, None),
        (None, "a b c"),
    ]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), window=3, first_length=1),
        [
            (-2, " a b c a b c\n", 6, 0, []),
            (
                5,
                "intro\n\nend  ",
                8,
                6,
                [{"start": 1, "end": 4}, {"start": 5, "end": 8}],
            ),
            (7, "A b c", 3, 0, []),
            (9, None, 0, 0, []),
            (None, "a b c", 3, 0, []),
        ],
    )


@pytest.mark.parametrize("window, vocabulary", [(13, 5000), (13, 2), (1, 5000)])
def test_mixed_corpus_in_many_blocks(spark, window, vocabulary):
    rng = random.Random(window + vocabulary)
    passage = generate_words(rng, 60, vocabulary)
    long_passage = generate_words(rng, 30_000)
    texts = [" ".join(mutate_words(rng, passage, rng.randrange(6))) for _ in range(40)]
    texts += [
        " ".join(generate_words(rng, rng.randrange(40), vocabulary)) for _ in range(60)
    ]
    texts += [" ".join(passage[:size]) for size in (12, 13, 14)] + [
        " ".join(long_passage),
        " ".join(long_passage[-20:]),
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (-1, " ".join(passage)),
        (-1, " ".join(passage)),
        (None, " ".join(passage)),
    ]
    assert_matches_brute_force(spark, rows, window, block_bytes=2000)


def test_windows_do_not_cross_document_boundaries(spark):
    rows = [(1, "a b"), (2, "c d"), (3, "a b c d"), (4, "a b"), (5, "c d")]
    result = remove_repeated_passages(
        documents(spark, rows, 1).sortWithinPartitions("doc_id"), 4, first_length=2
    )
    assert result.where("n_removed > 0").isEmpty()


def test_doubling_stops_when_no_candidates_remain(spark):
    rows = [
        (doc_id, " ".join(generate_words(random.Random(doc_id), 70)))
        for doc_id in range(5)
    ]
    with patch.object(
        substrings, "materialize", wraps=substrings.materialize
    ) as materialize_spy:
        assert_matches_brute_force(spark, rows, window=64)
    assert materialize_spy.call_count == 1


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_preserves_extra_columns_and_does_not_shuffle_text(spark):
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, [(1, "a"), (2, "a")]), "n_words"), 1
    )
    assert get_physical_plan(result).count(
        "Exchange"
    ) == 1 and "Bucketed: true" in get_physical_plan(result)
    assert_conflicting_columns_preserved(result)
    assert_same_rows(
        result.select("doc_id", "n_words", "n_removed"), [(1, 1, 0), (2, 1, 1)]
    )


def test_query(spark, medium_dir):
    expected = brute_force.deduplicate_substrings(
        read_parquet_rows(medium_dir, "documents", "doc_id", "text"), 13
    )
    assert any(row[2] for row in expected)
    assert_same_rows(
        queries.substring_dedup(spark, medium_dir),
        [(*row[:3], digest(row[3])) for row in expected],
    )
