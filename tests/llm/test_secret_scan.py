"""All credentials in these tests are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from platewise.llm import queries
from platewise.llm.secret_scan import (
    CHARACTER_CLASSES,
    KEY_ALPHABETS,
    fit_secret_scanner,
    generate_labelled_samples,
)
from platewise.placement import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    digest,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

HEX = "04dbebab91ab85687d33eeaa"
ACCESS = "AKIA" + "Q7X2" * 4
RANDOM = "x7Qp2LzV9kWm4RtY8bNc1HdJ"
IDENTIFIERS = """
    getUserAccountBalanceById internationalization MAXIMUM_RETRY_ATTEMPTS AbstractSingletonProxyFactoryBean
    /usr/local/lib/python3/site-packages compute_monthly_revenue_2024 Donaudampfschifffahrtsgesellschaft
    background-color-transparent XMLHttpRequestUpload xxxxxxxxxxxxxxxxxxxxxxxx 4111111111111111 ----------------------
    NullPointerException thequickbrownfoxjumpsoverthelazydog org/apache/spark/sql/DataFrameWriter
""".split()


@pytest.fixture(scope="module")
def scanner(spark, small_dir):
    return fit_secret_scanner(
        generate_labelled_samples(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )


def find_secret_spans(spark, scanner, texts):
    spans_by_doc = dict(
        collect_rows(
            scanner.scan(documents(spark, list(enumerate(texts)))).select(
                "doc_id", "secrets"
            )
        )
    )
    return [
        [tuple(span.values()) for span in spans_by_doc[doc_id]]
        for doc_id in range(len(texts))
    ]


def fixed_spans(text, group=2):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(group))
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_fixed_pattern_boundary_cases(spark):
    untrained_scanner = fit_secret_scanner(
        create_local_df(spark, [], "value string, is_random boolean")
    )
    texts = [
        f'é\U0001f355 ToKeN = "{HEX}"',
        HEX[1:],
        ACCESS,
        ACCESS[:-1],
        "apikey:abcdef",
        "passwd=abcde",
    ]
    texts += ["token:token:abcdefg", "ſecret=abcdefg", "token\t=abcdefg"]
    expected = [
        [("assign", 12, 36), ("hex", 12, 36)],
        [],
        [("access", 0, 20)],
        [],
        [("assign", 7, 13)],
        [],
        [],
        [],
        [],
    ]
    assert (
        find_secret_spans(spark, untrained_scanner, texts)
        == expected
        == list(map(fixed_spans, texts))
    )


def test_detects_unseen_keys_and_ignores_identifiers(spark, scanner):
    rng = random.Random(99)
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in KEY_ALPHABETS
        for _ in range(100)
    ]
    actual = find_secret_spans(spark, scanner, [f"é ({key})" for key in keys])
    assert (
        np.mean([(3, 35) in [span[1:] for span in spans] for spans in actual]) >= 0.95
    )
    assert find_secret_spans(spark, scanner, IDENTIFIERS) == [[]] * len(IDENTIFIERS)


def test_training_labels_determine_random_classification(spark):
    samples = [
        ("ab" * 10, True),
        ("cd" * 10, False),
        (None, True),
        ("ab" * 10, None),
        ("é é", False),
    ] * 20
    scanner = fit_secret_scanner(
        create_local_df(spark, samples, "value string, is_random boolean")
    )
    assert find_secret_spans(spark, scanner, ["ab" * 9, "cd" * 9]) == [
        [("random", 0, 18)],
        [],
    ]


def test_edge_case_and_long_texts(spark, scanner):
    long_prefix = "é word " * 200_000
    actual = find_secret_spans(
        spark,
        scanner,
        [*EDGE_CASE_TEXTS, long_prefix + RANDOM, RANDOM[:12], RANDOM[12:]],
    )
    assert actual == [[]] * len(EDGE_CASE_TEXTS) + [
        [("random", len(long_prefix), len(long_prefix) + len(RANDOM))],
        [],
        [],
    ]


def test_redaction_changes_only_the_secrets(spark, scanner):
    rows = [
        (1, f"é token='{HEX}' and {RANDOM}."),
        (None, ACCESS),
        (None, ACCESS),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    result = scanner.redact(with_conflicting_columns(documents(spark, rows)), "#")
    assert_same_rows(
        result.select("doc_id", "text"),
        [(1, "é token='#' and #."), (None, "#"), (None, "#"), *rows[3:]],
    )
    assert_conflicting_columns_preserved(result)


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        fit_secret_scanner(generate_labelled_samples(empty_df, per_label=100))
        .scan(empty_df)
        .count()
        == 0
    )


def test_query(spark, medium_dir):
    results_by_doc = {
        row[0]: row[1:] for row in collect_rows(queries.secret_spans(spark, medium_dir))
    }
    for doc_id, text in read_parquet_rows(medium_dir, "documents", "doc_id", "text"):
        spans = fixed_spans(text, group=0)
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert results_by_doc[doc_id][:4] == (*counts, digest(",".join(expected_spans)))
        actual_spans = results_by_doc[doc_id][4].split(",")
        assert [
            span for span in actual_spans if span and not span.startswith("random")
        ] == expected_spans
        for _, start, end in (
            span.split(":") for span in actual_spans if span.startswith("random")
        ):
            assert re.search(
                "[0-9]", text[int(start) : int(end)]
            ), "a word of the corpus was taken for a key"
    assert any(row[0] for row in results_by_doc.values())


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    rows = [(1, f'é ToKeN = "{HEX}"'), (2, "passwd=abcde apikey:abcdef"), (3, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (1, 1, 0, 1, "assign:2:35,hex:11:35"),
        (2, 1, 0, 0, "assign:13:26"),
        (3, 0, 0, 0, ""),
    ]
    result = queries.secret_spans(spark, str(tmp_path))
    assert_same_rows(
        result, [(*counts, digest(spans), spans) for *counts, spans in expected]
    )


def fit_reference_model(values: list[str]):
    """Fit a character bigram model interpolated with character-class bigrams and return its log-likelihood function."""

    def get_char_class(character: str) -> str:
        return next(
            (members for members in CHARACTER_CLASSES if character in members), "start"
        )

    char_bigrams = Counter(pair for value in values for pair in pairwise(f" {value}"))
    class_bigrams = Counter(
        (get_char_class(prev_char), get_char_class(next_char))
        for prev_char, next_char in char_bigrams.elements()
    )
    context_counts = Counter(
        context for context, _ in [*char_bigrams.elements(), *class_bigrams.elements()]
    )

    def compute_transition_prob(prev_char: str, next_char: str) -> float:
        prev_class = get_char_class(prev_char)
        next_class = get_char_class(next_char)
        class_prob = (
            (class_bigrams[prev_class, next_class] + 1)
            / (context_counts[prev_class] + len(CHARACTER_CLASSES))
            / len(next_class)
        )
        return 0.2 * class_prob + 0.8 * (
            char_bigrams[prev_char, next_char] + class_prob
        ) / (context_counts[prev_char] + 1)

    return lambda value: sum(
        math.log(compute_transition_prob(*pair)) for pair in pairwise(f" {value}")
    )


def test_random_spans_match_reference_likelihood_ratio(spark):
    samples = collect_rows(
        generate_labelled_samples(documents(spark, []), per_label=400)
    )
    training_samples = samples[:400]
    rng = random.Random(2)
    random_model, ordinary_model = (
        fit_reference_model(
            [value for value, is_random in training_samples if is_random == label]
        )
        for label in (True, False)
    )
    # Concatenate keys and identifiers so that many candidates score near the thresholds.
    parts = [
        value[: rng.randrange(4, 25)] + rng.choice(["", "", " ", "é"])
        for value, _ in samples[400:]
    ]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(200)]
    expected = []
    for text in texts:
        covered_offsets = {
            offset
            for _, start, end in fixed_spans(text)
            for offset in range(start, end)
        }
        candidates = [
            match
            for match in re.finditer("[A-Za-z0-9+/_-]{16,}", text)
            if re.search("[A-Za-z]", match[0])
        ]
        likely_secrets = [
            match
            for match in candidates
            if random_model(match[0]) - ordinary_model(match[0])
            >= max(12, 0.4 * len(match[0]))
        ]
        expected.append(
            [
                ("random", *match.span())
                for match in likely_secrets
                if not covered_offsets.issuperset(range(*match.span()))
            ]
        )
    trained_scanner = fit_secret_scanner(
        create_local_df(spark, training_samples, "value string, is_random boolean")
    )
    assert [
        [span for span in spans if span[0] == "random"]
        for spans in find_secret_spans(spark, trained_scanner, texts)
    ] == expected
    assert sum(map(len, expected)) > 100


def test_scan_preserves_duplicate_rows_and_conflicting_columns(spark, scanner):
    rows = [(1, RANDOM), (1, RANDOM), (None, None)]
    result = scanner.scan(with_conflicting_columns(documents(spark, rows), "secrets"))
    expected = [(1, RANDOM, ["random"]), (1, RANDOM, ["random"]), (None, None, [])]
    assert_same_rows(result.select("doc_id", "text", "secrets.kind"), expected)
    assert_conflicting_columns_preserved(result)
