import random

import pytest

from platewise.llm import blocks
from platewise.llm.blocks import KEY_BYTES, Routes
from platewise.llm.jaccard import JaccardJoin
from platewise.llm.substrings import remove_repeated_passages
from platewise.llm.texts import CHUNK_BYTES
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, mutate_words, documents, generate_words
from tests.support import assert_same_rows, collect_rows

BYTES_PER_WORD = 6


@pytest.fixture
def rows(monkeypatch):
    """Build near-duplicate, unrelated and edge-case texts, and force the relay routing used for very large corpora."""
    monkeypatch.setattr(blocks, "MAX_DIRECT_BUCKETS", 1)
    rng = random.Random(3)
    passage = generate_words(rng, 90)
    texts = [mutate_words(rng, passage, rng.randrange(5)) for _ in range(40)]
    texts += [generate_words(rng, rng.randrange(200)) for _ in range(80)]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS * 2]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, " ".join(passage))]


@pytest.mark.parametrize("text_bytes", [10**power for power in range(9, 16)])
def test_routing_avoids_small_messages_at_any_corpus_size(text_bytes):
    num_buckets = text_bytes // BYTES_PER_WORD * KEY_BYTES // CHUNK_BYTES
    routes = Routes.to(num_buckets)
    assert num_buckets <= routes.buckets < 1.01 * num_buckets
    assert CHUNK_BYTES / BYTES_PER_WORD / max(routes) >= 20


def test_substring_dedup_with_relays_matches_brute_force(spark, rows):
    result = collect_rows(
        remove_repeated_passages(documents(spark, rows), block_bytes=2000)
    )
    actual = [
        (doc_id, n_words, n_removed, " ".join(brute_force.words(text)))
        for doc_id, text, n_words, n_removed, _ in result
    ]
    assert_same_rows(actual, brute_force.deduplicate_substrings(rows, 13))


def test_connected_components_with_relays_match_brute_force(spark, rows):
    assert_same_rows(
        JaccardJoin(block_bytes=2000).components(documents(spark, rows)),
        brute_force.components(rows),
    )
