import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest

from platewise.llm import queries, tables
from platewise.llm.components import find_connected_components
from platewise.llm.jaccard import (
    BAND_KEY,
    JaccardJoin,
    _build_adjacent_tiles,
    bitmap_signatures,
)
from platewise.placement import BROADCAST_SETTING, Workspace, create_local_df
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    mutate_words,
    documents,
    generate_words,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows():
    """Return near-duplicates around the threshold, exact duplicates, increasing prefixes of a text, and edge cases."""
    rng = random.Random(5)
    base = generate_words(rng, 90)
    prefix_source = generate_words(rng, 200)
    long_doc = generate_words(rng, 30_000)
    texts = [mutate_words(rng, base, rng.randrange(5)) for _ in range(120)]
    texts += [prefix_source[:size] for size in range(5, 200, 7)] + [
        long_doc,
        mutate_words(rng, long_doc, 300),
    ]
    texts += [generate_words(rng, rng.randrange(30), 3) for _ in range(40)]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["ONE", "\tOne\n", "É", "é"]
    )
    rng.shuffle(texts)
    return [*enumerate(texts, -20), (None, " ".join(base))]


@pytest.mark.parametrize(
    "join, limits",
    [
        (JaccardJoin(), {}),
        (JaccardJoin(tile_shingles=6000, block_bytes=5000), {BROADCAST_SETTING: 2}),
    ],
    ids=["small corpus", "as if it were huge"],
)
def test_components_match_reference(spark, settings, monkeypatch, rows, join, limits):
    monkeypatch.setattr(tables, "LARGEST_GROUPS", 2)
    input_rows = rows + rows[:5]
    with settings(limits):
        result_df = join.components(
            with_conflicting_columns(
                documents(spark, input_rows), "component_id", "digest"
            )
        )
    assert_same_rows(result_df, brute_force.components(input_rows))


@pytest.mark.parametrize("length, percent", [(5, 80), (2, 50)])
def test_finds_each_similar_pair_of_distinct_sets_once(spark, rows, length, percent):
    members_df, pairs_df = JaccardJoin(length, percent, tile_shingles=6000).links(
        documents(spark, rows)
    )
    first_ids, expected = {}, []
    for doc_id, text in rows:
        shingles = brute_force.get_shingles(text, length)
        expected.append(
            (
                doc_id,
                len(shingles),
                (
                    first_ids.setdefault(shingles, doc_id)
                    if shingles and doc_id is not None
                    else doc_id
                ),
            )
        )
    assert_same_rows(members_df, expected)
    distinct_rows = [row for row in rows if row[0] in first_ids.values()]
    assert_same_rows(
        pairs_df, brute_force.find_similar_pairs(distinct_rows, length, percent)
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "a b c d e f g h i"),
        (3, "k l m n o p q"),
        (4, "k l m n o p q r"),
    ]
    assert_same_rows(
        JaccardJoin().components(documents(spark, rows)),
        [(1, 4, 1), (2, 5, 1), (3, 3, 3), (4, 4, 4)],
    )


def make_templated_documents(suffix_lengths: list[int]) -> list[tuple]:
    """Build documents from a shared 88-word template, each followed by the given number of unique words."""
    template = [f"t{i}" for i in range(88)]
    docs = (
        [*template, *(f"p{doc_id}w{i}" for i in range(length))]
        for doc_id, length in enumerate(suffix_lengths)
    )
    return list(enumerate(map(" ".join, docs)))


def test_templated_documents_just_below_threshold_produce_no_candidates(spark):
    docs = make_templated_documents([11] * 500)
    assert brute_force.find_similar_pairs(
        docs[:2], 5, 79
    ) and not brute_force.find_similar_pairs(docs[:2], 5, 80)
    *_, assignments_df = JaccardJoin()._prepare(
        documents(spark, docs), Workspace(spark)
    )
    assert assignments_df.isEmpty()


def test_finds_matches_for_short_suffixes_among_many_templated_documents(spark):
    docs = make_templated_documents([*range(11, 24)] * 12 + [10, 9, 8])
    join = JaccardJoin(tile_shingles=6000)
    expected = brute_force.components(docs)
    assert 1 < len({component for *_, component in expected}) < len(docs)
    assert_same_rows(join.components(documents(spark, docs)), expected)
    assert_same_rows(
        join.links(documents(spark, docs)).pairs,
        brute_force.find_similar_pairs(docs, 5, 80),
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of shingle sets in each tile compared during the test."""
    sizes, original_compare = [], JaccardJoin._compare

    def compare_spy(join, tiles_df, *args, **kwargs):
        sizes.extend(
            row["count"]
            for row in tiles_df.groupBy(*BAND_KEY, "low", "high").count().collect()
        )
        return original_compare(join, tiles_df, *args, **kwargs)

    monkeypatch.setattr(JaccardJoin, "_compare", compare_spy)
    return sizes


def make_overlapping_documents(count: int) -> list[tuple]:
    """Build six-paragraph documents in which each paragraph is shared by about twelve documents."""
    rng = random.Random(count)
    paragraphs = [" ".join(generate_words(rng, 30)) for _ in range(count // 2)]
    return [(doc_id, " ".join(rng.sample(paragraphs, 6))) for doc_id in range(count)]


def test_cost_scales_linearly_for_documents_with_shared_paragraphs(spark, tile_sizes):
    total_tile_sizes = []
    for count in (1000, 3000):
        components_df = JaccardJoin(tile_shingles=50_000).components(
            documents(spark, make_overlapping_documents(count))
        )
        assert (
            components_df.where("doc_id != component_id").isEmpty()
            and max(tile_sizes) < 100
        )
        total_tile_sizes.append(sum(tile_sizes))
        tile_sizes.clear()
    assert total_tile_sizes[1] < 3.3 * total_tile_sizes[0] < 15_000


def test_large_cluster_of_short_near_duplicates_is_split_into_small_tiles(
    spark, tile_sizes
):
    docs = make_templated_documents([1] * 1500)
    assert_same_rows(
        JaccardJoin().components(documents(spark, docs)),
        [(doc_id, 85, 0) for doc_id, _ in docs],
    )
    assert max(tile_sizes) < 200 and sum(tile_sizes) <= 2 * len(docs)


def test_shingle_sets_are_shuffled_once_with_broadcast_disabled(
    spark, settings, capsys
):
    join = JaccardJoin()
    with Workspace(spark) as workspace:
        profiles, _, assignments_df = join._prepare(
            documents(spark, make_templated_documents([1, 1, 40])), workspace
        )
        with settings(
            {"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_SETTING: 0}
        ):
            pairs_df = join._compare(
                _build_adjacent_tiles(assignments_df), profiles, every_pair=True
            )
            pairs_df.explain("formatted")
            exchange_inputs = re.findall(
                r"\) Exchange\nInput .*", capsys.readouterr().out
            )
            assert (
                sum(
                    bool(re.search(r"\bshingles#", columns))
                    for columns in exchange_inputs
                )
                == 1
            )
            assert_same_rows(pairs_df, [(0, 1, 84, 86)])


def test_empty_table(spark):
    assert JaccardJoin().components(documents(spark, [])).count() == 0


def test_bitmap_distance_is_close_lower_bound_on_symmetric_difference():
    rng = np.random.default_rng(0)
    universe = rng.integers(0, 2**64, 220, np.uint64)
    sets = [np.sort(rng.choice(universe, 200, replace=False)) for _ in range(20)]
    for (a, bits_a), (b, bits_b) in combinations(zip(sets, bitmap_signatures(sets)), 2):
        assert (
            0.6 * len(np.setxor1d(a, b))
            <= np.bitwise_count(bits_a ^ bits_b).sum()
            <= len(np.setxor1d(a, b))
        )


def test_connected_components_of_path_and_star_graphs(spark):
    shuffled = random.Random(1).sample(range(300), 300)
    edges = [
        *pairwise(shuffled),
        *pairwise(range(300, 500)),
        *((999, leaf) for leaf in range(500, 700)),
        (7000, 7000),
    ]
    expected = [
        (node, root) for node, root in brute_force.roots(edges).items() if node != root
    ]
    assert_same_rows(
        find_connected_components(create_local_df(spark, edges, "a long, b long")),
        expected,
    )


def test_query_matches_reference(spark, medium_dir):
    expected = brute_force.components(
        read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert any(doc_id != component for doc_id, _, component in expected)
    assert_same_rows(queries.jaccard_components(spark, medium_dir), expected)
