"""All conversations in these tests are synthetic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from platewise.llm import queries, trie
from platewise.llm.trie import prefix_trie
from platewise.placement import BROADCAST_SETTING, create_local_df
from tests.llm import brute_force
from tests.llm.support import digest, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_turns_df(spark, conversations: dict[int, list[tuple]]):
    rows = [
        (conv_id, 3 * turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    return create_local_df(spark, rows, TURNS_SCHEMA).repartition(3)


def assert_matches_brute_force(spark, conversations: dict[int, list[tuple]]) -> None:
    conv_ids_df = create_local_df(spark, zip(conversations), "conv_id long")
    result = queries.trie_digests(make_turns_df(spark, conversations), conv_ids_df)
    assert_same_rows(result, brute_force.build_trie_nodes(conversations))


def generate_branching_conversations(
    count: int, max_turns: int
) -> dict[int, list[tuple]]:
    """Generate conversations that each extend a prefix of an earlier one. A third are exact duplicates."""
    rng = random.Random(count)
    conversations = [[("user", "hi"), ("assistant", "hello"), ("user", "bye")]]
    for i in range(count):
        suffix = [
            ("user", rng.choice(["a", "bb", "é\U0001f355"]))
            for _ in range(rng.randrange(5))
        ]
        conversations.append(
            (rng.choice(conversations)[: rng.randrange(max_turns)] + suffix)[:max_turns]
            if i % 3
            else conversations[0]
        )
    return dict(
        zip(rng.sample(range(-3000, 30_000), len(conversations)), conversations)
    )


def test_builds_expected_nodes_for_small_example(spark):
    hi = ("user", "hi")
    hello = ("assistant", "hello")
    bye = ("assistant", "bye")
    result = queries.trie_digests(
        make_turns_df(
            spark, {10: [hi, hello], 9: [hi, hello], 4: [hi, bye], 7: [hi], 5: [bye]}
        )
    )
    expected = [
        (4, 0, None, 5, 2, 3, 11, digest("")),
        (4, 1, 4, 4, 2, 2, 11, digest("7")),
        (4, 2, 4, 1, 0, 1, 0, digest("4")),
        (9, 2, 4, 2, 0, 1, 5, digest("9,10")),
        (5, 1, 4, 1, 0, 1, 0, digest("5")),
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("band_turns", "limits"),
    [(30, {}), (4, {BROADCAST_SETTING: 2})],
    ids=["passes", "bands"],
)
def test_multiple_passes_and_bands_match_brute_force(
    spark, settings, monkeypatch, band_turns, limits
):
    monkeypatch.setattr(
        queries, "prefix_trie", lambda *dfs: prefix_trie(*dfs, band_turns)
    )
    nested_prefixes = {
        40_000 + num_turns: [("user", "again")] * num_turns for num_turns in range(10)
    }
    with settings(limits):
        assert_matches_brute_force(
            spark, generate_branching_conversations(600, 9) | nested_prefixes
        )


def test_conversation_longer_than_one_band(spark):
    long_conv = [("user", f"line {turn}") for turn in range(17_000)]
    assert_matches_brute_force(
        spark,
        {
            3: long_conv,
            2: long_conv[:16_384],
            5: [*long_conv[:16_500], ("user", "other")],
            1: long_conv[:2],
        },
    )


def test_duplicate_conversations_do_not_cause_task_skew(spark, monkeypatch):
    stored_dfs, original_store = [], trie.store
    monkeypatch.setattr(
        trie,
        "store",
        lambda df: stored_dfs.append(original_store(df)) or stored_dfs[-1],
    )
    monkeypatch.setattr(trie.Workspace, "__exit__", lambda *_: None)
    turns_df = spark.range(20_000).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "'hi' AS text"
    )
    nodes_df = prefix_trie(turns_df).nodes.drop("ending")
    assert_same_rows(
        nodes_df, [(0, 0, None, 20_000, 1, 1, 39_998), (0, 1, 0, 20_000, 0, 1, 39_998)]
    )
    first_pass_df = next(df for df in stored_dfs if "tallies" in df.columns)
    assert first_pass_df.agg(F.max("n_convs")).first()[0] < 5000


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        (1, 0, "user", None),
        (1, None, None, "first"),
        (2, 5, "user", ""),
        (2, -1, "", "first"),
    ]
    rows += [
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        (5, 0, "a", "bc"),
        (5, 0, "a", "bc"),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (6, 0, "user", "é" * 300_000),
        (7, 0, "user", "é" * 300_000),
        (8, 0, "user", "é" * 300_000 + "!"),
    ]
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is not None, row[1])
    ):
        conversations[conv_id].append((role or "", text or ""))
    del conversations[None]
    turns_df = with_conflicting_columns(
        create_local_df(spark, rows, TURNS_SCHEMA), "step", "path", "position"
    )
    assert_same_rows(
        queries.trie_digests(turns_df), brute_force.build_trie_nodes(conversations)
    )

    tied_df = create_local_df(
        spark,
        [(1, 0, "a", "x"), (1, 0, "b", "y"), (2, 0, "b", "y"), (2, 0, "a", "x")],
        TURNS_SCHEMA,
    )
    assert Counter(collect_rows(prefix_trie(tied_df).nodes.select("n_convs"))) == {
        (2,): 3
    }


def test_empty_table(spark):
    assert queries.trie_digests(create_local_df(spark, [], TURNS_SCHEMA)).count() == 0
