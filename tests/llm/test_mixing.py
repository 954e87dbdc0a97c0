import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from platewise.llm import queries
from platewise.llm.mixing import Mixer, permute_index
from platewise.placement import BROADCAST_SETTING, create_local_df
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    recorded_plans,
    collect_rows,
)


def mix(
    spark,
    mixer: Mixer,
    rows: list[tuple],
    weights: list[tuple],
    num_partitions: int = 3,
):
    docs = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, own string, text string"),
        "key",
        "origin",
    )
    docs = (
        docs.drop("source")
        .withColumnRenamed("own", "source")
        .repartition(num_partitions)
    )
    return mixer.mix(
        docs, create_local_df(spark, weights, "source string, weight double")
    )


def compute_expected_targets(
    rows: list[tuple], weights: dict, scale: float, max_epochs: float
) -> dict[str, tuple[int, float]]:
    """Return each source's size and target in words, iteratively redistributing any excess over the epoch cap."""
    sizes, capped_targets = Counter(), {}
    for _, source, text in rows:
        sizes[source] += len(brute_force.words(text))
    while True:
        uncapped_weights = {
            source: weights.get(source, 0)
            for source in sizes
            if source not in capped_targets
        }
        remaining_budget = scale * sizes.total() - sum(capped_targets.values())
        targets = {
            source: weight
            and remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return {
                source: (sizes[source], float(target))
                for source, target in (targets | capped_targets).items()
            }
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def rows():
    """Build a skewed corpus: one source has half the words, while others are small, unnamed, empty or unweighted."""
    rng = random.Random(3)
    sources = ["web"] * 8 + ["books"] * 3 + ["code", "", None, "unweighted", "spam"]
    texts = [
        (rng.choice(sources), " ".join(generate_words(rng, rng.randrange(60))))
        for _ in range(300)
    ]
    texts += [
        ("books", "\n".join(generate_words(rng, 900))),
        ("blank", " "),
        ("tiny", "a b c"),
    ]
    return [
        (doc_id, *fields)
        for doc_id, fields in enumerate(
            [*texts, *(("code", text) for text in EDGE_CASE_TEXTS)], -5
        )
    ]


WEIGHTS = {
    "web": 3.0,
    "books": 2.5,
    "code": 9.0,
    "": 0.25,
    None: 0.5,
    "blank": 1.0,
    "tiny": 1.0,
    "absent": 4.0,
}
MIXER = Mixer(scale=1.2, max_epochs=3, block_words=16, blocks_per_shard=50)


def test_blocks_contain_expected_words_and_sources_meet_targets(spark, settings, rows):
    weights = [
        *WEIGHTS.items(),
        ("spam", -1.0),
        ("spam", float("nan")),
        ("unweighted", None),
    ]
    result = mix(spark, MIXER, rows, weights)
    targets = compute_expected_targets(rows, WEIGHTS, 1.2, 3)
    blocks = result.blocks.collect()
    words = {doc_id: brute_force.words(text) for doc_id, _, text in rows}
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(i, 50) for i in range(len(blocks))
    ]

    usage_counts = Counter()
    expected_texts = []
    sampled_by_source = Counter()
    for block in blocks:
        assert [span.offset for span in block.spans] == [
            0,
            *np.cumsum([span.length for span in block.spans])[:-1],
        ]
        assert sum(span.length for span in block.spans) == block.n_words <= 16
        usage_counts.update(
            (span.doc_id, span.start + i)
            for span in block.spans
            for i in range(span.length)
        )
        span_texts = (
            " ".join(words[span.doc_id][span.start :][: span.length])
            for span in block.spans
        )
        expected_texts.append((block.shard, block.slot, "\n".join(span_texts)))
        sampled_by_source[block.source] += block.n_words
    assert_same_rows(result.texts, expected_texts)
    assert (
        max(
            Counter(
                (block.source, block.epoch) for block in blocks if block.n_words < 16
            ).values()
        )
        == 1
    )
    for source, (size, target) in targets.items():
        counts = {
            usage_counts[row[0], i]
            for row in rows
            if row[1] == source
            for i in range(len(words[row[0]]))
        }
        assert abs(sampled_by_source[source] - target) <= 0.5 and all(
            abs(count - target / size) < 1 for count in counts
        )

    sampled_by_doc = Counter(doc_id for doc_id, _ in usage_counts.elements())
    expected = [
        (doc_id, source, len(words[doc_id]), *targets[source], sampled_by_doc[doc_id])
        for doc_id, source, _ in rows
    ]
    assert_same_rows(result.documents, expected)
    no_broadcast_conf = {
        BROADCAST_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 3,
    }
    with settings(no_broadcast_conf):
        assert sorted(
            mix(spark, MIXER, rows[::-1], weights, 7).blocks.collect()
        ) == sorted(blocks)


def test_source_counts_per_shard_have_multinomial_variance(spark):
    rows = [(doc_id, "ab"[doc_id % 2], "w " * 100) for doc_id in range(400)]
    blocks = mix(
        spark, Mixer(1.0, 2, 1, 100), rows, [("a", 1.0), ("a", 2.0), ("b", 1.0)]
    ).blocks
    sampled_pdf = (
        blocks.where("source = 'b'").select("shard", "slot", "block").toPandas()
    )
    counts = np.bincount(sampled_pdf.shard)
    assert (counts.sum(), len(counts)) == (
        10_000,
        400,
    ) and counts.var() == pytest.approx(100 * 0.25 * 0.75, rel=0.25)
    assert abs(
        sampled_pdf.shard.corr(sampled_pdf.block)
    ) < 0.05 and sampled_pdf.slot.mean() == pytest.approx(49.5, abs=1.5)


def test_permutations_are_bijective_for_any_size_and_differ_by_key(spark):
    cases = spark.range(1, 70).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS index"
    )
    permuted_df = cases.select(
        "size", *(permute_index(col("index"), col("size"), lit(key)) for key in (1, 2))
    )
    by_size = defaultdict(list)
    for size, *indices in collect_rows(permuted_df):
        by_size[size].append(indices)
    assert all(
        sorted(permutation) == list(range(size))
        for size, indices in by_size.items()
        for permutation in zip(*indices)
    )
    assert sum(first == second for first, second in by_size[69]) < 7


def test_duplicate_rows_and_null_ids_are_separate_documents(spark):
    rows = [(1, "a", "one two")] * 40 + [(None, "a", "three"), (None, None, None)]
    documents = mix(spark, Mixer(scale=5, block_words=3), rows, [("a", 1.0)]).documents
    expected = [(1, "a", 2, 81, 162.0, 4)] * 40 + [
        (None, "a", 1, 81, 162.0, 2),
        (None, None, 0, 0, 0.0, 0),
    ]
    assert_same_rows(documents, expected)


def test_empty_table(spark):
    assert [df.count() for df in mix(spark, MIXER, [], [("a", 1.0)])] == [0, 0, 0]


def test_query_uses_no_python_udfs_and_tokenizes_each_text_once(spark, medium_dir):
    rows = read_parquet_rows(medium_dir, "documents", "doc_id", "source", "text")
    weights = {
        source: (3, 1, 2)[i % 3]
        for i, source in enumerate(sorted({row[1] for row in rows}))
    }
    targets = compute_expected_targets(rows, weights, 1.5, 2)
    source_by_doc = {doc_id: source for doc_id, source, _ in rows}
    with recorded_plans() as plans:
        result = queries.mixed_documents(spark, medium_dir)
    plan = "".join([*plans, get_physical_plan(result)])
    assert (
        "Python" not in plan
        and "Arrow" not in plan
        and plan.count("regexp_extract_all") == 1
    )
    expected = [
        (doc_id, len(brute_force.words(text)), *targets[source])
        for doc_id, source, text in rows
    ]
    assert_same_rows(result.drop("taken"), expected)
    sampled_by_source = Counter()
    for doc_id, size, num_sampled in collect_rows(
        result.select("doc_id", "size", "taken")
    ):
        assert 0 <= num_sampled <= 2 * size
        sampled_by_source[source_by_doc[doc_id]] += num_sampled
    assert all(
        abs(sampled_by_source[source] - target) <= 0.5
        for source, (_, target) in targets.items()
    )
