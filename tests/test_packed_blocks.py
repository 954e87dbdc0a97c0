"""Test that large fits limit Arrow batches to a few MB regardless of partition size. The reviews are synthetic."""

import numpy as np
import pytest

from platewise.operators import classifier, softmax
from platewise.plans.catalog import QUERIES
from tests import samples
from tests.support import assert_same_rows, append_input_files, collect_rows

MAX_BATCH_BYTES = 10 << 20
TRAINING_JOBS = [
    "blend_sensitivity",
    "recommend_with_starter_lists",
    "compare_models_paired",
]


@pytest.fixture(scope="module")
def wordy_dir(tmp_path_factory):
    sentences = [
        "The pot pie was BAD, not good!",
        "Kale and pie at the café.",
        "Very good pot pies, great.",
    ]
    prefix = "Four friends walked downtown, waited twenty minutes, took window seats, ordered dinner, paid cash."
    reviews = [
        (i, f"Diner {i % 7}", 1 + i % 3 * 2, f"{prefix} {sentences[i % 3]}")
        for i in range(600)
    ]
    return append_input_files(
        tmp_path_factory.mktemp("wordy"),
        **samples.WORD_LISTS,
        **samples.ROWS_BY_TABLE | {"reviews": reviews},
    )


@pytest.mark.parametrize(
    "sizes",
    [[1], [2501], [1] * 1000, [128] * 3, [3, 500, 1, 127, 128, 129, 2501, 40, 40]],
)
def test_blocks_preserve_row_boundaries_and_exceed_limit_by_at_most_one_row(sizes):
    row_offsets, entry_offsets = softmax._compute_block_bounds(np.array(sizes))
    blocks = [sizes[start:end] for start, end in zip(row_offsets, row_offsets[1:])]
    assert sum(blocks, []) == sizes
    assert entry_offsets.tolist() == [sum(sizes[:offset]) for offset in row_offsets]
    assert all(
        block and sum(block[:-1]) < softmax.ENTRIES_PER_BLOCK for block in blocks
    )


@pytest.mark.parametrize("name", TRAINING_JOBS)
def test_full_batch_of_blocks_fits_size_limit_without_changing_results(
    spark, wordy_dir, monkeypatch, name
):
    expected = collect_rows(QUERIES[name](spark, wordy_dir))
    original_summed = softmax._summed
    block_tables = []
    monkeypatch.setattr(classifier, "MAX_CACHED_ROWS", 0)
    monkeypatch.setattr(
        softmax,
        "_summed",
        lambda *args: block_tables.append(args[0].toArrow()) or original_summed(*args),
    )
    assert expected
    assert_same_rows(QUERIES[name](spark, wordy_dir), expected)
    records_per_batch = int(
        spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    assert (
        max(blocks.nbytes / len(blocks) for blocks in block_tables) * records_per_batch
        <= MAX_BATCH_BYTES
    )
