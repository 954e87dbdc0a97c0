"""Star labels, and stratified splits, folds and samples of the labelled reviews.

Each split is defined by a few cutoffs per label, computed with `find_keys_at_ranks`. Applying it is a per-row
comparison, so it needs no sort or shuffle and does not depend on the reviews' storage order.
"""

from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, least, lit, row_number, when, xxhash64

from platewise.functions.arrays import nested_literal
from platewise.functions.labels import LABELS, rating_label
from platewise.operators.ordering import KeyRange, find_keys_at_ranks

TRAIN, TEST, UNRATED = "train", "test", "unrated"
SEED = 42
FOLDS = 5


def with_true_label(reviews: DataFrame) -> DataFrame:
    """Add `true_label`, derived from the star rating; null for an unrated review."""
    return reviews.withColumn("true_label", rating_label(col("rating")))


def filter_labelled(reviews: DataFrame) -> DataFrame:
    """Return the reviews with a non-null `true_label`."""
    return reviews.where(col("true_label").isNotNull())


def split_column(
    reviews: DataFrame, test_fraction: float = 0.25, seed: int = SEED
) -> Column:
    """Return an expression over `review_id` and `true_label` that assigns each row to train, test or unrated.

    Exactly `test_fraction` of the labelled reviews, rounded up, are randomly assigned to the test set.
    """

    def get_cutoff_ranks(ranges: dict[str, KeyRange]) -> dict[str, list[int]]:
        sizes = {label: ranges[label].size for label in LABELS if label in ranges}
        return {
            label: [quota]
            for label, quota in apportion(
                ceil(sum(sizes.values()) * test_fraction), sizes
            ).items()
        }

    cutoff = _lookup_label_cutoffs(
        find_keys_at_ranks(
            filter_labelled(reviews), "true_label", _random_key(seed), get_cutoff_ranks
        )
    )[0]
    return (
        when(col("true_label").isNull(), UNRATED)
        .when(_random_key(seed) <= cutoff, TEST)
        .otherwise(TRAIN)
    )


def fold_column(reviews: DataFrame, num_folds: int = FOLDS) -> Column:
    """Return an expression over `review_id` and `true_label` for the one-based fold number; null if unrated.

    Assignment is deterministic: each label's reviews are split into contiguous folds in `review_id` order.
    """

    def get_cutoff_ranks(ranges: dict[str, KeyRange]) -> dict[str, list[int]]:
        sizes = {
            label: ranges[label].size
            for label in sorted(ranges, key=lambda label: ranges[label].low)
        }
        return {
            label: list(accumulate(quotas))
            for label, quotas in allocate_round_robin(sizes, num_folds).items()
        }

    cutoffs = _lookup_label_cutoffs(
        find_keys_at_ranks(
            filter_labelled(reviews), "true_label", col("review_id"), get_cutoff_ranks
        )
    )
    return coalesce(
        *(
            when(col("review_id") <= cutoffs[index], index + 1)
            for index in range(num_folds)
        )
    )


def sample_per_label(reviews: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Randomly sample exactly `size` reviews per label, or all of them if the label has fewer.

    `sample_no` numbers each label's rows by id, and `stands_for` is the sampling weight (reviews per sampled row).
    """
    totals: dict[str, int] = {}

    def get_cutoff_ranks(ranges: dict[str, KeyRange]) -> dict[str, list[int]]:
        totals.update({label: key_range.size for label, key_range in ranges.items()})
        return {label: [min(size, total)] for label, total in totals.items()}

    cutoff = _lookup_label_cutoffs(
        find_keys_at_ranks(
            filter_labelled(reviews), "true_label", _random_key(seed), get_cutoff_ranks
        )
    )[0]
    total = nested_literal(totals, "map<string,bigint>")[col("true_label")]
    return reviews.where(_random_key(seed) <= cutoff).withColumns(
        {
            "sample_no": row_number().over(
                Window.partitionBy("true_label").orderBy("review_id")
            ),
            "stands_for": total / least(total, lit(size)),
        }
    )


def apportion(total_quota: int, sizes: dict[str, int]) -> dict[str, int]:
    """Allocate `total_quota` in proportion to `sizes` by the largest remainder method; ties go to the earlier entry."""
    total_size = sum(sizes.values())
    quotas = {name: total_quota * size // total_size for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: -(total_quota * sizes[name] % total_size)
    )
    rounded_up = by_remainder[: total_quota - sum(quotas.values())]
    return {name: quota + (name in rounded_up) for name, quota in quotas.items()}


def allocate_round_robin(
    sizes: dict[str, int], num_buckets: int
) -> dict[str, list[int]]:
    """Return each group's item count per bucket when items are assigned round-robin, one group after another."""
    spans = {
        name: range(end - sizes[name], end)
        for name, end in zip(sizes, accumulate(sizes.values()))
    }
    return {
        name: [
            len(span[(bucket - span.start) % num_buckets :: num_buckets])
            for bucket in range(num_buckets)
        ]
        for name, span in spans.items()
    }


def _random_key(seed: int) -> Column:
    """Return a seeded pseudorandom key per review. The hash is one-to-one on a single bigint, so keys never collide."""
    return xxhash64(lit(seed), "review_id")


def _lookup_label_cutoffs(cutoffs: dict[str, list[int | None]]) -> Column:
    return nested_literal(cutoffs, "map<string,array<bigint>>")[col("true_label")]
