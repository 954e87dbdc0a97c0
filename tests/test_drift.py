"""Test daily drift between the feed and the stored reviews. The hand-written feed records are synthetic."""

from collections import Counter, defaultdict
from datetime import date
from math import log2

from platewise.corpus import Corpus
from platewise.jobs.loading import QUARANTINE
from platewise.jobs.monitoring import DRIFT, monitor_drift
from platewise.plans.loading import monitor_feed_drift
from tests import brute_force, samples
from tests.support import (
    assert_same_rows,
    append_input_files,
    collect_rows,
    run_sql,
    stop_before_publishing,
    read_table_rows,
    utc,
)


def load_observations(input_dir: str) -> dict[int, list[tuple[str, str]]]:
    """Return the (signal, category) pairs for each review, including out-of-vocabulary terms."""
    observations = defaultdict(list)
    for row in run_sql(input_dir, "stream_annotate_reviews").to_pylist():
        labels = (
            row["true_label"] or "unrated",
            row["valence_label"],
            row["polarity_label"],
        )
        observations[row["review_id"]] += zip(("stars", "valence", "polarity"), labels)
    for review_id, food, *_ in collect_rows(run_sql(input_dir, "tag_food_mentions")):
        observations[review_id].append(("foods", food))
    for review_id, term, _, n in collect_rows(run_sql(input_dir, "ngram_counts")):
        observations[review_id] += [("terms", term)] * n
    return observations


def jensen_shannon_divergence(p_counts: Counter, q_counts: Counter) -> float | None:
    def entropy(probabilities: list[float]) -> float:
        return -sum(
            probability * log2(probability)
            for probability in probabilities
            if probability
        )

    if not p_counts or not q_counts:
        return None
    p, q = (
        [counts[category] / counts.total() for category in p_counts | q_counts]
        for counts in (p_counts, q_counts)
    )
    return entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2


def test_drift_matches_python_reference(spark, data_dir, tmp_path):
    records = brute_force.get_valid_feed_records(
        read_table_rows(data_dir, "review_feed")
    )
    tables = {
        name: read_table_rows(data_dir, name)
        for name in [*samples.WORD_LISTS, *samples.ROWS_BY_TABLE]
    }
    feed_observations = load_observations(
        append_input_files(
            tmp_path, **tables | {"reviews": [review for _, review in records]}
        )
    )
    vocabulary = set(run_sql(data_dir, "top_vocabulary")["term"].to_pylist())

    def count_categories(reviews: list[list[tuple]]) -> dict[str, Counter]:
        counts = defaultdict(Counter)
        for signal, category in (pair for review in reviews for pair in review):
            counts[signal][
                category if signal != "terms" or category in vocabulary else "(other)"
            ] += 1
        return counts

    baseline = count_categories(load_observations(data_dir).values())
    expected = []
    for day in {received_at.date() for received_at, _ in records}:
        daily = count_categories(
            [
                feed_observations[review[0]]
                for received_at, review in records
                if received_at.date() == day
            ]
        )
        for signal, baseline_counts in baseline.items():
            day_counts, divergence = daily[signal], jensen_shannon_divergence(
                baseline_counts, daily[signal]
            )
            expected += [
                (
                    day,
                    signal,
                    category,
                    baseline_counts[category],
                    day_counts[category],
                    divergence,
                )
                for category in baseline_counts | day_counts
            ]
    assert_same_rows(monitor_feed_drift(spark, data_dir), expected)


def test_reruns_reuse_baseline_and_overwrite_only_processed_days(
    spark, sample, tmp_path
):
    def get_daily_rating_counts(output) -> list[tuple]:
        return collect_rows(
            output.read(DRIFT)
            .where("signal = 'stars' AND n_day > 0")
            .select("received_day", "n_day")
        )

    initial_rows = collect_rows(monitor_drift(sample, tmp_path / "out").read(DRIFT))
    records_without_text = [(7, utc("2025-01-11T23:59:59"), '{"restaurant": "Fir"}')]
    input_dir = append_input_files(
        tmp_path / "in",
        review_feed=[*samples.FEED[3:], *records_without_text],
        **samples.WORD_LISTS
    )
    with stop_before_publishing():
        monitor_drift(Corpus(spark, input_dir), tmp_path / "out")
    output = monitor_drift(
        Corpus(spark, input_dir), tmp_path / "out", since=date(2025, 1, 11)
    )
    assert_same_rows(
        output.read(DRIFT).where("received_day = '2025-01-10'"), initial_rows
    )
    null_divergence_df = (
        output.read(DRIFT)
        .where("divergence IS NULL")
        .select("received_day", "signal")
        .distinct()
    )
    assert_same_rows(
        null_divergence_df, [(date(2025, 1, 11), "foods"), (date(2025, 1, 11), "terms")]
    )

    output = monitor_drift(Corpus(spark, input_dir), tmp_path / "out")
    assert_same_rows(
        get_daily_rating_counts(output),
        [(date(2025, 1, 10), 1), (date(2025, 1, 11), 1)],
    )
    expected_quarantine = [
        (4, "bad_rating", samples.FEED[4][2]),
        (5, "malformed", samples.FEED[5][2]),
        (6, "malformed", None),
    ]
    assert_same_rows(output.read(QUARANTINE).drop("received_at"), expected_quarantine)
