"""Test classifier retraining and promotion. Inline reviews and feed records are synthetic."""

import json

import numpy as np
import pytest

from platewise.corpus import Corpus
from platewise.functions.labels import LABELS
from platewise.jobs import training
from platewise.jobs.loading import QUARANTINE
from platewise.jobs.retraining import (
    CUT_OFF,
    DECISIONS,
    load_version,
    retrain,
    serving_version,
)
from platewise.plans.learning import retrain_and_promote
from platewise.sources.outputs import Output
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


def test_serving_and_candidate_models_match_reference(spark, small_dir):
    stop_words = {word for (word,) in read_table_rows(small_dir, "stop_words")}
    lemmas = dict(read_table_rows(small_dir, "lemmas"))
    feed_records = brute_force.get_valid_feed_records(
        read_table_rows(small_dir, "review_feed")
    )
    holdout = sorted(
        review
        for received_at, review in feed_records
        if received_at >= CUT_OFF and review[2] is not None
    )
    train_reviews = collect_rows(run_sql(small_dir, "merge_review_edits")) + [
        review for received_at, review in feed_records if received_at < CUT_OFF
    ]

    def count_terms(reviews: list[tuple]) -> list:
        return [brute_force.terms(review[3], stop_words, lemmas) for review in reviews]

    def encode_labels(reviews: list[tuple]) -> np.ndarray:
        return np.sign([review[2] - 3 for review in reviews]) + 1

    result = retrain_and_promote(spark, small_dir).toPandas().sort_values("line_id")
    assert list(result.line_id) == [review[0] for review in holdout]
    for role, reviews in (
        ("serving", read_table_rows(small_dir, "reviews")),
        ("candidate", train_reviews),
    ):
        idf = brute_force.fit_idf(count_terms(reviews))
        labelled = [review for review in reviews if review[2] is not None]
        model = brute_force.ReferenceClassifier(
            brute_force.tfidf(count_terms(labelled), idf), encode_labels(labelled)
        )
        probabilities = model.probabilities(
            brute_force.tfidf(count_terms(holdout), idf)
        )
        assert (
            result[f"{role}_label"] != np.array(LABELS)[probabilities.argmax(axis=1)]
        ).sum() <= 1
        assert list(result[f"{role}_p"]) == pytest.approx(
            probabilities[np.arange(len(probabilities)), encode_labels(holdout)],
            abs=0.01,
        )
    should_promote = (result.candidate_label == result.true_label).sum() > (
        result.serving_label == result.true_label
    ).sum()
    run_metadata = (
        result[["n_train", "idf_sum", "promoted"]]
        .drop_duplicates()
        .itertuples(index=False)
    )
    assert_same_rows(run_metadata, [(len(labelled), sum(idf.values()), should_promote)])


def test_promotes_only_better_candidates_and_retains_all_versions(spark, tmp_path):
    # Simulate concept drift: "sick" is positive in the feed.
    reviews = [
        (review_id, "Elm", *fields)
        for review_id, fields in enumerate(
            [(5, "tasty"), (1, "sick"), (1, "stale")] * 2
        )
    ]
    slang_payload = json.dumps({"restaurant": "Elm", "rating": 5, "review": "sick"})
    feed = [
        (day, utc(f"2025-01-{day:02d}"), slang_payload) for day in range(10, 24)
    ] + [(99, utc("2025-01-01"), "{")]
    corpus = Corpus(
        spark,
        append_input_files(
            tmp_path,
            reviews=reviews,
            review_feed=feed,
            review_edits=[],
            **samples.WORD_LISTS,
        ),
    )
    output_dir = tmp_path / "out"

    def get_serving_model_info() -> tuple[int, int]:
        return (
            serving_version(Output(spark, output_dir)),
            training.load_classifier(Output(spark, output_dir)).training_rows,
        )

    retrain(corpus, output_dir, utc("2025-01-10"))
    assert get_serving_model_info() == (1, 6)
    with stop_before_publishing():
        retrain(corpus, output_dir)
    assert get_serving_model_info() == (1, 6)
    retrain(corpus, output_dir)
    assert get_serving_model_info() == (3, 18)
    training.train(corpus, output_dir)
    output = retrain(corpus, output_dir, utc("2025-02-01"))
    assert get_serving_model_info() == (4, 4)

    expected_decisions = [
        (1, 2, 6, 14, 0.0, 0.0, False),
        (1, 3, 18, 2, 0.0, 1.0, True),
        (4, 5, 20, 0, None, None, False),
    ]
    assert_same_rows(
        output.read(DECISIONS).drop("idf_sum", "cut_off"), expected_decisions
    )
    assert [load_version(output, version).training_rows for version in range(1, 6)] == [
        6,
        6,
        18,
        4,
        20,
    ]
    assert_same_rows(
        output.read(QUARANTINE).drop("received_at"), [(99, "malformed", "{")]
    )
