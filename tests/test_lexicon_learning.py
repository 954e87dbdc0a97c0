"""Test valence lexicon learning against a direct solution of the normal equations."""

import string
from collections import Counter

import numpy as np
import pytest

from platewise.corpus import Corpus
from platewise.jobs import loading
from platewise.jobs.lexicon import CONFUSIONS, LEXICON, WORDS, learn_lexicon
from platewise.operators import ridge
from platewise.operators.ridge import fit_ridge
from platewise.placement import create_local_df
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, run_sql, read_table_rows


def test_lexicon_matches_closed_form_solution_and_is_evaluated_as_published(
    spark, small, small_dir, tmp_path
):
    fold_by_id = {
        review_id: fold
        for review_id, _, fold in collect_rows(run_sql(small_dir, "stratified_folds"))
    }
    train_rows, holdout_rows = [], []
    for review_id, _, rating, text, _ in read_table_rows(small_dir, "reviews"):
        if review_id in fold_by_id:
            (train_rows if fold_by_id[review_id] < 5 else holdout_rows).append(
                (text or "", np.sign(rating - 3))
            )
    roles = dict(read_table_rows(small_dir, "rule_words"))
    baseline = dict(read_table_rows(small_dir, "valence_lexicon"))
    excluded_words = {
        word for (word,) in read_table_rows(small_dir, "stop_words")
    } | set(roles)

    def extract_words(text: str) -> set[str]:
        token_pairs = [
            (token, token.strip(string.punctuation))
            for token in text.split()
            if len(token) > 1
        ]
        return {
            (stripped if len(stripped) > 1 else token).lower()
            for token, stripped in token_pairs
        }

    doc_freq = Counter(
        word
        for text, _ in train_rows
        for word in extract_words(text) - excluded_words
        if "n't" not in word
    )
    vocabulary = sorted(word for word in doc_freq if doc_freq[word] >= 5)
    features = np.zeros((len(train_rows), len(vocabulary)))
    for row, (text, _) in zip(features, train_rows):
        matches = brute_force.valence_words(text, dict.fromkeys(vocabulary, 1.0), roles)
        for _, word, contribution in matches:
            row[vocabulary.index(word)] += contribution / len(matches) ** 0.5
    targets = [4 * label for _, label in train_rows]
    weights = np.linalg.solve(
        features.T @ features + 10 * np.eye(len(vocabulary)), features.T @ targets
    ).clip(-4, 4)

    output = learn_lexicon(small, tmp_path)
    words_df = output.read(WORDS)
    learned = dict(collect_rows(output.read(LEXICON)))
    expected = [
        (word, doc_freq[word], valence, baseline.get(word))
        for word, valence in zip(vocabulary, weights)
    ]
    assert_same_rows(words_df.select(words_df.columns[:4]), expected, tolerance=0.003)
    assert_same_rows(
        words_df.where("valence != 0").select("word", "valence"), learned.items()
    )

    def compute_accuracy(lexicon: dict) -> float:
        scores = np.array(
            [
                brute_force.valence_score(text, lexicon, roles)
                for text, _ in holdout_rows
            ]
        )
        return np.mean(
            np.sign(scores) * (abs(scores) >= 0.05)
            == [label for _, label in holdout_rows]
        )

    assert_same_rows(
        words_df.select(words_df.columns[4:]).distinct(),
        [(compute_accuracy(learned), compute_accuracy(baseline))],
    )
    totals_df = output.read(CONFUSIONS).groupBy("model").sum("n")
    assert_same_rows(
        totals_df, [("learned", len(holdout_rows)), ("given", len(holdout_rows))]
    )
    reloaded_df = loading.load_word_lists(
        Corpus(spark, small_dir, valence_lexicon=output.read(LEXICON))
    )
    assert reloaded_df.where("valence IS NOT NULL").count() == len(learned)


def test_ridge_sums_duplicate_features_and_accepts_empty_rows(spark):
    rows = [(4.0, [0, 0], [0.5, 1.5]), (9.0, [], []), (-4.0, [2], [1.0]), (9.0, [], [])]
    df = create_local_df(
        spark, rows, "target double, indices array<int>, values array<double>"
    )
    assert fit_ridge(df, 3, penalty=1.0, tolerance=1e-9) == pytest.approx(
        [8 / 5, 0, -2]
    )
    with pytest.raises(ValueError, match="penalty"):
        fit_ridge(df, 3, penalty=0.0)


def test_ridge_converges_in_few_passes_with_correlated_features(spark, monkeypatch):
    rng = np.random.default_rng(3)
    indices = rng.integers(0, 54, (30_000, 1)) + np.array([0, 1, 2, 3, 4, 5, 5])
    values = np.ones((30_000, 7))
    targets = rng.normal(size=30_000)
    dense = np.zeros((30_000, 60))
    np.add.at(dense, (np.arange(30_000)[:, None], indices), values)
    rows = zip(targets.tolist(), indices.tolist(), values.tolist())
    passes = []
    original_feature_sums = ridge._feature_sums
    monkeypatch.setattr(
        ridge,
        "_feature_sums",
        lambda *args: passes.append(1) or original_feature_sums(*args),
    )
    weights = fit_ridge(
        create_local_df(
            spark, rows, "target double, indices array<int>, values array<double>"
        ),
        60,
        1.0,
    )
    assert weights == pytest.approx(
        np.linalg.solve(dense.T @ dense + np.eye(60), dense.T @ targets), abs=0.002
    )
    assert len(passes) <= 5
