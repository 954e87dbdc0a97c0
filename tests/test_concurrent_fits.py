"""Check that models are fitted concurrently only when executors can cache all of their training data."""

from threading import Barrier

import pytest
from pyspark.ml.classification import LogisticRegression

from platewise import placement
from platewise.jobs.training import predict_out_of_fold
from platewise.placement import cache_size, map_concurrently, room_in_cache


def test_fits_run_sequentially_when_cache_is_too_small(sample, monkeypatch):
    events, original_fit = [], LogisticRegression.fit

    def fit_spy(estimator, df):
        events.append("start")
        model = original_fit(estimator, df)
        events.append("end")
        return model

    monkeypatch.setattr(LogisticRegression, "fit", fit_spy)
    monkeypatch.setattr(placement, "cache_size", lambda spark: 1)
    predict_out_of_fold(sample)
    assert events == ["start", "end"] * 5


def test_small_fits_run_concurrently_and_failure_releases_cache_reservation(spark):
    with pytest.raises(OSError), room_in_cache(spark, cache_size(spark)):
        raise OSError
    barrier = Barrier(3, timeout=30)

    def reserve_and_wait(_) -> int:
        with room_in_cache(spark, cache_size(spark) // 3):
            return barrier.wait()

    assert sorted(map_concurrently(spark, reserve_and_wait, range(3))) == [0, 1, 2]
