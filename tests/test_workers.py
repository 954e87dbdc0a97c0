"""Each Python evaluation node in a task's plan needs its own worker process, so a reviews scan must use only one."""

import pytest

from platewise.plans.catalog import QUERIES
from tests.support import recorded_plans

JOBS_READING_REVIEWS = [
    "rank_by_whole_words",
    "recommend_unlisted_foods",
    "rank_restaurants",
    "rank_with_recency",
    "blend_sensitivity",
    "recommend_with_starter_lists",
    "compare_models_paired",
    "refresh_scorecards",
]


@pytest.mark.parametrize("name", JOBS_READING_REVIEWS)
def test_reviews_scan_uses_one_python_worker_per_task(spark, small_dir, name):
    with recorded_plans() as plans:
        QUERIES[name](spark, small_dir)
    assert {plan.count("EvalPython") for plan in plans if "look_up(" in plan} == {1}
