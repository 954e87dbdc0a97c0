"""Check that queries handle empty tables. Queries with a SQL statement are covered in test_against_sql.py."""

import pytest

from platewise.plans import sql
from platewise.plans.catalog import QUERIES

# Queries whose output row count does not depend on the data.
FIXED_ROW_COUNTS = {
    "balanced_classifier": 6,
    "classifier_class_report": 3,
    "classifier_confusion_matrix": 9,
    "classifier_learning_curve": 4,
    "compare_models_paired": 3,
    "evaluate_sentiment_models": 3,
    "export_report_tables": 11,
    "fit_blend_weights": 4,
    "substring_false_hits": 12,
    "tune_classifier": 6,
}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in sql.list_statements()]
)
def test_query_on_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )
