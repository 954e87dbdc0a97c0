"""Test column functions on boundary values."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from platewise.functions import display, labels, scores, times
from platewise.placement import create_local_df
from tests.support import utc

NEGATIVE, NEUTRAL, POSITIVE = labels.LABELS
CASES = [
    (
        labels.rating_label,
        "double",
        {
            -1: NEGATIVE,
            3: NEUTRAL,
            3.5: NEGATIVE,
            4: POSITIVE,
            10: POSITIVE,
            None: None,
        },
    ),
    (
        labels.valence_label,
        "double",
        {-0.05: NEGATIVE, -0.0499: NEUTRAL, 0.0499: NEUTRAL, 0.05: POSITIVE},
    ),
    (
        labels.polarity_label,
        "double",
        {-0.0501: NEGATIVE, -0.05: NEUTRAL, 0.05: NEUTRAL, 0.0501: POSITIVE},
    ),
    (labels.label_id, "string", {NEGATIVE: 0, NEUTRAL: 1, POSITIVE: 2, None: None}),
    (labels.label_name, "int", {0: NEGATIVE, 1: NEUTRAL, 2: POSITIVE, None: None}),
    (
        display.snippet,
        "string",
        {"🍜" * 120: "🍜" * 120, "🍜" * 121: "🍜" * 117 + "...", None: None},
    ),
    (display.rank_tag, "int", {1: "1st", 2: "2nd", 3: "3rd", 4: "#4", 21: "#21"}),
    (
        display.score_band,
        "double",
        {3.99: "low", 4: "middle", 6.99: "middle", 7: "high"},
    ),
    (
        display.star_bar,
        "double",
        {
            -1: ".....",
            2.5: "**...",
            3.5: "****.",
            4.5: "****.",
            10: "*****",
            None: None,
        },
    ),
    (
        times.utc_day,
        "timestamp",
        {utc("1969-12-31T23:59:59.5"): date(1969, 12, 31), None: None},
    ),
    (times.utc_month, "timestamp", {utc("2024-02-29T23:59:59"): date(2024, 2, 1)}),
]


@pytest.mark.parametrize(("function", "data_type", "expected"), CASES)
def test_boundary_values(spark, function, data_type, expected):
    values_df = create_local_df(
        spark, [(value,) for value in expected], f"value {data_type}"
    )
    assert [
        row[0] for row in values_df.select(function(col("value"))).collect()
    ] == list(expected.values())


@pytest.mark.parametrize("decimals", [4, 9])
def test_round_double_matches_spark_round_exactly(spark, decimals):
    special_values = "double('nan'), double('inf'), -double('inf'), double('-0.0'), NULL, 1e300, -1e-300"
    near_ties = f"(id + 0.5D) / 1e{decimals}, (id + 0.4999999D) / 1e{decimals}, id + 0.5D / 1e{decimals}"
    values_df = spark.range(-5000, 5000).selectExpr(
        f"explode(array({special_values}, {near_ties}, sin(id), sinh(id / 150))) AS value"
    )
    rounded = values_df.select(
        scores.round_double(col("value"), decimals), F.round("value", decimals)
    ).toArrow()
    assert list(map(repr, rounded[0].to_pylist())) == list(
        map(repr, rounded[1].to_pylist())
    )
