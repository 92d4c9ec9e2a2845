"""Tests that per-task sorts stay bounded on synthetic tables skewed toward a few keys or hours."""

import pytest
from pyspark.sql import functions as F
from spindrift.operators import latest, ranges
from tests.plans import explain
from tests.rows import HOME_STATION, make_forecast_row, values

SKEW_FACTOR = 50


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", SKEW_FACTOR)


def forecast_grid():
    """Build forecasts for two issue times and two valid times at many points, each loaded twice."""
    return [
        make_forecast_row(
            f"2024-01-0{issue_day}",
            hour,
            f"2024-06-0{load_day}",
            latitude=n / 4,
            wave_height=load_day,
        )
        for issue_day in (1, 2)
        for hour in ("2024-01-03 23:00", "2024-01-04 00:00")
        for load_day in (2 + issue_day, 1)
        for n in range(SKEW_FACTOR)
    ]


def test_keeps_one_row_per_skewed_key_with_nulls_and_duplicates(spark):
    rows = [
        ("a", None, 9, 1),
        ("a", 1, None, 2),
        ("a", 1, 0, None),
        (None, None, None, 3),
    ]
    rows += [("b", 1, 9, 4), ("b", 2, None, 5)]
    df = spark.createDataFrame(
        rows * 2 * SKEW_FACTOR, "key string, load int, line int, value int"
    )
    latest_df = latest.keep_latest(df, ["key"], ["load", F.abs("line")])
    assert values(latest_df) == [
        (None, None, None, 3),
        ("a", 1, 0, None),
        ("b", 2, None, 5),
    ]


@pytest.mark.parametrize("loads", [SKEW_FACTOR // 4, 2 * SKEW_FACTOR])
def test_equivalent_coordinate_keys_share_a_partition(spark, loads):
    coordinates = (0.0, -0.0, float("nan"), -float("nan"), None, 1.0)
    rows = [
        (1, coordinate, load) for load, coordinate in enumerate(coordinates * loads)
    ]
    df = spark.createDataFrame(rows, "time long, place double, load long")
    latest_df = latest.keep_latest(df, ["place", "time"], ["load"], "time")
    expected = [rows[-5], *rows[-3:]]
    assert repr([tuple(row) for row in latest_df.sort("load").collect()]) == repr(
        expected
    )


def test_deduplication_uses_hash_aggregate_and_preserves_values(spark):
    rows = [(-0.0, 1, "calm", -0.0), (None, 2, None, float("nan")), (1.0, 3, "", None)]
    schema = "place double, load int, label string, value double"
    latest_df = latest.keep_latest(
        spark.createDataFrame(rows * 2 * SKEW_FACTOR, schema), ["place"], ["load"]
    )
    plan = explain(latest_df)
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert repr([tuple(row) for row in latest_df.sort("load").collect()]) == repr(rows)
