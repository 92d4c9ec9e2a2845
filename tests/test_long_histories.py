"""Scaling tests for large tables: no task buffers a whole file split or a fixed fraction of the table."""

import re
from datetime import timedelta

import pytest
from spindrift.operators import ranges
from tests.plans import explain
from tests.rows import (
    HOME_STATION,
    append_input_tables,
    at,
    make_forecast_row,
    make_observation_row,
)

# Test bypassMergeThreshold: the most shuffle partitions Spark writes without sorting each file split.
UNSORTED = 4


@pytest.fixture
def history(tmp_path, monkeypatch):
    """Write hourly observations, each corrected once, and two forecasts per hour (5 tasks per table)."""
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", 16)
    hours = [str(at("2024-01-03") + timedelta(hours=n)) for n in range(40)]
    versions = [(hour, f"2024-01-0{n}", float(n)) for hour in hours for n in (1, 2)]
    return append_input_tables(
        tmp_path,
        buoy_stations=[HOME_STATION],
        raw_buoy_observations=[
            make_observation_row(hour, day, wvht=height)
            for hour, day, height in versions
        ],
        raw_marine_forecasts=[
            make_forecast_row(day, hour, wave_height=height)
            for hour, day, height in versions
        ],
    )


@pytest.fixture
def dealt(spark, monkeypatch):
    """Record the partition count of each `repartitionByRange` call."""
    df_class = type(spark.range(0))
    partition_counts = []
    original_repartition = df_class.repartitionByRange
    original_get = spark.conf.get
    conf_overrides = {"spark.shuffle.sort.bypassMergeThreshold": str(UNSORTED)}

    def record_repartition(df, num_partitions, *columns):
        partition_counts.append(num_partitions)
        return original_repartition(df, num_partitions, *columns)

    monkeypatch.setattr(df_class, "repartitionByRange", record_repartition)
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda _, key, *default: conf_overrides.get(key) or original_get(key, *default),
    )
    return partition_counts


@pytest.mark.parametrize(
    ("shares", "tasks"), [(150, 150), (201, 200), (1200, 200), (1201, 1201)]
)
def test_task_count_is_capped_until_task_size_limit_is_exceeded(spark, shares, tasks):
    assert ranges.task_count(spark, shares) == tasks
