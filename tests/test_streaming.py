"""Tests that streaming output is independent of batch boundaries, batch order and restarts."""

import os
import random
from dataclasses import replace

import pytest

from spindrift.cli import STREAMS
from spindrift.plans import upkeep
from spindrift.schemas import OBSERVATIONS
from spindrift.sources.dataset import Dataset
from spindrift.streaming import alerts, intake, queries
from tests import rows as made
from tests.rows import (
    append_input_tables,
    at,
    feed,
    make_input_df,
    make_observation_row,
    values,
    write_pandas_snapshot,
)

QUERY_BY_STREAM = {
    "feeds": queries.stream_feed_ingest,
    "documents": queries.stream_forecast_ingest,
    "snapshots": queries.stream_snapshot_load,
    "conditions": queries.stream_current_conditions,
    "hourly-heights": queries.stream_hourly_heights,
    "latest-forecast": queries.stream_latest_forecast,
    "accuracy": queries.stream_forecast_accuracy,
    "alerts": queries.stream_high_wave_alerts,
}


def test_late_event_merges_two_alerts_without_rewriting_older_alerts(
    spark, warehouse, tmp_path
):
    def ingest_batch(*times):
        rows = [make_observation_row(f"2024-01-{time}", wvht=3.0) for time in times]
        dataset = Dataset(
            spark, append_input_tables(tmp_path / "input", raw_buoy_observations=rows)
        )
        job = alerts.high_wave_alerts(warehouse, dataset.stream(OBSERVATIONS.raw_table))
        stored_alerts = values(job.drain(), "started_at", "trigger_count")
        return stored_alerts, min(job.table.partitions().items())

    long_alert_times = [
        f"{day} {hour:02d}:00" for day in (10, 11, 12, 13) for hour in range(0, 24, 3)
    ]
    actual, oldest_partition = ingest_batch("01 12:00", *long_alert_times, "14 02:00")
    assert actual == [
        (at("2024-01-01 12:00"), 1),
        (at("2024-01-10"), 32),
        (at("2024-01-14 02"), 1),
    ]
    assert ingest_batch("14 00:00") == (
        [(at("2024-01-01 12:00"), 1), (at("2024-01-10"), 34)],
        oldest_partition,
    )


def test_watch_folder_loads_each_file_once_regardless_of_age(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for file_number in (2, 1):
        path = landing_dir / f"buoy_007_{file_number}.parquet"
        write_pandas_snapshot(path, ["2024-01-02 11:26"], WVHT=[file_number])
        os.utime(path, (0, file_number * 365 * 86400))
        loaded_df = intake.watch_folder(
            warehouse, OBSERVATIONS, str(landing_dir)
        ).drain()
    assert values(loaded_df, "station_id", "wvht") == [("007", 1.0), ("007", 2.0)]


@pytest.mark.parametrize("name", ["conditions", "hourly-heights", "alerts"])
def test_uncommitted_loads_duplicates_and_compaction_leave_output_unchanged(
    spark, warehouse, stop_before_commit, name
):
    def make_observation_df(wave_height, loaded_at):
        return make_input_df(
            spark,
            OBSERVATIONS.raw_table,
            [make_observation_row("2024-01-02", loaded_at, wvht=wave_height)],
        )

    raw_table = warehouse.raw(OBSERVATIONS)
    initial_df = make_observation_df(3.0, "2024-06-01")
    batches = []
    raw_table.append(initial_df)
    job = STREAMS[name](warehouse, Dataset(spark, warehouse.root))
    rows_before = job.drain().collect()
    writes_before = job.table.writes()

    with stop_before_commit(OBSERVATIONS.raw_table):
        raw_table.append(make_observation_df(9.0, "2024-07-01"))
    raw_table.append(initial_df)
    upkeep.compact(OBSERVATIONS, raw_table.read(), raw_table)
    spy_job = replace(
        job,
        take=lambda batch_df: batches.append(values(batch_df)) or job.take(batch_df),
    )
    assert (
        spy_job.drain().collect() == rows_before and job.table.writes() == writes_before
    )
    assert len(rows_before) == 1 and list(map(len, batches)) == [1]


def test_late_event_does_not_rewrite_later_unrelated_alerts(spark, warehouse, tmp_path):
    files_per_run = []
    for day in ("2024-01-20", "2018-01-01"):
        input_dir = append_input_tables(
            tmp_path / "input",
            raw_buoy_observations=[make_observation_row(day, wvht=3.0)],
        )
        job = STREAMS["alerts"](warehouse, Dataset(spark, input_dir))
        files_per_run.append(set(job.drain().inputFiles()))
    assert files_per_run[0] < files_per_run[1]


def test_matched_response_is_removed_from_pending_state(spark, warehouse, tmp_path):
    def ingest_batch(*responses):
        dataset = Dataset(
            spark, append_input_tables(tmp_path / "input", buoy_feeds=list(responses))
        )
        STREAMS["feeds"](warehouse, dataset).drain()
        return values(
            warehouse.versioned("waiting_feeds", "pulled_at").read(), "station_id"
        )

    assert ingest_batch(
        *(feed("txt", made.WEATHER_BODY, station_id=station_id) for station_id in "AB")
    ) == ["A", "B"]
    assert ingest_batch(feed("spec", made.WAVE_BODY, station_id="A")) == ["B"]
