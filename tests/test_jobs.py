"""Tests for batch job output, idempotency and failure recovery."""

import io
from dataclasses import replace
from datetime import date
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext

from spindrift.models import marts
from spindrift.models.staging import stage
from spindrift.plans import end_to_end, fetch, ingest, upkeep
from spindrift.schemas import ALL_SERIES, FORECASTS, OBSERVATIONS, VARIABLES
from spindrift.sources.http import Client, http_get
from spindrift.sources.snapshots import landed_snapshots
from tests import rows as made
from tests.plans import explain
from tests.rows import (
    at,
    make_document_row,
    feed,
    make_input_df,
    landed,
    make_observation_row,
    make_snapshot_row,
    values,
)


@pytest.fixture
def stations(spark):
    return make_input_df(spark, "buoy_stations", [made.HOME_STATION])


def make_raw_tables(spark, observations, forecasts):
    tables = zip(ALL_SERIES, (observations, forecasts))
    return {
        series: make_input_df(spark, series.raw_table, rows) for series, rows in tables
    }


def stage_observations(spark, *observations):
    return stage(
        OBSERVATIONS, make_input_df(spark, OBSERVATIONS.raw_table, list(observations))
    )


def snapshots(spark, *files):
    return landed_snapshots(
        OBSERVATIONS, make_input_df(spark, "buoy_snapshots", list(files))
    )


def test_fetch_stores_responses_and_failures_once(spark, warehouse):
    def fake_transport(url, timeout):
        if "SLOW1" in url:
            raise TimeoutError
        return (
            (200, f"{url} in {timeout}") if url.endswith("txt") else (404, "Not Found")
        )

    stations_df = make_input_df(
        spark, "buoy_stations", [{"station_id": "04/25"}, {"station_id": "SLOW1"}]
    )
    requests_df = fetch.build_feed_requests(stations_df, "feeds/{station_id}.{feed}")
    for transport in (fake_transport, lambda url, timeout: (500, "asked again")):
        client = Client(transport, tasks=2)
        stored_df = fetch.fetch(
            warehouse, OBSERVATIONS, requests_df, client, at("2024-03-10 02:30")
        )

    assert values(stored_df.select("pulled_at").distinct()) == [
        (at("2024-03-10 02:30"),)
    ]
    assert values(stored_df, "station_id", "feed", "http_status", "body") == [
        ("04/25", "spec", 404, "Not Found"),
        ("04/25", "txt", 200, "feeds/04%2F25.txt in 15"),
        ("SLOW1", "spec", None, None),
        ("SLOW1", "txt", None, None),
    ]


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    http_error = HTTPError(
        "feeds/04225.txt", 503, "Unavailable", {}, io.BytesIO(b"Try later \xff")
    )
    mock_urlopen = Mock(side_effect=http_error)
    monkeypatch.setattr("urllib.request.urlopen", mock_urlopen)
    assert http_get("feeds/04225.txt", 15) == (
        503,
        "Try later \N{REPLACEMENT CHARACTER}",
    )
    mock_urlopen.assert_called_once_with("feeds/04225.txt", timeout=15)


def test_colocated_stations_share_a_forecast_request(spark):
    stations_df = make_input_df(
        spark,
        "buoy_stations",
        [made.HOME_STATION, {"station_id": "B", **made.HOME_POINT}],
    )
    [url] = values(fetch.build_forecast_requests(stations_df), "url")
    assert "?latitude=32.933&longitude=-117.391&timezone=UTC&" in url
    assert url.split("hourly=")[1].split(",") == list(VARIABLES)


def test_ingest_deduplicates_pulls(spark, warehouse, stop_before_commit):
    initial_feeds = [feed("txt", made.WEATHER_BODY), feed("spec", made.WAVE_BODY)]
    initial_feeds += [
        feed("txt", "<html>", "2024-01-03"),
        feed("spec", made.WAVE_BODY, "2024-01-03"),
    ]
    initial_feeds += [feed("txt", made.WEATHER_BODY, "2024-01-04")]
    with stop_before_commit("pulled_observations"):
        ingest.ingest_feeds(
            warehouse, make_input_df(spark, "buoy_feeds", initial_feeds)
        )
    report = ingest.ingest_feeds(
        warehouse, make_input_df(spark, "buoy_feeds", initial_feeds)
    )
    assert str(report) == "pulls=1, met_rows=3, wave_rows=3, row_count=2, rejected=2"

    late_feed = feed("spec", made.WAVE_BODY, "2024-01-04")
    ingest.ingest_feeds(
        warehouse, make_input_df(spark, "buoy_feeds", [*initial_feeds, late_feed])
    )
    pull_stamps = values(warehouse.snapshots(OBSERVATIONS).read(), "pull_stamp")
    assert pull_stamps == ["20240102T130000Z"] * 2 + ["20240104T000000Z"] * 2
    snapshot_df = ingest.find_snapshot(
        warehouse, OBSERVATIONS, "20240104T000000Z", station_id="04225"
    )
    assert values(snapshot_df, "row_no", "wvht") == [(1, 1.6), (2, 1.5)]
    quarantined_df = warehouse.quarantine(OBSERVATIONS).read()
    assert values(quarantined_df, "reason", "body") == [
        ("absent", None),
        ("bad_header", "<html>"),
    ]


def test_pipeline_resumes_after_failure_at_each_stage(
    spark, warehouse, stations, stop_before_commit
):
    feeds = [feed("txt", made.WEATHER_BODY), feed("spec", made.WAVE_BODY)]
    documents = [
        make_document_row(made.FORECAST_BODY),
        make_document_row("{", "2024-01-03"),
    ]
    responses = {
        OBSERVATIONS: make_input_df(spark, "buoy_feeds", feeds),
        FORECASTS: make_input_df(spark, "forecast_documents", documents),
    }
    for table in ("pulled_forecasts", FORECASTS.raw_table, marts.CONDITIONS_MART):
        with stop_before_commit(table):
            end_to_end.run_pipeline(warehouse, responses, stations)
    report = end_to_end.run_pipeline(warehouse, responses, stations)

    assert values(report.tests, "passed") == [True] * 7
    assert [warehouse.raw(series).read().count() for series in ALL_SERIES] == [2, 3]
    assert values(warehouse.quarantine(FORECASTS).read(), "reason", "body") == [
        ("bad_json", "{")
    ]
    columns = [
        "timestamp_local",
        "wave_height_ft",
        "wind_direction_compass",
        "water_temp_f",
    ]
    assert values(spark.table(marts.CONDITIONS_MART), *columns) == [
        (at("2024-01-02 03:26"), 4.9, None, 59.9),
        (at("2024-01-02 03:56"), 5.2, "N", 60.1),
    ]
    columns = ["lead_time_hours", "wave_height_ft", "wave_direction_compass"]
    expected = [(-10, 3.3, "W"), (1, 5.7, "N"), (3, None, None)]
    assert values(spark.table(marts.FORECAST_MART), *columns) == expected
    errors = values(
        spark.table(marts.ACCURACY_MART), "wave_height_error_m", "swell_height_error_m"
    )
    assert errors == [(-0.25, pytest.approx(0.2)), (pytest.approx(-0.15), None)]


def test_task_retries_do_not_duplicate_emitted_rows(spark, warehouse, stations):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the first attempt of every task is lost")

    def make_flaky_df(series, rows):
        responses_df = make_input_df(spark, series.response_table, rows).coalesce(2)
        return responses_df.mapInArrow(fail_first_attempt, responses_df.schema)

    feeds = [feed("txt", made.WEATHER_BODY), feed("spec", made.WAVE_BODY)]
    responses = {
        OBSERVATIONS: feeds,
        FORECASTS: [make_document_row(made.FORECAST_BODY)],
    }
    end_to_end.run_pipeline(
        warehouse,
        {s: make_flaky_df(s, rows) for s, rows in responses.items()},
        stations,
    )
    assert [warehouse.raw(series).read().count() for series in ALL_SERIES] == [2, 3]
    assert spark.table(marts.ACCURACY_MART).count() == 2


def test_files_are_joined_before_records_are_exploded(spark):
    records = [
        make_snapshot_row("2024-01-02", wvht=1.0),
        make_snapshot_row("2024-01-03", wvht=2.0),
    ]
    files = snapshots(
        spark, *(landed(f"buoy_7_{name}.parquet", records) for name in "ab")
    )
    batches_df = spark.createDataFrame(
        [("buoy_7_b.parquet", 5)], "file_path string, batch int"
    )
    joined_df = files.rows_with(batches_df.hint("merge"))
    plan = explain(joined_df)
    assert plan.index("Generate") < plan.index("SortMergeJoin")
    assert values(joined_df, "_row_no", "wvht", "batch") == [(1, 1.0, 5), (2, 2.0, 5)]


def test_upsert_is_atomic_and_idempotent(spark, warehouse, stop_before_commit):
    table = warehouse.versioned("current", "timestamp")
    days = [f"2024-01-0{day}" for day in (1, 2, 3, 4)]
    table.replace(
        stage_observations(
            spark, *(make_observation_row(day, wvht=1.0) for day in days[:3])
        )
    )
    changes_df = stage_observations(
        spark, make_observation_row(days[1]), make_observation_row(days[3], wvht=4.0)
    )

    with stop_before_commit("current"):
        upkeep.upsert(table, changes_df, OBSERVATIONS.key)
    assert values(table.read(), "wvht") == [1.0] * 3

    def run_upsert():
        merged_df = upkeep.upsert(table, changes_df, OBSERVATIONS.key)
        return [row[1:] for row in values(merged_df, "timestamp", "wvht", "outcome")]

    untouched_row = (1.0, "untouched")
    assert run_upsert() == [
        untouched_row,
        (None, "updated"),
        untouched_row,
        (4.0, "inserted"),
    ]
    assert run_upsert() == [
        untouched_row,
        (None, "unchanged"),
        untouched_row,
        (4.0, "unchanged"),
    ]
    assert table.schema().names == changes_df.columns


def test_backfill_rewrites_only_affected_date_partitions(
    spark, warehouse, stop_before_commit
):
    table = warehouse.versioned("conditions", "timestamp")
    existing_rows = [
        make_observation_row("2024-01-01", wvht=1.0),
        make_observation_row("2024-01-02", wvht=2.0),
    ]
    existing_rows.append(
        make_observation_row("2024-01-02", wvht=3.0, station_id="OTHER")
    )
    table.replace(
        marts.build_metric_conditions(stage_observations(spark, *existing_rows))
    )
    untouched_files = table.read([date(2024, 1, 1)]).inputFiles()

    corrections_df = stage_observations(
        spark,
        make_observation_row("2024-01-02", wvht=2.5),
        make_observation_row(None, wvht=9.0),
    )
    with stop_before_commit("conditions"):
        upkeep.backfill_conditions(table, corrections_df)
    assert upkeep.backfill_conditions(table, corrections_df) == [date(2024, 1, 2)]
    assert values(table.read(), "wave_height_m") == [1.0, 2.5, 3.0]
    assert table.read([date(2024, 1, 1)]).inputFiles() == untouched_files
