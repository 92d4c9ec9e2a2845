"""Tests for parsing responses and for reading responses and snapshots from individual files."""

from pathlib import Path

import pandas as pd
import pytest

from spindrift.schemas import (
    DOUBLE,
    FORECASTS,
    OBSERVATIONS,
    STRING,
    UTC_TIME,
    struct_type,
)
from spindrift.sources import documents, feeds
from spindrift.sources.parquet_files import read_with_schema_drift, read_landing_files
from spindrift.sources.response_files import read_document_files, read_feed_files
from spindrift.sources.snapshots import landed_snapshots
from tests.odd_rows import DOCUMENT_CASES, FEED_CASES, PARTNER_BODY
from tests.plans import assert_scalable_plan
from tests.rows import (
    FORECAST_BODY,
    WAVE_BODY,
    WEATHER_BODY,
    at,
    make_document_row,
    feed,
    make_input_df,
    values,
    write_pandas_snapshot,
)


def merged(spark, weather_body: str, wave_body: str):
    responses_df = make_input_df(
        spark, "buoy_feeds", [feed("txt", weather_body), feed("spec", wave_body)]
    )
    return feeds.build_snapshot_rows(feeds.match_pulls(feeds.parse_lines(responses_df)))


def test_wave_feed_takes_precedence_even_when_null(spark):
    merged_df = merged(spark, WEATHER_BODY, WAVE_BODY)
    assert merged_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in feeds.SNAPSHOT_SCHEMA
    ]
    assert values(
        merged_df, "row_no", "timestamp", "wvht", "mwd", "ptdy", "dpd", "steepness"
    ) == [
        (1, at("2024-01-02 11:56"), 1.6, None, 0.4, 14.0, None),
        (2, at("2024-01-02 11:26"), 1.5, 270.0, None, 13.0, "SWELL"),
    ]


def test_duplicate_timestamps_fan_out_and_conflicting_columns_are_suffixed(spark):
    merged_df = merged(spark, PARTNER_BODY, PARTNER_BODY).where("row_no <= 4")
    assert values(merged_df, "row_no", "wspd", "wvht", "wtmp", "wtmp_dup") == [
        (1, 1.0, 0.5, 8.0, 8.0),
        (2, 2.0, 0.5, None, 8.0),
        (3, 1.0, None, 8.0, None),
        (4, 2.0, None, None, None),
    ]


def test_large_feed_is_parsed_and_validated_in_full(spark):
    timestamps = pd.date_range("2024-01-01", periods=20_000, freq="10min")
    body = "#YY MM DD hh mm WVHT\n#\n" + "\n".join(
        timestamps.strftime("%Y %m %d %H %M 1.0")
    )
    assert merged(spark, body, body).count() == len(timestamps)
    assert merged(spark, body, body + "x").count() == 0


def test_rejected_feeds_report_reason_and_line_number(spark):
    rows = [
        feed("spec", case[0], station_id=str(i)) for i, case in enumerate(FEED_CASES)
    ]
    pulls_df = feeds.match_pulls(
        feeds.parse_lines(make_input_df(spark, "buoy_feeds", rows))
    )
    rejected = feeds.get_rejected_responses(pulls_df).collect()

    actual = {
        int(r.station_id): (r.reason, r.line_no) for r in rejected if r.feed == "spec"
    }
    assert actual == {i: case[1:] for i, case in enumerate(FEED_CASES) if case[1]}
    assert [r.reason for r in rejected if r.feed == "txt"] == ["absent"] * len(
        FEED_CASES
    )


def test_document_validation_assigns_expected_verdicts(spark):
    rows = [
        make_document_row(body, run_id=i, latitude=i)
        for i, (body, _) in enumerate(DOCUMENT_CASES)
    ]
    parsed_df = documents.parse_documents(
        make_input_df(spark, "forecast_documents", rows)
    )
    assert values(parsed_df, "run_id", "verdict") == [
        (i, c[1]) for i, c in enumerate(DOCUMENT_CASES)
    ]


def test_forecast_hours_keep_requested_coordinates_and_missing_variables_are_null(
    spark,
):
    responses_df = make_input_df(
        spark, "forecast_documents", [make_document_row(FORECAST_BODY)] * 2
    )
    hourly_df = documents.explode_forecast_hours(
        documents.parse_documents(responses_df)
    )
    assert values(
        hourly_df, "row_no", "latitude", "wave_height", "wind_wave_height", "pull_stamp"
    ) == [
        (1, 32.933, 1.0, None, "20240102T104500Z"),
        (2, 32.933, 1.75, None, "20240102T104500Z"),
        (3, 32.933, None, None, "20240102T104500Z"),
    ]


def test_responses_are_read_from_files(spark, tmp_path):
    (tmp_path / "20240101T000000Z").mkdir()
    (tmp_path / "20240101T000000Z/04225.txt").write_text(WEATHER_BODY)
    (tmp_path / "20240101T000000Z/04225_20240102T130000Z.spec").write_text(WAVE_BODY)
    (tmp_path / "-17.5_179.json").write_text(FORECAST_BODY)
    (tmp_path / "some_notes.json").write_text("{}")

    assert values(read_feed_files(spark, str(tmp_path))) == [
        ("04225", at("2024-01-01"), "txt", 20240101000000, 200, WEATHER_BODY),
        ("04225", at("2024-01-02 13:00"), "spec", 20240102130000, 200, WAVE_BODY),
    ]
    assert values(read_document_files(spark, str(tmp_path), at("2024-05-05"))) == [
        (-17.5, 179.0, at("2024-05-05"), 20240505000000, 200, FORECAST_BODY)
    ]
    with pytest.raises(Exception, match="No pull time is known"):
        read_document_files(spark, str(tmp_path)).collect()


def test_response_readers_include_empty_files_and_hidden_folders(spark, tmp_path):
    (tmp_path / "_late").mkdir()
    (tmp_path / "_late/04225.txt").write_text(WEATHER_BODY)
    (tmp_path / "04225.spec").touch()
    (tmp_path / "_late/1_2.json").touch()
    lines_df = feeds.parse_lines(
        read_feed_files(spark, str(tmp_path), at("2024-05-05"))
    )
    rejected_df = feeds.get_rejected_responses(feeds.match_pulls(lines_df))
    assert values(rejected_df, "feed", "reason") == [("spec", "empty_body")]
    parsed_df = documents.parse_documents(
        read_document_files(spark, str(tmp_path), at("2024-05-05"))
    )
    assert values(parsed_df, "verdict") == ["bad_json"]


@pytest.fixture
def landing(tmp_path) -> Path:
    nan = float("nan")
    (tmp_path / "_late [é]").mkdir()
    write_pandas_snapshot(
        tmp_path / "buoy_007_1.parquet", ["2024-11-03 08:30"], MWD=[270], SwD=[nan]
    )
    write_pandas_snapshot(
        tmp_path / "_late [é]/buoy_007_2.parquet",
        ["2024-11-03 09:30", "2024-11-03 10:30"],
        SwD=["W", None],
        MWD=[nan, 12.5],
        SAL=["high", "low"],
    )
    write_pandas_snapshot(tmp_path / "buoy_007_3.parquet", [])
    return tmp_path


SCHEMA_DRIFT_ROWS = [
    (at("2024-11-03 08:30"), 270.0, None, None),
    (at("2024-11-03 09:30"), None, "W", None),
    (at("2024-11-03 10:30"), 12.5, None, None),
]


def test_files_with_schema_drift_are_read_as_one_table(spark, landing):
    schema = struct_type(timestamp=UTC_TIME, mwd=DOUBLE, swd=STRING, tide=DOUBLE)
    assert (
        values(
            assert_scalable_plan(read_with_schema_drift(spark, str(landing), schema))
        )
        == SCHEMA_DRIFT_ROWS
    )
    (landing / "empty").mkdir()
    for folder_name in ("empty", "absent"):
        assert (
            read_with_schema_drift(spark, str(landing / folder_name), schema).count()
            == 0
        )


def test_unreadable_landed_files_are_reported_and_valid_files_are_read(spark, landing):
    # Synthetic test data, deliberately corrupt.
    (landing / "buoy_007_4.parquet").write_bytes(b"PAR1 cut short")
    write_pandas_snapshot(landing / "buoy_007_5.parquet", ["2024-01-01"], WVHT=["high"])
    (landing / "buoy_007_0.parquet").touch()
    write_pandas_snapshot(landing / "old_buoy_007_6.parquet", ["2024-01-01"])

    snapshots = landed_snapshots(
        OBSERVATIONS, read_landing_files(spark, str(landing), OBSERVATIONS, "buoy_")
    )
    expected_statuses = [("ok", 0), ("ok", 1), ("ok", 2)] + [("unreadable", 0)] * 3
    assert values(snapshots.files, "status", "row_count") == expected_statuses
    assert (
        values(snapshots.rows, "timestamp", "mwd", "swd", "tide") == SCHEMA_DRIFT_ROWS
    )
    assert values(snapshots.rows, "station_id") == ["007"] * 3


def test_landed_forecast_without_coordinates_uses_default_point(spark, tmp_path):
    timestamps = ["2024-01-02 11:00"]
    write_pandas_snapshot(
        tmp_path / "my_20240102T104500Z.parquet", timestamps, wave_direction=[270]
    )
    write_pandas_snapshot(
        tmp_path / "my_20240102T114500Z.parquet",
        timestamps,
        latitude=[1],
        longitude=[2],
    )
    files_df = read_landing_files(spark, str(tmp_path), FORECASTS, "my_")
    forecasts_df = landed_snapshots(
        FORECASTS, files_df, "my_", default_point=(5.0, 6.0)
    ).rows
    assert values(
        forecasts_df, "forecast_issued_at", "latitude", "longitude", "wave_direction"
    ) == [
        (at("2024-01-02 10:45"), 5.0, 6.0, 270.0),
        (at("2024-01-02 11:45"), 1.0, 2.0, None),
    ]
