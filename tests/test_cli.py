"""End-to-end CLI tests, from loading a station list to querying the built warehouse."""

import pytest

from spindrift.cli import main
from tests.rows import (
    FORECAST_BODY,
    WAVE_BODY,
    WEATHER_BODY,
    values,
    write_pandas_snapshot,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_command


def test_builds_reports_from_mirrored_services(spark, run, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    mirror_dir = tmp_path / "mirror"
    mirror_dir.mkdir()
    (mirror_dir / "04225.txt").write_text(WEATHER_BODY)
    (mirror_dir / "04225.spec").write_text(WAVE_BODY)
    (mirror_dir / "32.933_-117.391.json").write_text(FORECAST_BODY)
    stations_csv = tmp_path / "stations.csv"
    stations_csv.write_text(
        "station_id,latitude,longitude\n04225,32.933,-117.391\nGONE1,1,2\n"
    )

    run("init", warehouse_dir, "--stations", stations_csv, "--grain", "month")
    fetch_output = run(
        *("fetch", warehouse_dir, "--pulled-at", "2024-01-02T10:45"),
        *("--feed-url", mirror_dir.as_uri() + "/{station_id}.{feed}"),
        *("--forecast-url", mirror_dir.as_uri() + "/{latitude}_{longitude}.json"),
    )
    assert "200: 2" in fetch_output and "None: 2" in fetch_output
    assert "loaded 2 rows from 1 files" in run("run", warehouse_dir)
    assert "pulls=0" in run(
        "ingest",
        warehouse_dir,
        "--files",
        mirror_dir,
        "--pulled-at",
        "2024-01-02T10:45",
    )

    assert "|2 " in run(
        "sql", warehouse_dir, "SELECT count(*) FROM fct_forecast_accuracy"
    )
    assert "live_accuracy: 2 rows" in run("stream", warehouse_dir, "accuracy")
    run("query", "error_by_lead_time", warehouse_dir, "--output", tmp_path / "errors")
    errors_df = spark.read.parquet(str(tmp_path / "errors"))
    assert values(errors_df, "lead_time_hours", "wave_bias_m") == [
        (1, pytest.approx(-0.2))
    ]


def test_loads_landed_files_and_reports_failing_data_test(run, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    assert "No table has been written" in run("build", warehouse_dir, status=2)
    assert "observations: 0 rows from 0 files" in run(
        "load", warehouse_dir, "--files", landing_dir
    )

    timestamps = ["2024-01-02 11:00"]
    write_pandas_snapshot(
        landing_dir / "buoy_04225_1.parquet", timestamps, WVHT=[2], STEEPNESS=["CHOPPY"]
    )
    write_pandas_snapshot(
        landing_dir / "my_marine_20240102T104500Z.parquet",
        timestamps,
        wave_height=[1.5],
    )
    load_args = [
        "load",
        warehouse_dir,
        "--files",
        landing_dir,
        "--forecast-prefix",
        "my_marine_",
    ]
    assert "forecasts: 1 rows from 1 files" in run(*load_args)
    assert "forecasts: 1 rows from 1 files" in run(*load_args, "--reload")
    assert "forecasts: 1 rows kept" in run("compact", warehouse_dir)

    assert "|fct_forecast_accuracy|1 " in run("build", warehouse_dir, "--single-site")
    assert "stg_buoy_observations.accepted_steepness (1)" in run(
        "test", warehouse_dir, status=1
    )


def test_load_and_stream_accept_site_and_single_site_build_rejects_multiple(
    spark, run, tmp_path
):
    landing_dir = tmp_path / "landing"
    (landing_dir / "_late").mkdir(parents=True)
    timestamps = ["2024-01-02 11:00"]
    write_pandas_snapshot(landing_dir / "_late/a+20240102T104500Z.parquet", timestamps)
    write_pandas_snapshot(
        landing_dir / "b_20240102T114500Z.parquet",
        timestamps,
        latitude=[1],
        longitude=[2],
    )
    write_pandas_snapshot(landing_dir / "aa20240102T124500Z.parquet", timestamps)
    site_args = [
        "--forecast-prefix",
        "a+",
        "--forecast-prefix",
        "b_",
        "--point",
        "21.5",
        "-158.25",
    ]

    run("publish", tmp_path / "watched", "--database", "watched")
    run(
        "stream",
        tmp_path / "watched",
        "landed-forecasts",
        "--source",
        landing_dir,
        *site_args,
    )
    run("load", tmp_path / "loaded", "--files", landing_dir, *site_args)
    for view in ("watched.stg_marine_forecasts", "stg_marine_forecasts"):
        assert values(spark.table(view), "latitude", "longitude") == [
            (1, 2),
            (21.5, -158.25),
        ]
    assert "Several sites" in run(
        "build", tmp_path / "loaded", "--single-site", status=2
    )
