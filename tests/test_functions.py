"""Edge-case tests for column expressions."""

import math
from datetime import UTC

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from spindrift.functions import errors, geo, naming, time
from spindrift.functions.values import null_tokens
from tests.rows import at


@pytest.fixture
def check(spark):
    """Assert that a function maps each key of `cases` (a value or tuple) to its expected output."""

    def assert_cases(function, cases: dict) -> None:
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
        table = pa.table(
            {f"c{i}": pa.array(column) for i, column in enumerate(zip(*inputs))}
        )
        spark_types = {
            "timestamp[us]": "timestamp_ntz",
            "timestamp[us, tz=UTC]": "timestamp",
        }
        schema = ", ".join(
            f"{f.name} {spark_types.get(str(f.type), f.type)}" for f in table.schema
        )
        result_col = function(*map(col, table.column_names))
        actual = (
            spark.createDataFrame(table, schema)
            .select(result_col)
            .toArrow()[0]
            .to_pylist()
        )
        assert dict(zip(cases, actual)) == cases

    return assert_cases


def test_lead_time_counts_hour_boundaries(check):
    leads = {"09:00": -1, "10:00": 0, "10:59": 0, "11:00": 1, "13:00": 3}
    cases = {
        (at("2024-01-02 10:45"), at(f"2024-01-02 {t}")): lead
        for t, lead in leads.items()
    }
    cases[at("2024-03-10 02:30"), at("2024-03-10 03:00")] = 1
    cases[at("1969-12-31 23:30"), at("1970-01-01 00:10")] = 1
    check(time.lead_hours, cases)


def test_hour_floor_ignores_session_dst_transitions(check):
    hours = ["2024-03-10 02", "2024-11-03 01", "1969-12-31 23"]
    check(time.hour_floor, {at(f"{hour}:56:30.5"): at(f"{hour}:00") for hour in hours})


def test_local_time_follows_daylight_saving(check):
    cases = {
        "2024-03-10 09:30": "2024-03-10 01:30",
        "2024-03-10 10:30": "2024-03-10 03:30",
        "2024-11-03 08:30": "2024-11-03 01:30",
        "2024-11-03 09:30": "2024-11-03 01:30",
    }
    check(time.to_local, {at(utc): at(local) for utc, local in cases.items()})


def test_timestamps_in_dst_overlap_remain_distinct(check):
    timestamps = [at("2024-11-03 08:30"), at("2024-11-03 09:30:00.000001")]
    check(
        time.utc_wall_time,
        {timestamp.replace(tzinfo=UTC): timestamp for timestamp in timestamps},
    )


def test_formats_and_parses_pull_stamps(check):
    check(time.pull_stamp, {at("2024-03-10 02:05:09.9"): "20240310T020509Z"})
    invalid = [
        "20240230T000000Z",
        "20240310T020560Z",
        "20240310t020509z",
        "2024-03-10",
        "",
    ]
    cases = {"20240310T020509Z": at("2024-03-10 02:05:09"), **dict.fromkeys(invalid)}
    check(time.parse_pull_stamp, cases)


def test_parses_station_and_issue_time_from_basename_only(check):
    check(
        naming.station_from_path,
        {"in/buoy_1_x/buoy_00421_20240102T120000Z.parquet": "00421"},
    )
    cases = {
        "in/x_marine_20240102T104500Z.parquet": at("2024-01-02 10:45"),
        "in/x_marine_20240102T104500Z (1).parquet": None,
        "x_marine_20240102T104500Z.parquet/part-0.parquet": None,
    }
    check(lambda path: naming.issued_at_from_path(path, "x_marine_"), cases)


def test_null_tokens_require_exact_match(check):
    check(
        null_tokens,
        {"MM": None, "N/A": None, "NaN": None, "N": "N", "mm": "mm", "MMM": "MMM"},
    )


def test_great_circle_distances(check):
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    cases = {
        (32.9, -117.4, 32.9, -117.4): 0.0,
        (0.0, 179.5, 0.0, -179.5): pytest.approx(km_per_degree),
        (89.0, 0.0, 89.0, 180.0): pytest.approx(2 * km_per_degree),
        (10.0, 20.0, -10.0, -160.0): pytest.approx(180 * km_per_degree),
    }
    check(geo.great_circle_km, cases)


def test_correlation_with_a_constant_is_null(spark):
    id_col = col("id")
    correlations = errors.correlation(id_col, lit(0.1)), errors.correlation(
        id_col, -2 * id_col
    )
    assert tuple(spark.range(5).agg(*correlations).first()) == (None, pytest.approx(-1))
