"""Builders for small test tables. All stations, feeds and forecasts are synthetic."""

from __future__ import annotations

import itertools
import json
from datetime import UTC, datetime
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from spindrift.schemas import INPUT_TABLES

at = datetime.fromisoformat

HOME_POINT = {"latitude": 32.933, "longitude": -117.391}
HOME_STATION = {"station_id": "04225", **HOME_POINT}

WEATHER_BODY = """\
#YY  MM DD hh mm WDIR WSPD GST WVHT DPD APD  MWD   PRES ATMP WTMP DEWP VIS PTDY TIDE
#yr  mo dy hr mn degT  m/s m/s    m sec sec degT    hPa degC degC degC nmi  hPa   ft
2024 01 02 12 26   MM   MM  MM  9.9  14 9.9   99     MM   MM 15.7   MM  MM   MM   MM
2024 01 02 11 56  350  4.0 5.0  9.9  14 9.9   99 1015.2 14.0 15.6   MM  MM +0.4   MM
2024 01 02 11 26   MM   MM  MM  9.9  13 9.9   99     MM   MM 15.5   MM  MM   MM   MM
"""
WAVE_BODY = """\
#YY  MM DD hh mm WVHT SwH  SwP WWH WWP SwD WWD STEEPNESS APD  MWD
#yr  mo dy hr mn    m   m  sec   m sec   -   -         - sec degT
2024 01 02 11 56  1.6  MM   MM 1.0 5.0  MM WNW       N/A 7.5   MM
2024 01 02 11 26  1.5 1.2 13.3 1.0 5.3   W WNW     SWELL 7.4  270
2024 01 02 10 56  1.0 0.8 12.5 0.6 4.8   W   W   AVERAGE 7.0  265
"""
FORECAST_BODY = json.dumps(
    {
        "latitude": 32.958,
        "hourly": {
            "time": ["2024-01-02T00:00", "2024-01-02T11:00", "2024-01-02T13:00"],
            "wave_height": [1.0, 1.75, None],
            "wave_direction": [270, 349, None],
            "wave_period": [8.0, 8.5, 9.0],
            "swell_wave_height": [1.0, 1.0, 1.2],
        },
    }
)

_row_numbers = itertools.count(1)
_file_numbers = itertools.count(1)


def feed(
    feed_type: str, body: str | None, pull_time: str = "2024-01-02 13:00", **overrides
) -> dict:
    row = {
        "station_id": "04225",
        "pulled_at": at(pull_time),
        "run_id": 1,
        "http_status": 200,
    }
    return {**row, "feed": feed_type, "body": body, **overrides}


def make_document_row(
    body: str | None, pull_time: str = "2024-01-02 10:45", **overrides
) -> dict:
    return {
        **HOME_POINT,
        "pulled_at": at(pull_time),
        "run_id": 1,
        "http_status": 200,
        "body": body,
        **overrides,
    }


def make_observation_row(
    time: str | None, load_time: str = "2024-06-01", **overrides
) -> dict:
    load_metadata = {"_loaded_at": at(load_time), "_row_no": next(_row_numbers)}
    return {
        "station_id": "04225",
        "timestamp": time and at(time),
        **load_metadata,
        **overrides,
    }


def make_forecast_row(
    issue_time: str | None,
    valid_at: str | None,
    load_time: str = "2024-06-01",
    **overrides,
) -> dict:
    times = {
        "forecast_issued_at": issue_time and at(issue_time),
        "valid_time": valid_at and at(valid_at),
    }
    return {
        **HOME_POINT,
        **times,
        "_loaded_at": at(load_time),
        "_row_no": next(_row_numbers),
        **overrides,
    }


def make_snapshot_row(time: str | None, **measurements) -> dict:
    return {"timestamp": time and at(time).replace(tzinfo=UTC), **measurements}


def landed(
    path: str, records: list[dict] | None, arrival_time: str = "2024-06-01", **overrides
) -> dict:
    return {
        "file_path": path,
        "arrived_at": at(arrival_time),
        "records": records,
        **overrides,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name]))


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the input table's schema; omitted fields are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def append_input_tables(input_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table and create any other missing input tables as empty."""
    for table_name in INPUT_TABLES:
        table_dir = input_dir / f"{table_name}.parquet"
        if table_name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{next(_file_numbers):05d}.parquet"
            pq.write_table(
                make_arrow_table(table_name, tables.get(table_name, [])), part_file
            )
    return str(input_dir)


def write_pandas_snapshot(path: Path, timestamps: list[str], **columns) -> None:
    """Write a snapshot as a pandas script would, with nanosecond timestamps and inferred types."""
    pd.DataFrame(
        {"timestamp": pd.to_datetime(timestamps, utc=True), **columns}
    ).to_parquet(path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values, nulls first: scalars if one column is named, otherwise tuples."""
    rows = df.select(*columns or df.columns).collect()
    sorted_rows = sorted(
        map(tuple, rows), key=lambda row: [(v is not None, v) for v in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows
