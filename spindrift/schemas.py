"""Schemas and keys of the tables shared between jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
# Timestamps are stored as TIMESTAMP_NTZ in UTC, so the session time zone cannot shift them.
UTC_TIME = TimestampNTZType()

WEATHER_MEASURES = (
    "wdir",
    "wspd",
    "gst",
    "pres",
    "atmp",
    "wtmp",
    "dewp",
    "vis",
    "ptdy",
    "tide",
)
WAVE_MEASURES = (
    "wvht",
    "swh",
    "swp",
    "wwh",
    "wwp",
    "swd",
    "wwd",
    "steepness",
    "apd",
    "mwd",
)
MEASURES = WEATHER_MEASURES + WAVE_MEASURES
TEXT_MEASURES = ("swd", "wwd", "steepness")

VARIABLES = (
    "wave_height",
    "wave_direction",
    "wave_period",
    "swell_wave_height",
    "swell_wave_period",
    "swell_wave_direction",
    "wind_wave_height",
    "wind_wave_period",
    "wind_wave_direction",
)

# The steepness categories that the wave feed is known to report.
STEEPNESS_LABELS = ("SWELL", "AVERAGE", "STEEP", "VERY_STEEP")

POINT_KEY = ("latitude", "longitude")
STATION_PULL_KEY = ("station_id", "pulled_at")
POINT_PULL_KEY = (*POINT_KEY, "pulled_at")
ISSUE_KEY = (*POINT_KEY, "forecast_issued_at")
PAIR_KEY = ("station_id", "observed_at", "forecast_issued_at")
LOAD_ORDER = ("_loaded_at", "_row_no")


def struct_type(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields, in the order given."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


_MEASURE_TYPES = {
    name: STRING if name in TEXT_MEASURES else DOUBLE for name in MEASURES
}
_VARIABLE_TYPES = dict.fromkeys(VARIABLES, DOUBLE)
_POINT_TYPES = dict.fromkeys(POINT_KEY, DOUBLE)
_RESPONSE_TYPES = {"run_id": LONG, "http_status": IntegerType(), "body": STRING}
_FILE_COLUMNS_TYPE = ArrayType(struct_type(column_name=STRING, column_type=STRING))

# Captures snapshot fields outside the raw schemas, so that data from new sensors is not lost.
OTHER_FIELDS_TYPE = ArrayType(
    struct_type(field_name=STRING, number_value=DOUBLE, text_value=STRING)
)

STATIONS_SCHEMA = struct_type(
    station_id=STRING,
    station_name=STRING,
    coast=STRING,
    **_POINT_TYPES,
    time_zone=STRING,
)
FEED_RESPONSES_SCHEMA = struct_type(
    station_id=STRING, pulled_at=UTC_TIME, feed=STRING, **_RESPONSE_TYPES
)
FORECAST_RESPONSES_SCHEMA = struct_type(
    **_POINT_TYPES, pulled_at=UTC_TIME, **_RESPONSE_TYPES
)

OBSERVATION_RECORD_SCHEMA = struct_type(timestamp=TimestampType(), **_MEASURE_TYPES)
FORECAST_RECORD_SCHEMA = struct_type(timestamp=TimestampType(), **_VARIABLE_TYPES)
OBSERVATION_FILES_SCHEMA = struct_type(
    file_path=STRING,
    arrived_at=UTC_TIME,
    file_columns=_FILE_COLUMNS_TYPE,
    records=ArrayType(OBSERVATION_RECORD_SCHEMA),
)
FORECAST_FILES_SCHEMA = struct_type(
    file_path=STRING,
    arrived_at=UTC_TIME,
    **_POINT_TYPES,
    file_columns=_FILE_COLUMNS_TYPE,
    records=ArrayType(FORECAST_RECORD_SCHEMA),
)

RAW_OBSERVATIONS_SCHEMA = struct_type(
    station_id=STRING,
    timestamp=UTC_TIME,
    **_MEASURE_TYPES,
    _loaded_at=UTC_TIME,
    _row_no=LONG,
)
RAW_FORECASTS_SCHEMA = struct_type(
    **_POINT_TYPES,
    forecast_issued_at=UTC_TIME,
    valid_time=UTC_TIME,
    **_VARIABLE_TYPES,
    _loaded_at=UTC_TIME,
    _row_no=LONG,
)

STATIONS_TABLE = "buoy_stations"
INPUT_TABLES = {
    STATIONS_TABLE: STATIONS_SCHEMA,
    "buoy_feeds": FEED_RESPONSES_SCHEMA,
    "forecast_documents": FORECAST_RESPONSES_SCHEMA,
    "buoy_snapshots": OBSERVATION_FILES_SCHEMA,
    "forecast_snapshots": FORECAST_FILES_SCHEMA,
    "raw_buoy_observations": RAW_OBSERVATIONS_SCHEMA,
    "raw_marine_forecasts": RAW_FORECASTS_SCHEMA,
}


@dataclass(frozen=True, eq=False)
class Series:
    """Table and column metadata for jobs that handle both observations and forecasts.

    `pull` identifies one fetch, and `key` is the natural key of a raw row. `event_time` names the
    event time column, and `partition_time` the column that the raw table is partitioned by.
    """

    name: str
    response_table: str
    snapshot_table: str
    file_prefix: str
    raw_table: str
    staging_model: str
    record_schema: StructType
    raw_schema: StructType
    pull: tuple[str, ...]
    key: tuple[str, ...]
    values: tuple[str, ...]
    event_time: str
    partition_time: str
    height: str


OBSERVATIONS = Series(
    name="observations",
    response_table="buoy_feeds",
    snapshot_table="buoy_snapshots",
    file_prefix="buoy_",
    raw_table="raw_buoy_observations",
    staging_model="stg_buoy_observations",
    record_schema=OBSERVATION_RECORD_SCHEMA,
    raw_schema=RAW_OBSERVATIONS_SCHEMA,
    pull=STATION_PULL_KEY,
    key=("station_id", "timestamp"),
    values=MEASURES,
    event_time="timestamp",
    partition_time="timestamp",
    height="wvht",
)
FORECASTS = Series(
    name="forecasts",
    response_table="forecast_documents",
    snapshot_table="forecast_snapshots",
    file_prefix="marine_",
    raw_table="raw_marine_forecasts",
    staging_model="stg_marine_forecasts",
    record_schema=FORECAST_RECORD_SCHEMA,
    raw_schema=RAW_FORECASTS_SCHEMA,
    pull=POINT_PULL_KEY,
    key=(*ISSUE_KEY, "valid_time"),
    values=VARIABLES,
    event_time="valid_time",
    partition_time="forecast_issued_at",
    height="wave_height",
)
ALL_SERIES = (OBSERVATIONS, FORECASTS)
