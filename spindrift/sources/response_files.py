"""Recursively read response bodies saved as files under a folder.

A file's pull time is the last `yyyyMMddTHHmmssZ` timestamp in its path, either in the file name
(`46225_20240102T130000Z.txt`) or in a parent folder (`20240102T130000Z/46225.txt`). Empty files
are also read as responses and are quarantined during ingestion.
"""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    substring_index,
)

from spindrift.functions.naming import base_name
from spindrift.functions.time import parse_pull_stamp, run_id, time_literal
from spindrift.functions.values import all_present
from spindrift.operators.shape import conform_to_schema
from spindrift.schemas import (
    FEED_RESPONSES_SCHEMA,
    FORECAST_RESPONSES_SCHEMA,
    POINT_KEY,
)
from spindrift.sources.feeds import FEEDS
from spindrift.sources.listing import FileSystemCache, list_files

_FILES_PER_TASK = 200
_POINT_FILENAME_PATTERN = r"\A(-?\d+(?:\.\d+)?)_(-?\d+(?:\.\d+)?)(?:_|\.json\z)"


def read_feed_files(
    spark: SparkSession, folder: str, pulled_at: datetime | None = None
) -> DataFrame:
    """Read feed responses from files named `STATION[_STAMP].txt` and `STATION[_STAMP].spec`.

    `pulled_at` is the fallback for paths without a timestamp. If omitted, they raise an error.
    """
    files = _read_bodies(spark, folder, rf"\.({'|'.join(FEEDS)})\z", pulled_at)
    key_columns = {
        "station_id": regexp_extract("name", r"\A[^_.]*", 0),
        "feed": substring_index("name", ".", -1),
    }
    return conform_to_schema(files.withColumns(key_columns), FEED_RESPONSES_SCHEMA)


def read_document_files(
    spark: SparkSession, folder: str, pulled_at: datetime | None = None
) -> DataFrame:
    """Read forecast responses from files named `LATITUDE_LONGITUDE[_STAMP].json`.

    `pulled_at` is the fallback for paths without a timestamp. If omitted, they raise an error.
    """
    files = _read_bodies(spark, folder, r"_.*\.json\z", pulled_at)
    point_columns = {
        name: regexp_extract("name", _POINT_FILENAME_PATTERN, group).try_cast("double")
        for group, name in enumerate(POINT_KEY, start=1)
    }
    return conform_to_schema(
        files.withColumns(point_columns).filter(all_present(*POINT_KEY)),
        FORECAST_RESPONSES_SCHEMA,
    )


def _read_bodies(
    spark: SparkSession, folder: str, pattern: str, pulled_at: datetime | None
) -> DataFrame:
    @arrow_udf("binary")
    def read_contents(paths: pa.Array) -> pa.Array:
        fs_cache, bodies = FileSystemCache(), []
        for file_path in paths.to_pylist():
            with fs_cache.open(file_path) as file:
                bodies.append(file.read())
        return pa.array(bodies, pa.binary())

    path = col("file_path")
    files = list_files(spark, folder).filter(base_name(path).rlike(pattern))
    files = files.repartition(1 + files.count() // _FILES_PER_TASK, path)
    path_timestamp = parse_pull_stamp(regexp_extract(path, r".*(\d{8}T\d{6}Z)", 1))
    missing_time_error = raise_error(concat(lit("No pull time is known for "), path))
    pull_time = coalesce(
        path_timestamp, time_literal(pulled_at) if pulled_at else missing_time_error
    )
    return files.select(
        base_name(path).alias("name"),
        pull_time.alias("pulled_at"),
        run_id(pull_time).alias("run_id"),
        lit(200).alias("http_status"),
        read_contents(path).cast("string").alias("body"),
    )
