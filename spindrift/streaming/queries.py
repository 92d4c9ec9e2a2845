"""Entry points that run the streaming jobs on a directory of input tables.

Each processes all available input and returns its output table. Given a warehouse path in `into`,
a job resumes from its checkpoint; otherwise it starts from scratch in the session's shared
directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindrift.functions.naming import Prefix
from spindrift.schemas import FORECASTS, LOAD_ORDER, OBSERVATIONS
from spindrift.sources.dataset import Dataset
from spindrift.sources.snapshots import row_columns
from spindrift.streaming import alerts, intake, live


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Merge weather and wave responses as they arrive."""
    dataset = Dataset(spark, data_dir)
    job = intake.feed_ingest(
        dataset.warehouse(into), dataset.stream(OBSERVATIONS.response_table)
    )
    return job.drain().drop("row_no", "wtmp_dup", "pull_stamp", "other_fields")


def stream_forecast_ingest(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Append hourly rows from forecast responses to the raw table as they arrive."""
    dataset = Dataset(spark, data_dir)
    job = intake.forecast_ingest(
        dataset.warehouse(into), dataset.stream(FORECASTS.response_table)
    )
    return job.drain().select(*FORECASTS.key, "_row_no", *FORECASTS.values)


def stream_snapshot_load(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Append observation snapshots to the raw table as they land."""
    dataset = Dataset(spark, data_dir)
    source = dataset.stream(OBSERVATIONS.snapshot_table)
    job = intake.snapshot_load(dataset.warehouse(into), OBSERVATIONS, source)
    return job.drain().select(*row_columns(OBSERVATIONS))


def watch_site_forecasts(
    spark: SparkSession,
    data_dir: str,
    into: str | None = None,
    prefix: Prefix = ("marine_", "old_marine_"),
    default_point: tuple[float, float] = (21.5, -158.25),
) -> DataFrame:
    """Append a site's forecast snapshots as they land.

    Files without coordinates use `default_point`.
    """
    dataset = Dataset(spark, data_dir)
    source = dataset.stream(FORECASTS.snapshot_table)
    job = intake.snapshot_load(
        dataset.warehouse(into), FORECASTS, source, prefix, default_point
    )
    return job.drain().select(*row_columns(FORECASTS))


def stream_current_conditions(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Incrementally update conditions in metric units from the raw observations."""
    dataset = Dataset(spark, data_dir)
    job = live.current_conditions(
        dataset.warehouse(into), dataset.stream(OBSERVATIONS.raw_table)
    )
    return job.drain().drop(*LOAD_ORDER)


def stream_hourly_heights(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Incrementally update hourly wave height statistics from the raw observations."""
    dataset = Dataset(spark, data_dir)
    job = live.hourly_heights(
        dataset.warehouse(into), dataset.stream(OBSERVATIONS.raw_table)
    )
    return job.drain()


def stream_latest_forecast(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Incrementally update the latest forecast per point and hour from the raw forecasts."""
    dataset = Dataset(spark, data_dir)
    job = live.latest_forecast(
        dataset.warehouse(into), dataset.stream(FORECASTS.raw_table)
    )
    return job.drain().drop(*LOAD_ORDER)


def stream_forecast_accuracy(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Incrementally update forecast errors as raw forecasts and observations arrive."""
    dataset = Dataset(spark, data_dir)
    streams = dataset.stream(FORECASTS.raw_table), dataset.stream(
        OBSERVATIONS.raw_table
    )
    return live.forecast_accuracy(
        dataset.warehouse(into), *streams, dataset.stations
    ).drain()


def stream_high_wave_alerts(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Generate an alert for each session of wave heights of 2.5 metres or more."""
    dataset = Dataset(spark, data_dir)
    job = alerts.high_wave_alerts(
        dataset.warehouse(into), dataset.stream(OBSERVATIONS.raw_table)
    )
    return job.drain()
