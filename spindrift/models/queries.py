"""Entry points for building and publishing models from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindrift.models import marts
from spindrift.models.staging import publish_view, stage
from spindrift.operators.ranges import required_task_count
from spindrift.schemas import ALL_SERIES, FORECASTS, OBSERVATIONS, Series
from spindrift.sources.dataset import Dataset


def _read_staged(spark: SparkSession, data_dir: str, series: Series) -> DataFrame:
    return stage(series, Dataset(spark, data_dir).raw(series))


def stage_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest observation record per station and timestamp."""
    return publish_view(
        OBSERVATIONS.staging_model, _read_staged(spark, data_dir, OBSERVATIONS)
    )


def stage_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest forecast record per point, issue time and valid hour."""
    return publish_view(
        FORECASTS.staging_model, _read_staged(spark, data_dir, FORECASTS)
    )


def conditions_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish observed conditions with local time, feet, Fahrenheit and compass labels."""
    return publish_view(
        marts.CONDITIONS_MART,
        marts.build_conditions(_read_staged(spark, data_dir, OBSERVATIONS)),
    )


def conditions_metric_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish observed conditions in metric units only."""
    observations = _read_staged(spark, data_dir, OBSERVATIONS)
    return publish_view(
        marts.METRIC_CONDITIONS_MART, marts.build_metric_conditions(observations)
    )


def forecast_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish forecasts with local times, lead time, feet and compass labels."""
    return publish_view(
        marts.FORECAST_MART, marts.forecasts(_read_staged(spark, data_dir, FORECASTS))
    )
