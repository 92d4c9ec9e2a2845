"""Tables updated incrementally from streams of raw rows, including corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.types import StructType

from spindrift.functions.errors import error
from spindrift.functions.time import hour_floor
from spindrift.models import marts
from spindrift.models.staging import drop_null_keys
from spindrift.operators.joins import materialize_with_join_hint
from spindrift.schemas import (
    FORECASTS,
    LOAD_ORDER,
    OBSERVATIONS,
    PAIR_KEY,
    POINT_KEY,
    VARIABLES,
    Series,
)
from spindrift.session import map_concurrently
from spindrift.sources.arrivals import StreamSource, union_sources
from spindrift.storage.tables import VersionedTable
from spindrift.storage.warehouse import Warehouse
from spindrift.streaming.job import Changes, StreamJob, find_newer_rows


def current_conditions(warehouse: Warehouse, raw: StreamSource) -> StreamJob:
    """Build a job that keeps the latest loaded conditions per station and time, in metric units."""
    source = raw.transform(lambda df: marts.build_metric_conditions(df, *LOAD_ORDER))
    return _latest_rows_job(
        warehouse, "live_conditions", source, OBSERVATIONS.key, LOAD_ORDER
    )


def latest_forecast(warehouse: Warehouse, raw: StreamSource) -> StreamJob:
    """Build a job that keeps the most recently issued forecast for each point and hour.

    Reloading an older forecast never overwrites a newer one.
    """
    key = (*POINT_KEY, "valid_time")
    order = ("forecast_issued_at", *LOAD_ORDER)
    source = _select_keyed_rows(FORECASTS, raw, *key, *order, *VARIABLES)
    return _latest_rows_job(warehouse, "live_forecasts", source, key, order)


def hourly_heights(warehouse: Warehouse, raw: StreamSource) -> StreamJob:
    """Build a job that maintains wave height statistics per station and hour.

    A running aggregate cannot retract a corrected reading, so the job stores the latest readings
    and recomputes the affected hours from them.
    """
    source = _select_heights(OBSERVATIONS, raw)
    readings_table = _get_or_create_table(
        warehouse, "live_hourly_readings", "timestamp", source.schema
    )
    key = ["station_id", "hour_start"]

    def with_hour(df: DataFrame) -> DataFrame:
        return df.withColumn("hour_start", hour_floor(col("timestamp")))

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(
            count("*").alias("observations"),
            count("wvht").alias("readings"),
            avg("wvht").alias("mean_height_m"),
            F.max("wvht").alias("max_height_m"),
        )

    schema = aggregate_hourly(with_hour(readings_table.read([]))).schema
    hourly_table = _get_or_create_table(
        warehouse, "live_hourly_heights", "hour_start", schema
    )

    def process_batch(batch_df: DataFrame) -> None:
        changes = find_newer_rows(
            readings_table, batch_df, OBSERVATIONS.key, LOAD_ORDER
        )
        changed_keys_df = materialize_with_join_hint(
            with_hour(changes.rows).select(*key).distinct()
        )
        readings_df = with_hour(changes.applied()).join(
            changed_keys_df, key, "left_semi"
        )
        Changes(hourly_table, aggregate_hourly(readings_df), key).commit()
        changes.commit()

    return StreamJob("hourly_heights", source, process_batch, hourly_table)


def forecast_accuracy(
    warehouse: Warehouse,
    raw_forecasts: StreamSource,
    raw_observations: StreamSource,
    stations_df: DataFrame,
) -> StreamJob:
    """Build a job that maintains the wave height error of each forecast-observation pair.

    Either side may arrive or be corrected first. Both streams run in a single query, so the tables
    have one writer and one checkpoint.
    """
    streams = {
        FORECASTS: _select_heights(FORECASTS, raw_forecasts),
        OBSERVATIONS: _select_heights(OBSERVATIONS, raw_observations),
    }
    state_tables = {
        series: _get_or_create_table(
            warehouse, f"live_accuracy_{series.name}", series.event_time, source.schema
        )
        for series, source in streams.items()
    }

    def compute_errors(
        forecasts_df: DataFrame, observations_df: DataFrame
    ) -> DataFrame:
        return marts.join_by_hour(forecasts_df, observations_df, stations_df).select(
            "station_id",
            "observed_at",
            "valid_time",
            "forecast_issued_at",
            marts.lead_time(),
            col("wave_height").alias("forecast_wave_height_m"),
            col("wvht").alias("observed_wave_height_m"),
            error(col("wvht"), col("wave_height")).alias("wave_height_error_m"),
        )

    schema = compute_errors(*(table.read([]) for table in state_tables.values())).schema
    accuracy_table = _get_or_create_table(
        warehouse, "live_accuracy", "valid_time", schema
    )
    join_key = [*POINT_KEY, "valid_time"]

    def with_join_key(observations_df: DataFrame) -> DataFrame:
        joined_df = observations_df.join(
            stations_df.select("station_id", *POINT_KEY), "station_id"
        )
        return joined_df.withColumn("valid_time", hour_floor(col("timestamp")))

    def process_batch(batch_df: DataFrame) -> None:
        def find_changes(series: Series) -> Changes:
            series_df = batch_df.filter(col("series") == series.name)
            table = state_tables[series]
            return find_newer_rows(
                table, series_df.select(*table.schema().names), series.key, LOAD_ORDER
            )

        forecast_changes, observation_changes = map_concurrently(
            warehouse.spark, find_changes, streams
        )
        changed_keys_df = forecast_changes.rows.select(join_key).union(
            with_join_key(observation_changes.rows).select(join_key)
        )
        changed_keys_df = materialize_with_join_hint(changed_keys_df.distinct())
        # An observation and its matching forecast hour always have the same partition value.
        forecasts_df = forecast_changes.applied(observation_changes.periods).join(
            changed_keys_df, join_key, "left_semi"
        )
        observations_df = with_join_key(
            observation_changes.applied(forecast_changes.periods)
        )
        observations_df = observations_df.join(
            changed_keys_df, join_key, "left_semi"
        ).drop(*join_key)
        Changes(
            accuracy_table, compute_errors(forecasts_df, observations_df), PAIR_KEY
        ).commit()
        map_concurrently(
            warehouse.spark, Changes.commit, (forecast_changes, observation_changes)
        )

    combined_source = union_sources(
        "series", {series.name: source for series, source in streams.items()}
    )
    return StreamJob(
        "forecast_accuracy", combined_source, process_batch, accuracy_table
    )


def _select_keyed_rows(
    series: Series, raw: StreamSource, *columns: str
) -> StreamSource:
    return raw.transform(lambda df: drop_null_keys(series, df).select(*columns))


def _select_heights(series: Series, raw: StreamSource) -> StreamSource:
    return _select_keyed_rows(series, raw, *series.key, series.height, *LOAD_ORDER)


def _get_or_create_table(
    warehouse: Warehouse, name: str, time_column: str, schema: StructType
) -> VersionedTable:
    table = warehouse.versioned(name, time_column)
    table.create(schema)
    return table


def _latest_rows_job(
    warehouse: Warehouse,
    name: str,
    source: StreamSource,
    key: Sequence[str],
    order: Sequence[str],
) -> StreamJob:
    """Build a job that upserts the latest row per key according to `order`.

    The last key column is the time column used to partition the table.
    """
    table = _get_or_create_table(warehouse, name, key[-1], source.schema)
    return StreamJob(
        name,
        source,
        lambda batch_df: find_newer_rows(table, batch_df, key, order).commit(),
        table,
    )
