"""The analysis-ready tables: observed conditions, forecasts, and forecast accuracy.

Observations and forecasts share a naming convention in which column names end with their unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spindrift.functions.compass import degrees_to_compass
from spindrift.functions.errors import abs_error, error
from spindrift.functions.time import DEFAULT_ZONE, hour_floor, lead_hours, to_local
from spindrift.functions.units import celsius_to_fahrenheit, metres_to_feet
from spindrift.operators.ranges import join_range_partitioned
from spindrift.schemas import FORECASTS, OBSERVATIONS, POINT_KEY

CONDITIONS_MART = "fct_surf_conditions"
METRIC_CONDITIONS_MART = "fct_surf_conditions_metric"
FORECAST_MART = "fct_marine_forecasts"
ACCURACY_MART = "fct_forecast_accuracy"

# The forecast and conditions mart columns that `build_accuracy` reports on.
HEIGHT_COLUMNS = ("wave_height_m", "swell_height_m")
FORECAST_HEIGHT_COLUMNS = (*FORECASTS.key, "lead_time_hours", *HEIGHT_COLUMNS)
OBSERVED_HEIGHT_COLUMNS = (*OBSERVATIONS.key, *HEIGHT_COLUMNS)

# Maps each source measure to its column name in the conditions marts.
CONDITION_COLUMN_MAP = {
    "wvht": "wave_height_m",
    "swh": "swell_height_m",
    "swp": "swell_period_s",
    "swd": "swell_direction_compass",
    "wwh": "wind_wave_height_m",
    "wwp": "wind_wave_period_s",
    "wwd": "wind_wave_direction_compass",
    "steepness": "steepness",
    "apd": "avg_period_s",
    "mwd": "wave_direction_deg",
    "wspd": "wind_speed_ms",
    "wdir": "wind_direction_deg",
    "wtmp": "water_temp_c",
}


class SeveralSites(ValueError):
    """Raised when data from multiple stations or points would be joined on the hour alone."""


def require_single_site(forecast_df: DataFrame, observed_df: DataFrame) -> None:
    """Raise `SeveralSites` if there is more than one point or more than one station."""
    for sites in (forecast_df.select(*POINT_KEY), observed_df.select("station_id")):
        if len(sample := sites.dropna().distinct().take(2)) > 1:
            raise SeveralSites(
                f"Several sites need a station list: {sample[0]} and {sample[1]}"
            )


def build_metric_conditions(observations: DataFrame, *extra_cols: str) -> DataFrame:
    """Rename measures to their published names without converting units, keeping `extra_cols`."""
    renamed = (
        col(measure).alias(name) for measure, name in CONDITION_COLUMN_MAP.items()
    )
    return observations.select(*OBSERVATIONS.key, *renamed, *extra_cols)


def build_conditions(
    observations: DataFrame, timezone: str = DEFAULT_ZONE
) -> DataFrame:
    """Enrich staged observations with local time, feet, Fahrenheit and compass labels."""
    return build_metric_conditions(observations).select(
        "station_id",
        *_utc_and_local("timestamp", timezone),
        *_metres_and_feet("wave_height", "wave_height_m"),
        *_metres_and_feet("swell_height", "swell_height_m"),
        "swell_period_s",
        "swell_direction_compass",
        "avg_period_s",
        *_metres_and_feet("wind_wave_height", "wind_wave_height_m"),
        "wind_wave_period_s",
        "wind_wave_direction_compass",
        "steepness",
        *_degrees_and_compass("wave_direction", "wave_direction_deg"),
        "wind_speed_ms",
        *_degrees_and_compass("wind_direction", "wind_direction_deg"),
        "water_temp_c",
        celsius_to_fahrenheit(col("water_temp_c")).alias("water_temp_f"),
    )


def forecasts(staged: DataFrame, timezone: str = DEFAULT_ZONE) -> DataFrame:
    """Enrich staged forecasts with local times, lead time, feet and compass labels."""
    return staged.select(
        *POINT_KEY,
        *_utc_and_local("forecast_issued_at", timezone),
        *_utc_and_local("valid_time", timezone),
        lead_time(),
        *_metres_and_feet("wave_height", "wave_height"),
        *_metres_and_feet("swell_height", "swell_wave_height"),
        col("swell_wave_period").alias("swell_period_s"),
        col("wave_period").alias("avg_period_s"),
        *_degrees_and_compass("wave_direction", "wave_direction"),
        *_degrees_and_compass("swell_direction", "swell_wave_direction"),
        *_metres_and_feet("wind_wave_height", "wind_wave_height"),
        col("wind_wave_period").alias("wind_wave_period_s"),
        *_degrees_and_compass("wind_wave_direction", "wind_wave_direction"),
    )


def lead_time() -> Column:
    """Compute the `lead_time_hours` column for a forecast row."""
    return lead_hours(col("forecast_issued_at"), col("valid_time")).alias(
        "lead_time_hours"
    )


def join_by_hour(
    forecast_df: DataFrame,
    observed_df: DataFrame,
    stations: DataFrame | None = None,
    partition_by_time: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join each forecast to the observations made at its point during its valid hour.

    `stations` maps stations to points; unlisted stations are dropped. The observation's `timestamp`
    is renamed to `observed_at`. The join key includes the hour, so a high-volume station does not
    cause skew.

    Without `stations`, the hour is the only join key. This is meant for single-site data: otherwise
    it would match every point to every station, which `require_single_site` guards against.

    With `partition_by_time`, the result is range-partitioned by hour, ready to write by period.
    Both inputs are then read more than once and should be materialised. `tasks` sets the join
    parallelism. It defaults to the session's shuffle partitions or, with `partition_by_time`, to a
    count determined by an extra scan.
    """
    join_keys = ["valid_time"]
    hourly = observed_df.withColumn("valid_time", hour_floor(col("timestamp")))
    if stations is not None and tasks and not partition_by_time:
        # Spark normalises floating-point join keys, so joining on coordinates would add a shuffle.
        join_keys += ["station_id"]
        forecast_df = forecast_df.join(
            stations.select("station_id", *POINT_KEY), list(POINT_KEY)
        )
    elif stations is not None:
        join_keys += POINT_KEY
        hourly = hourly.join(stations.select("station_id", *POINT_KEY), "station_id")
    if partition_by_time:
        joined = join_range_partitioned(forecast_df, hourly, join_keys, tasks)
    else:
        if tasks:
            forecast_df = forecast_df.repartition(tasks, *join_keys)
            hourly = hourly.repartition(tasks, *join_keys)
        # Both sides grow with the history, yet compress so well that Spark might broadcast one.
        # The hint forces a sort-merge join, which can spill to disk.
        joined = forecast_df.join(hourly.hint("merge"), join_keys)
    return joined.withColumnRenamed("timestamp", "observed_at")


def build_accuracy(
    forecast_mart: DataFrame,
    conditions_mart: DataFrame,
    stations: DataFrame | None = None,
    partition_by_time: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Compute height errors for each forecast-observation pair from `join_by_hour`.

    With `stations`, each row starts with the `station_id` and `observed_at` of its observation.
    """

    def alias_heights(prefix: str) -> list[Column]:
        return [col(name).alias(f"{prefix}_{name}") for name in HEIGHT_COLUMNS]

    def compare_measure(name: str) -> list[Column]:
        predicted = col(f"forecast_{name}_m")
        observed = col(f"observed_{name}_m")
        return [
            predicted,
            observed,
            error(observed, predicted).alias(f"{name}_error_m"),
        ]

    # Lead time is derived from these columns after the join, to avoid shuffling and sorting it.
    time_cols = ["valid_time", "forecast_issued_at"]
    pairs = join_by_hour(
        forecast_mart.select(*POINT_KEY, *time_cols, *alias_heights("forecast")),
        conditions_mart.select(*OBSERVATIONS.key, *alias_heights("observed")),
        stations,
        partition_by_time,
        tasks,
    )
    wave_abs_error = abs_error(
        col("observed_wave_height_m"), col("forecast_wave_height_m")
    )
    return pairs.select(
        *(() if stations is None else ("station_id", "observed_at")),
        *time_cols,
        lead_time(),
        *compare_measure("wave_height"),
        wave_abs_error.alias("wave_height_abs_error_m"),
        *compare_measure("swell_height"),
    )


def summarize_coverage(conditions_mart: DataFrame) -> DataFrame:
    """Return one row with the observation count and the earliest and latest timestamps."""
    return conditions_mart.agg(
        count("*").alias("condition_rows"),
        F.min("timestamp").alias("earliest"),
        F.max("timestamp").alias("latest"),
    )


def _utc_and_local(name: str, timezone: str) -> list[Column]:
    return [col(name), to_local(col(name), timezone).alias(f"{name}_local")]


def _metres_and_feet(name: str, source: str) -> list[Column]:
    return [
        col(source).alias(f"{name}_m"),
        metres_to_feet(col(source)).alias(f"{name}_ft"),
    ]


def _degrees_and_compass(name: str, source: str) -> list[Column]:
    label = degrees_to_compass(col(source))
    return [col(source).alias(f"{name}_deg"), label.alias(f"{name}_compass")]
