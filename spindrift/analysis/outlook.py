"""Daily station outlook from the latest forecast, with historical error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, min_by, struct

from spindrift.functions.compass import degrees_to_compass
from spindrift.functions.errors import mean_absolute_error
from spindrift.functions.time import DEFAULT_ZONE, lead_day, to_local
from spindrift.functions.units import metres_to_feet
from spindrift.models.marts import lead_time
from spindrift.models.staging import stage
from spindrift.operators.joins import materialize_with_join_hint
from spindrift.schemas import FORECASTS, ISSUE_KEY, POINT_KEY


def build_daily_outlook(
    raw_forecasts: DataFrame, pairs: DataFrame, stations: DataFrame
) -> DataFrame:
    """Aggregate the future hours of each point's latest issue by station and local date.

    `past_mae_m` is the station's mean absolute error for forecasts with the same lead day as the
    daily peak, over the `past_pairs` pairs observed before that issue. Keys must not be null. Only
    the latest issues are staged.
    """
    issued_at = col("forecast_issued_at")
    latest_issues = materialize_with_join_hint(
        raw_forecasts.groupBy(*POINT_KEY).agg(
            F.max(issued_at).alias("forecast_issued_at")
        )
    )
    staged = stage(
        FORECASTS, raw_forecasts.join(latest_issues, list(ISSUE_KEY), "left_semi")
    )
    future_hours = staged.filter(
        (col("valid_time") > issued_at) & isnotnull("wave_height")
    )

    local_time = to_local(col("valid_time"), coalesce("time_zone", lit(DEFAULT_ZONE)))
    peak_fields = struct(
        local_time.alias("peak_at_local"),
        lead_time(),
        col("swell_wave_period").alias("swell_period_s"),
        degrees_to_compass(col("swell_wave_direction")).alias(
            "swell_direction_compass"
        ),
    )
    daily_forecasts = (
        future_hours.join(stations, list(POINT_KEY))
        .groupBy("station_id", local_time.cast("date").alias("local_date"), issued_at)
        .agg(
            count("*").alias("hour_count"),
            metres_to_feet(F.min("wave_height")).alias("min_height_ft"),
            metres_to_feet(F.max("wave_height")).alias("max_height_ft"),
            min_by(peak_fields, struct(-col("wave_height"), "valid_time")).alias(
                "peak"
            ),
        )
        .select("*", "peak.*")
        .drop("peak")
    )
    historical_errors = (
        pairs.filter((col("lead_time_hours") > 0) & isnotnull("error_m"))
        .join(
            latest_issues.withColumnRenamed("forecast_issued_at", "newest_issue"),
            list(POINT_KEY),
        )
        .filter(col("observed_at") < col("newest_issue"))
        .groupBy("station_id", "lead_day")
        .agg(
            count("*").alias("past_pairs"),
            mean_absolute_error(col("error_m")).alias("past_mae_m"),
        )
    )
    outlook = daily_forecasts.withColumn(
        "lead_day", lead_day(col("lead_time_hours"))
    ).join(historical_errors, ["station_id", "lead_day"], "left")
    return outlook.drop("lead_day").fillna({"past_pairs": 0})
