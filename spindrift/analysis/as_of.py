"""Point-in-time comparisons of forecasts and observations.

To avoid a range join, each report unions a station's forecast issues and readings into one timeline
and aggregates over preceding rows. `issues` is the output of `get_station_issues`, and `scored` is
the output of `filter_scorable`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, try_divide, when

from spindrift.functions.errors import error, root_mean_square_error
from spindrift.functions.time import HOUR, elapsed, hour_floor
from spindrift.functions.values import all_present, clamp_non_negative
from spindrift.models.staged_dataset import filter_issued_ahead
from spindrift.operators.joins import materialize_with_join_hint
from spindrift.operators.ordered import (
    max_aggregate,
    with_running_aggregates,
    total,
    with_rolling_aggregates,
    week_chunks,
)
from spindrift.operators.shape import union_all
from spindrift.schemas import FORECASTS, ISSUE_KEY, POINT_KEY
from spindrift.session import checkpoint

_STATION_ISSUE_KEY = ["station_id", "forecast_issued_at"]


def get_station_issues(forecast_keys: DataFrame, stations: DataFrame) -> DataFrame:
    """Join listed stations to the issues for their point, deduplicating `forecast_keys` first."""
    issues = forecast_keys.select(*ISSUE_KEY).distinct()
    return issues.join(stations.select("station_id", *POINT_KEY), list(POINT_KEY))


def compute_persistence_skill(
    scored: DataFrame,
    observations: DataFrame,
    issues: DataFrame,
    max_age: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Compute forecast skill per lead hour against a persistence (last observed height) baseline.

    A pair is included only if its station reported a height at the issue time or within `max_age`
    before it. Positive skill means the forecast outperforms the baseline.
    """
    heights = observations.filter(all_present("wvht")).select(
        "station_id", "timestamp", "wvht"
    )
    issue_times = issues.select(
        *_STATION_ISSUE_KEY, col("forecast_issued_at").alias("timestamp")
    )
    latest = max_aggregate(when(all_present("wvht"), struct("timestamp", "wvht")))
    timeline = union_all([heights, issue_times])
    baselines = (
        with_rolling_aggregates(
            timeline,
            ["station_id"],
            "timestamp",
            max_age,
            {"latest": latest},
            closed="both",
        )
        .filter(all_present("forecast_issued_at", "latest"))
        .select(*_STATION_ISSUE_KEY, col("latest.wvht").alias("baseline"))
    )
    forecast_rmse = root_mean_square_error(col("error_m"))
    persistence_rmse = root_mean_square_error(error(col("wvht"), col("baseline")))
    return (
        scored.join(materialize_with_join_hint(baselines), _STATION_ISSUE_KEY)
        .groupBy("lead_time_hours")
        .agg(
            count("*").alias("pairs"),
            forecast_rmse.alias("forecast_rmse_m"),
            persistence_rmse.alias("persistence_rmse_m"),
            (1 - F.pow(try_divide(forecast_rmse, persistence_rmse), 2)).alias("skill"),
        )
    )


def interpolate_forecast_at_observations(
    forecasts: DataFrame, observations: DataFrame, issues: DataFrame
) -> DataFrame:
    """Linearly interpolate the hourly forecast to the timestamp of each observed height.

    Uses only the latest issue as of the observation. Missing values do not fall back to older issues.
    """
    heights = observations.filter(all_present("wvht")).select(
        "station_id", "timestamp", "wvht"
    )
    issue_fields = struct("forecast_issued_at", *POINT_KEY)
    issue_times = issues.select(
        "station_id",
        col("forecast_issued_at").alias("timestamp"),
        issue_fields.alias("issue"),
    )
    with_latest_issue = with_running_aggregates(
        checkpoint(union_all([heights, issue_times])).withColumn(
            "is_reading", all_present("wvht")
        ),
        ["station_id"],
        ["timestamp", "is_reading"],
        week_chunks("timestamp"),
        before={"latest": max_aggregate(col("issue"))},
    )
    hour = hour_floor(col("timestamp"))
    readings = with_latest_issue.filter("is_reading").select(
        "station_id", "timestamp", "wvht", "latest.*"
    )
    join_keys = list(FORECASTS.key)
    for name, valid_time in {"start": hour, "end": hour + lit(HOUR)}.items():
        # Staged forecasts are already partitioned and sorted by the join keys, so need no shuffle.
        forecast_heights = forecasts.select(
            *join_keys, col("wave_height").alias(name)
        ).hint("merge")
        readings = readings.withColumn("valid_time", valid_time).join(
            forecast_heights, join_keys, "left"
        )

    start, end = col("start"), col("end")
    fraction = elapsed(hour, col("timestamp"), HOUR)
    return readings.select(
        "station_id",
        "timestamp",
        col("wvht").alias("observed_m"),
        "forecast_issued_at",
        when(fraction == 0, start)
        .otherwise(start + (end - start) * fraction)
        .alias("forecast_m"),
    )


def apply_trailing_bias_correction(
    forecasts: DataFrame,
    scored: DataFrame,
    issues: DataFrame,
    lookback: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Correct each forecast height by its station's mean error in the `lookback` before the issue.

    Observations at or after the issue time are excluded to prevent data leakage.
    """
    errors = scored.groupBy("station_id", col("observed_at").alias("at")).agg(
        count("*").alias("pairs"), F.sum("error_m").alias("errors")
    )
    issue_times = issues.withColumn("at", col("forecast_issued_at"))
    aggregates = {
        "history_pairs": total(col("pairs")),
        "history_errors": total(col("errors")),
    }
    biases = (
        with_rolling_aggregates(
            union_all([errors, issue_times]),
            ["station_id"],
            "at",
            lookback,
            aggregates,
            closed="left",
        )
        .filter(all_present("forecast_issued_at"))
        .select(
            *issues.columns,
            coalesce("history_pairs", lit(0)).alias("history_pairs"),
            coalesce(try_divide("history_errors", "history_pairs"), lit(0.0)).alias(
                "bias_m"
            ),
        )
    )
    predictions = filter_issued_ahead(forecasts).filter(all_present("wave_height"))
    return predictions.join(materialize_with_join_hint(biases), list(ISSUE_KEY)).select(
        *_STATION_ISSUE_KEY,
        "valid_time",
        "history_pairs",
        "bias_m",
        col("wave_height").alias("raw_m"),
        clamp_non_negative(col("wave_height") + col("bias_m")).alias("corrected_m"),
    )
