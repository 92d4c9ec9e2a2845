"""Reports on successive forecast issues, independent of observations.

Inputs are staged forecasts with non-null keys. Several reports use a window partitioned by point
and hour. Each partition holds one row per issue within the forecast horizon, so its size is bounded
regardless of history length or skew across points, and it needs no further splitting.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    first,
    lag,
    last,
    lit,
    max_by,
    signum,
    stddev_pop,
    struct,
    when,
)

from spindrift.functions.time import HOUR
from spindrift.functions.values import all_present
from spindrift.models.marts import lead_time
from spindrift.models.staged_dataset import filter_issued_ahead
from spindrift.operators.ordered import (
    max_aggregate,
    with_running_aggregates,
    week_chunks,
)
from spindrift.operators.runs import Runs
from spindrift.schemas import ISSUE_KEY, POINT_KEY, VARIABLES
from spindrift.session import checkpoint

POINT_HOUR_KEY = (*POINT_KEY, "valid_time")


def get_latest_per_hour(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast with a height per point and hour, issued at or before that hour."""
    latest = (
        _filter_heights_issued_by_valid_time(forecasts)
        .groupBy(*POINT_HOUR_KEY)
        .agg(
            F.max("forecast_issued_at").alias("forecast_issued_at"),
            count("*").alias("issues"),
            *(max_by(name, "forecast_issued_at").alias(name) for name in VARIABLES),
        )
    )
    return latest.select(
        *POINT_HOUR_KEY, "forecast_issued_at", lead_time(), "issues", *VARIABLES
    )


def compute_revisions(forecasts: DataFrame) -> DataFrame:
    """Compute each hour's change in forecast height from the previous issue and the first issue.

    A `reversal` is a change with the opposite sign to the previous non-zero change.
    """
    height = col("wave_height")
    change = col("change_m")
    issue_window = Window.partitionBy(*POINT_HOUR_KEY).orderBy("forecast_issued_at")
    preceding_window = issue_window.rowsBetween(Window.unboundedPreceding, -1)
    changes = forecasts.filter(height.isNotNull()).select(
        *ISSUE_KEY,
        "valid_time",
        lag("forecast_issued_at").over(issue_window).alias("previous_issued_at"),
        height.alias("wave_height_m"),
        (height - lag(height).over(issue_window)).alias("change_m"),
        (height - first(height).over(preceding_window)).alias("drift_m"),
    )
    previous_sign = last(when(change != 0, signum(change)), True).over(preceding_window)
    is_reversal = (signum(change) * previous_sign).eqNullSafe(-1)
    return changes.withColumn("reversal", is_reversal).filter(
        all_present("previous_issued_at")
    )


def compute_lagged_ensemble(
    forecasts: DataFrame, max_age: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Compute each hour's height mean and spread over issues within `max_age` of the latest."""
    issued_at = col("forecast_issued_at")
    return (
        _filter_heights_issued_by_valid_time(forecasts)
        .withColumn(
            "newest_issue", F.max(issued_at).over(Window.partitionBy(*POINT_HOUR_KEY))
        )
        .filter(issued_at >= col("newest_issue") - lit(max_age))
        .groupBy(*POINT_HOUR_KEY, "newest_issue")
        .agg(
            count("*").alias("members"),
            avg("wave_height").alias("mean_m"),
            stddev_pop("wave_height").alias("spread_m"),
            F.min("wave_height").alias("min_m"),
            F.max("wave_height").alias("max_m"),
        )
    )


def flag_unchanged_reissues(forecasts: DataFrame) -> DataFrame:
    """Flag issues that repeat the previous issue's values, as happens between model runs.

    `first_seen_at` is the issue time at which the repeated values first appeared.
    """
    issued_at = col("forecast_issued_at")
    variables = struct(*VARIABLES)
    issue_window = Window.partitionBy(*POINT_HOUR_KEY).orderBy(issued_at)
    # Compare each hour with the most recent earlier issue that covers it. The latest of those
    # matches is the immediately preceding issue, provided the two overlap by at least one hour.
    compared = (
        forecasts.select(
            *ISSUE_KEY,
            lag(issued_at).over(issue_window).alias("partner"),
            (variables != lag(variables).over(issue_window)).alias("differs"),
        )
        .groupBy(*ISSUE_KEY, "partner")
        .agg(count("*").alias("shared"), count_if("differs").alias("changed"))
        .groupBy(*ISSUE_KEY)
        .agg(F.max(struct("partner", "shared", "changed")).alias("overlap"))
    )

    def with_preceding_max(df: DataFrame, name: str, value: Column) -> DataFrame:
        order_by = "forecast_issued_at"
        return with_running_aggregates(
            df,
            POINT_KEY,
            [order_by],
            week_chunks(order_by),
            before={name: max_aggregate(value)},
        )

    overlaps_previous = col("overlap.partner") == col("previous_issue")
    is_repeat = col("is_repeat")
    flagged = with_preceding_max(
        checkpoint(compared), "previous_issue", issued_at
    ).select(
        *ISSUE_KEY,
        when(overlaps_previous, col("overlap.shared"))
        .otherwise(0)
        .alias("shared_hours"),
        when(overlaps_previous, col("overlap.changed"))
        .otherwise(0)
        .alias("changed_hours"),
        (overlaps_previous & (col("overlap.changed") == 0))
        .eqNullSafe(True)
        .alias("is_repeat"),
    )
    with_original = with_preceding_max(flagged, "original", when(~is_repeat, issued_at))
    first_seen = when(is_repeat, col("original")).otherwise(issued_at)
    return with_original.select(*flagged.columns, first_seen.alias("first_seen_at"))


def find_long_swell_windows(
    forecasts: DataFrame,
    min_height_m: float = 1,
    min_period_s: float = 10,
    min_hours: int = 3,
) -> DataFrame:
    """Find consecutive future hours per issue where long-period swell exceeds the wind sea."""
    swell, period, wind_sea = map(
        col, ("swell_wave_height", "swell_wave_period", "wind_wave_height")
    )
    is_swell_dominant = wind_sea.isNull() | (wind_sea < swell)
    is_long_swell = (swell >= min_height_m) & (period >= min_period_s)
    qualifying_hours = filter_issued_ahead(forecasts).filter(
        is_long_swell & is_swell_dominant
    )

    def is_next_hour(previous: Column, current: Column) -> Column:
        return current["valid_time"] - previous["valid_time"] == lit(HOUR)

    runs = Runs(ISSUE_KEY, "valid_time", is_next_hour)
    aggregates = {
        "peak_swell_m": max_aggregate(swell),
        "longest_period_s": max_aggregate(period),
    }
    return (
        runs.summarise(qualifying_hours, aggregates)
        .filter(col("run_length") >= min_hours)
        .select(
            *ISSUE_KEY,
            col("run_start").alias("first_hour"),
            col("run_end").alias("last_hour"),
            col("run_length").alias("hour_count"),
            *aggregates,
        )
    )


def _filter_heights_issued_by_valid_time(forecasts: DataFrame) -> DataFrame:
    issued_by_valid_time = col("forecast_issued_at") <= col("valid_time")
    return forecasts.filter(issued_by_valid_time & all_present("wave_height"))
