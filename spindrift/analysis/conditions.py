"""Observed sea conditions per station. `observations` must be staged and have non-null keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    least,
    lit,
    max_by,
    min_by,
    mode,
    month,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
    year,
)

from spindrift.functions.compass import degrees_to_compass, mean_bearing
from spindrift.functions.time import (
    DAY,
    DEFAULT_ZONE,
    HOUR,
    MICROSECOND,
    elapsed,
    hour_floor,
    period_number,
    period_start,
    to_local,
)
from spindrift.functions.values import all_present
from spindrift.operators.ordered import (
    max_aggregate,
    min_aggregate,
    with_running_aggregates,
    total,
    with_rolling_aggregates,
    week_chunks,
)
from spindrift.operators.quantiles import exact_quantiles
from spindrift.operators.runs import Runs
from spindrift.operators.shape import union_tagged
from spindrift.session import checkpoint

HIGH_WAVE_THRESHOLD_M = 2.0
EULER_GAMMA = 0.5772156649


def compute_station_coverage(
    observation_keys: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute observation count and time range per station, including empty and unlisted stations.

    Only key columns are read, so the input may be raw rows. Null keys are grouped and counted.
    """
    timestamp = col("timestamp")
    observed = observation_keys.select("station_id", timestamp).distinct()
    entries = union_tagged(
        "entry", {"observed": observed, "listed": stations.select("station_id")}
    )
    return entries.groupBy("station_id").agg(
        bool_or(col("entry") == "listed").alias("listed"),
        count_if(col("entry") == "observed").alias("observations"),
        F.min(timestamp).alias("earliest"),
        F.max(timestamp).alias("latest"),
        count_distinct(timestamp.cast("date")).alias("days_observed"),
    )


def aggregate_hourly(observations: DataFrame) -> DataFrame:
    """Aggregate observations by station and hour to match the forecast granularity."""
    timestamp = col("timestamp")
    return observations.groupBy(
        "station_id", hour_floor(timestamp).alias("hour_start")
    ).agg(
        F.count("*").alias("observations"),
        avg("wvht").alias("mean_height_m"),
        F.max("wvht").alias("max_height_m"),
        avg("swp").alias("mean_swell_period_s"),
        avg("wspd").alias("mean_wind_ms"),
        max_by("steepness", _timestamp_if_not_null("steepness")).alias("steepness"),
        mean_bearing(col("mwd")).alias("mean_direction_deg"),
    )


def aggregate_by_local_day(
    observations: DataFrame, stations: DataFrame, default_zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Aggregate by station and local date, using `default_zone` if a station has no time zone."""
    with_time_zone = observations.join(
        stations.select("station_id", "time_zone"), "station_id", "left"
    )
    local_time = to_local(col("timestamp"), coalesce("time_zone", lit(default_zone)))
    peak_sort_key = when(all_present("wvht"), struct(-col("wvht"), "timestamp"))
    return (
        with_time_zone.withColumn("local_time", local_time)
        .groupBy("station_id", col("local_time").cast("date").alias("local_date"))
        .agg(
            F.count("*").alias("observations"),
            F.min("wvht").alias("min_height_m"),
            avg("wvht").alias("mean_height_m"),
            F.max("wvht").alias("max_height_m"),
            min_by("local_time", peak_sort_key).alias("peak_at_local"),
            mode("swd", deterministic=True).alias("main_swell_compass"),
            avg("wtmp").alias("mean_water_temp_c"),
        )
    )


def get_latest_conditions(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each listed station's latest non-null wave height, wind speed and water temperature.

    `hours_behind` is the station's lag behind the most recent observation on the same coast.
    """

    def latest_non_null(
        measure: str, value_alias: str, time_alias: str
    ) -> list[Column]:
        timestamp = _timestamp_if_not_null(measure)
        return [
            max_by(measure, timestamp).alias(value_alias),
            F.max(timestamp).alias(time_alias),
        ]

    latest = observations.groupBy("station_id").agg(
        F.max("timestamp").alias("last_seen"),
        *latest_non_null("wvht", "wave_height_m", "wave_at"),
        *latest_non_null("wspd", "wind_speed_ms", "wind_at"),
        *latest_non_null("wtmp", "water_temp_c", "water_at"),
    )
    coast_last_seen = F.max("last_seen").over(Window.partitionBy("coast"))
    conditions = stations.select("station_id", "station_name", "coast").join(
        latest, "station_id"
    )
    return conditions.withColumn(
        "hours_behind", elapsed(col("last_seen"), coast_last_seen, HOUR)
    )


def rolling_day(observations: DataFrame) -> DataFrame:
    """Compute trailing 24-hour wave statistics for each observation, including the current row."""
    height = col("wvht")
    aggregates = {
        "readings_24h": total(height.isNotNull().cast("long")),
        "sum_24h_m": total(height),
        "min_24h_m": min_aggregate(height),
        "max_24h_m": max_aggregate(height),
        "earliest": min_aggregate(
            when(height.isNotNull(), struct("timestamp", "wvht"))
        ),
    }
    return with_rolling_aggregates(
        observations, ["station_id"], "timestamp", DAY, aggregates, closed="right"
    ).select(
        "station_id",
        "timestamp",
        height.alias("wave_height_m"),
        "readings_24h",
        try_divide("sum_24h_m", "readings_24h").alias("mean_24h_m"),
        "min_24h_m",
        "max_24h_m",
        (height - col("earliest.wvht")).alias("change_24h_m"),
    )


def detect_high_wave_events(
    observations: DataFrame,
    threshold_m: float = HIGH_WAVE_THRESHOLD_M,
    max_gap: timedelta = timedelta(hours=3),
    min_duration: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Detect high-wave events per station; a low reading or a gap over `max_gap` ends an event."""

    def is_same_run(previous: Column, current: Column) -> Column:
        within_max_gap = current["timestamp"] - previous["timestamp"] <= lit(max_gap)
        # Low readings also form runs, so each calm period collapses to a single row.
        return (previous["is_high"] == current["is_high"]) & (
            within_max_gap | ~current["is_high"]
        )

    height = col("wvht")
    readings = observations.filter(height.isNotNull()).withColumn(
        "is_high", height >= threshold_m
    )
    peak = min_aggregate(struct((-height).alias("depth"), "timestamp", "swp", "swd"))
    runs = Runs(["station_id"], "timestamp", is_same_run, ["is_high"])
    meets_min_duration = col("run_end") - col("run_start") >= lit(min_duration)
    return (
        runs.summarise(readings, {"peak": peak})
        .filter(col("is_high") & meets_min_duration)
        .select(
            "station_id",
            col("run_start").alias("started_at"),
            col("run_end").alias("ended_at"),
            col("run_length").alias("readings"),
            (-col("peak.depth")).alias("peak_m"),
            col("peak.timestamp").alias("peak_at"),
            col("peak.swp").alias("peak_swell_period_s"),
            col("peak.swd").alias("peak_swell_compass"),
        )
    )


def compute_wave_rose(
    observations: DataFrame, bin_width_m: float = 0.5, max_bin_m: float = 5
) -> DataFrame:
    """Compute each station's wave frequency distribution by compass direction and height bin."""
    height_bin = floor(least("wvht", lit(max_bin_m)) / bin_width_m) * lit(
        float(bin_width_m)
    )
    counts = (
        observations.filter((col("wvht") >= 0) & col("mwd").between(0, 360))
        .groupBy(
            "station_id",
            degrees_to_compass(col("mwd")).alias("compass"),
            height_bin.alias("height_from_m"),
        )
        .agg(F.count("*").alias("observations"), avg("apd").alias("mean_period_s"))
    )
    share = col("observations") / F.sum("observations").over(
        Window.partitionBy("station_id")
    )
    return counts.select(*counts.columns[:-1], share.alias("share"), "mean_period_s")


def compute_monthly_climatology(observations: DataFrame) -> DataFrame:
    """Compute wave height statistics per station and calendar month across all years."""
    height = col("wvht")
    count = col("count")
    group_keys = ["station_id", "month_no"]
    timestamp = col("timestamp")
    histogram = checkpoint(
        observations.filter(height.isNotNull())
        .groupBy(
            "station_id",
            month(timestamp).alias("month_no"),
            year(timestamp).alias("year"),
            height,
        )
        .count()
    )
    percentiles = {"p50_m": 0.5, "p90_m": 0.9, "p99_m": 0.99}
    totals = histogram.groupBy(group_keys).agg(
        F.sum(count).alias("observations"),
        count_distinct("year").alias("years_covered"),
        (F.sum(height * count) / F.sum(count)).alias("mean_m"),
        F.max(height).alias("max_m"),
        (
            F.sum((height >= HIGH_WAVE_THRESHOLD_M).cast("long") * count) / F.sum(count)
        ).alias("high_share"),
    )
    quantiles = exact_quantiles(
        histogram, group_keys, "wvht", percentiles, weight="count"
    )
    return totals.join(quantiles, group_keys).select(
        *group_keys,
        "observations",
        "years_covered",
        "mean_m",
        *percentiles,
        "max_m",
        "high_share",
    )


def hourly_gap_fill(
    observations: DataFrame, max_gap: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Resample wave height to whole hours between each station's first and last reading.

    `origin` is `observed`, `interpolated` (between readings at most `max_gap` apart), or `gap`.
    """
    timestamp = col("timestamp")
    height = col("wvht")
    next_timestamp = col("next.timestamp")
    next_height = col("next.wvht")
    readings = with_running_aggregates(
        observations.filter(height.isNotNull()).select("station_id", timestamp, height),
        ["station_id"],
        ["timestamp"],
        week_chunks("timestamp"),
        after={"next": min_aggregate(struct(timestamp, height))},
    )

    def ceil_hour_index(time_col: Column) -> Column:
        return period_number(time_col - lit(MICROSECOND), HOUR) + 1

    # Each reading generates the hours up to the next reading. Explode them in blocks so that a
    # multi-year outage never produces one oversized array.
    first = col("first")
    last = col("last")
    block = col("block")
    block_hours = 1024
    end = coalesce(next_timestamp, timestamp + lit(MICROSECOND))
    hours = (
        readings.withColumns(
            {"first": ceil_hour_index(timestamp), "last": ceil_hour_index(end) - 1}
        )
        .filter(first <= last)
        .withColumn("block", explode(sequence(first, last, lit(block_hours))))
        .withColumn(
            "hour", explode(sequence(block, least(last, block + block_hours - 1)))
        )
        .withColumn("hour_start", period_start(col("hour"), HOUR))
    )
    hour = col("hour_start")
    is_observed = hour == timestamp
    within_max_gap = next_timestamp - timestamp <= lit(max_gap)
    fraction = try_divide(
        elapsed(timestamp, hour, MICROSECOND),
        elapsed(timestamp, next_timestamp, MICROSECOND),
    )
    value = when(is_observed, height).when(
        within_max_gap, height + (next_height - height) * fraction
    )
    origin = (
        when(is_observed, "observed")
        .when(within_max_gap, "interpolated")
        .otherwise("gap")
    )
    return hours.select(
        "station_id", hour, value.alias("wave_height_m"), origin.alias("origin")
    )


def estimate_return_levels(
    observations: DataFrame,
    return_periods_days: Sequence[int] = (30, 365),
    min_readings: int = 12,
    min_days: int = 3,
) -> DataFrame:
    """Estimate wave height return levels from a Gumbel fit to daily maxima.

    Uses the method of moments on UTC days with at least `min_readings` non-null heights.
    """
    daily_maxima = (
        observations.groupBy("station_id", col("timestamp").cast("date"))
        .agg(F.max("wvht").alias("maximum"), F.count("wvht").alias("readings"))
        .filter(col("readings") >= min_readings)
    )
    scale = stddev_samp("maximum") * math.sqrt(6) / math.pi
    location = avg("maximum") - EULER_GAMMA * scale
    fitted = daily_maxima.groupBy("station_id").agg(
        F.count("*").alias("day_count"),
        location.alias("location_m"),
        scale.alias("scale_m"),
        *(
            (location - scale * math.log(-math.log(1 - 1 / days))).alias(
                f"level_{days}d_m"
            )
            for days in return_periods_days
        ),
        F.max("maximum").alias("record_m"),
    )
    return fitted.filter(col("day_count") >= min_days)


def _timestamp_if_not_null(measure: str) -> Column:
    return when(all_present(measure), col("timestamp"))
