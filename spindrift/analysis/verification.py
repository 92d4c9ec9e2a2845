"""Forecast verification metrics.

`pairs` and `scored_pairs` are the outputs of `join_forecasts_to_observations` and
`filter_scorable`. Errors are observed minus forecast, and all pairs are weighted equally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    inline,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from spindrift.functions import compass
from spindrift.functions.errors import (
    correlation,
    error,
    mean_absolute_error,
    root_mean_square_error,
)
from spindrift.functions.time import MINUTE, elapsed, hour_floor, month_start
from spindrift.functions.values import all_present
from spindrift.models.staged_dataset import filter_issued_ahead
from spindrift.operators.joins import materialize_with_join_hint
from spindrift.operators.latest import top_per_key
from spindrift.operators.shape import union_all
from spindrift.schemas import ISSUE_KEY, POINT_KEY, TEXT_MEASURES
from spindrift.session import checkpoint

# The buoy measure that each forecast variable predicts.
FORECAST_TO_OBSERVED_COLUMNS = {
    "wave_height": "wvht",
    "wave_direction": "mwd",
    "wave_period": "apd",
    "swell_wave_height": "swh",
    "swell_wave_period": "swp",
    "swell_wave_direction": "swd",
    "wind_wave_height": "wwh",
    "wind_wave_period": "wwp",
    "wind_wave_direction": "wwd",
}


def error_by_lead_time(pairs: DataFrame) -> DataFrame:
    """Compute the bias, MAE and RMSE of wave and swell height per lead hour."""

    def build_error_metrics(prefix: str, errors: Column) -> list[Column]:
        return [
            count(errors).alias(f"{prefix}_pairs"),
            avg(errors).alias(f"{prefix}_bias_m"),
            mean_absolute_error(errors).alias(f"{prefix}_mae_m"),
            root_mean_square_error(errors).alias(f"{prefix}_rmse_m"),
        ]

    return pairs.groupBy("lead_time_hours").agg(
        count("*").alias("pairs"),
        *build_error_metrics("wave", col("error_m")),
        *build_error_metrics("swell", error(col("swh"), col("swell_wave_height"))),
    )


def build_station_scorecard(scored_pairs: DataFrame) -> DataFrame:
    """Compute standard wave height verification metrics for each station."""
    errors = col("error_m")
    return scored_pairs.groupBy("station_id").agg(
        count("*").alias("pairs"),
        avg(errors).alias("bias_m"),
        mean_absolute_error(errors).alias("mae_m"),
        root_mean_square_error(errors).alias("rmse_m"),
        try_divide(root_mean_square_error(errors), avg("wvht")).alias("scatter_index"),
        correlation(col("wvht"), col("wave_height")).alias("correlation"),
    )


def build_accuracy_cube(scored_pairs: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate wave height error over a cube of coast, month and lead day.

    `rolled_up` is the grouping ID (coast = 4, month = 2, lead day = 1), which distinguishes a total
    from a null coast. Pairs are pre-aggregated, so only the sums expand into the eight grouping sets.
    """
    error_sums = scored_pairs.groupBy(
        "station_id", month_start(col("valid_time")).alias("valid_month"), "lead_day"
    ).agg(
        count("*").alias("pairs"),
        F.sum("error_m").alias("signed"),
        F.sum(F.abs("error_m")).alias("absolute"),
    )
    return (
        error_sums.join(stations.select("station_id", "coast"), "station_id")
        .cube("coast", "valid_month", "lead_day")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("pairs").alias("pairs"),
            (F.sum("signed") / F.sum("pairs")).alias("bias_m"),
            (F.sum("absolute") / F.sum("pairs")).alias("mae_m"),
        )
    )


def compute_errors_by_variable(pairs: DataFrame) -> DataFrame:
    """Compute bias and MAE per variable and lead day; directions wrap at 360 degrees."""
    direction_variables = [
        name for name in FORECAST_TO_OBSERVED_COLUMNS if name.endswith("direction")
    ]
    bearing_cols = direction_variables + [
        FORECAST_TO_OBSERVED_COLUMNS[name] for name in direction_variables
    ]

    def to_bearing(name: str) -> Column:
        convert = (
            compass.compass_to_degrees
            if name in TEXT_MEASURES
            else compass.valid_bearing
        )
        return convert(col(name))

    def compute_variable_error(variable: str) -> Column:
        error_fn = (
            compass.bearing_difference if variable in direction_variables else error
        )
        return error_fn(col(FORECAST_TO_OBSERVED_COLUMNS[variable]), col(variable))

    def build_error_metrics(variable: str) -> Column:
        return struct(
            lit(variable).alias("variable_name"),
            count(variable).alias("pairs"),
            avg(variable).alias("bias"),
            mean_absolute_error(col(variable)).alias("mae"),
        )

    return (
        pairs.withColumns({name: to_bearing(name) for name in bearing_cols})
        .select(
            "lead_day",
            *(
                compute_variable_error(name).alias(name)
                for name in FORECAST_TO_OBSERVED_COLUMNS
            ),
        )
        .groupBy("lead_day")
        .agg(inline(array(*map(build_error_metrics, FORECAST_TO_OBSERVED_COLUMNS))))
        .filter(col("pairs") > 0)
        .select("variable_name", "lead_day", "pairs", "bias", "mae")
    )


def compute_swell_direction_confusion(pairs: DataFrame) -> DataFrame:
    """Compute the confusion matrix of forecast versus observed swell compass direction."""
    forecast_compass = compass.degrees_to_compass(col("swell_wave_direction"))
    pair_counts = (
        filter_issued_ahead(pairs)
        .filter(all_present("swell_wave_direction", "swd"))
        .groupBy(
            forecast_compass.alias("forecast_compass"),
            col("swd").alias("observed_compass"),
        )
        .agg(count("*").alias("pairs"))
    )
    forecast_direction_total = F.sum("pairs").over(
        Window.partitionBy("forecast_compass")
    )
    return pair_counts.withColumn("share", col("pairs") / forecast_direction_total)


def compute_high_wave_hit_rates(
    scored_pairs: DataFrame, thresholds_m: Sequence[float] = (1.5, 2.0, 3.0)
) -> DataFrame:
    """Compute contingency tables and scores per lead day for waves at or above each threshold."""

    def build_contingency_counts(threshold: float) -> Column:
        is_observed = col("wvht") >= threshold
        is_forecast = col("wave_height") >= threshold
        return struct(
            lit(float(threshold)).alias("threshold_m"),
            count_if(is_observed & is_forecast).alias("hits"),
            count_if(is_observed & ~is_forecast).alias("misses"),
            count_if(~is_observed & is_forecast).alias("false_alarms"),
            count_if(~is_observed & ~is_forecast).alias("correct_negatives"),
        )

    hits = col("hits")
    misses = col("misses")
    false_alarms = col("false_alarms")
    contingency_tables = scored_pairs.groupBy("lead_day").agg(
        inline(array(*map(build_contingency_counts, thresholds_m)))
    )
    return contingency_tables.withColumns(
        {
            "detection_rate": try_divide(hits, hits + misses),
            "false_alarm_ratio": try_divide(false_alarms, hits + false_alarms),
            "threat_score": try_divide(hits, hits + misses + false_alarms),
        }
    )


def get_largest_errors(scored_pairs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each station's `top_n` wave height errors by magnitude, earliest first on ties."""
    sort_order = [
        F.abs("error_m").desc(),
        asc("observed_at"),
        asc("forecast_issued_at"),
    ]
    return top_per_key(scored_pairs, ["station_id"], sort_order, top_n, "place").select(
        "station_id",
        "place",
        "observed_at",
        "forecast_issued_at",
        col("wvht").alias("observed_m"),
        col("wave_height").alias("forecast_m"),
        "error_m",
    )


def compute_verification_coverage(
    forecast_keys: DataFrame, observation_keys: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count verified forecasts per point, and unverified forecasts by reason.

    Only keys are needed, so forecasts and observations may be raw rows with duplicates.
    """
    point_key = list(POINT_KEY)
    point_hour_key = [*POINT_KEY, "valid_time"]
    station_locations = stations.select("station_id", *POINT_KEY)
    observed_hours = checkpoint(
        observation_keys.join(station_locations, "station_id")
        .groupBy(*POINT_KEY, hour_floor(col("timestamp")).alias("valid_time"))
        .agg(F.max("timestamp").alias("seen_at"))
    )
    point_stats = materialize_with_join_hint(
        union_all([station_locations, observed_hours])
        .groupBy(point_key)
        .agg(count("station_id").alias("stations"), F.max("seen_at").alias("last_seen"))
    )
    hourly_coverage = (
        forecast_keys.groupBy(point_hour_key)
        .agg(count_distinct("forecast_issued_at").alias("forecasts"))
        .join(observed_hours.hint("merge"), point_hour_key, "left")
        .join(point_stats, point_key, "left")
    )
    status = (
        when(col("seen_at").isNotNull(), "verified")
        .when(col("last_seen").isNull(), "never_observed")
        .when(col("valid_time") > col("last_seen"), "pending")
        .otherwise("in_gap")
    )
    return hourly_coverage.groupBy(point_key).agg(
        coalesce(F.max("stations"), lit(0)).alias("stations"),
        F.sum("forecasts").alias("forecasts"),
        *(
            F.sum(when(status == name, col("forecasts")).otherwise(0)).alias(name)
            for name in ("verified", "never_observed", "pending", "in_gap")
        ),
    )


def compute_daily_peak_errors(
    forecasts: DataFrame,
    observations: DataFrame,
    stations: DataFrame,
    min_forecast_hours: int = 24,
    min_readings: int = 12,
) -> DataFrame:
    """Compute each issue's peak wave height and timing errors for each day after its issue date."""

    def get_daily_peaks(
        df: DataFrame,
        key_cols: Sequence[str],
        time_col: str,
        height_col: str,
        min_count: int,
    ) -> DataFrame:
        earliest_peak = F.min(
            struct((-col(height_col)).alias("depth"), col(time_col).alias("at"))
        )
        return (
            df.filter(all_present(height_col))
            .groupBy(*key_cols, col(time_col).cast("date").alias("peak_date"))
            .agg(earliest_peak.alias("peak"), count("*").alias("heights"))
            .filter(col("heights") >= min_count)
            .select(*key_cols, "peak_date", (-col("peak.depth")).alias("m"), "peak.at")
        )

    future_day_forecasts = forecasts.filter(
        to_date("valid_time") > to_date("forecast_issued_at")
    )
    forecast_peaks = get_daily_peaks(
        future_day_forecasts, ISSUE_KEY, "valid_time", "wave_height", min_forecast_hours
    ).alias("f")
    observed_peaks = get_daily_peaks(
        observations, ["station_id"], "timestamp", "wvht", min_readings
    )
    observed_with_location = observed_peaks.join(
        stations.select("station_id", *POINT_KEY), "station_id"
    ).alias("o")
    return forecast_peaks.join(
        observed_with_location.hint("merge"), [*POINT_KEY, "peak_date"]
    ).select(
        "station_id",
        "forecast_issued_at",
        "peak_date",
        col("f.m").alias("forecast_peak_m"),
        col("o.m").alias("observed_peak_m"),
        col("f.at").alias("forecast_peak_at"),
        col("o.at").alias("observed_peak_at"),
        error(col("o.m"), col("f.m")).alias("peak_error_m"),
        elapsed(col("f.at"), col("o.at"), MINUTE).alias("timing_error_minutes"),
    )
