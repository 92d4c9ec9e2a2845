"""Forecast error when forecasts and observations are matched on hour only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from spindrift.functions.time import hour_floor
from spindrift.functions.values import all_present
from spindrift.operators.ordered import value_chunks
from spindrift.operators.shape import union_tagged


def compute_hour_only_accuracy(
    forecasts: DataFrame, observations: DataFrame
) -> DataFrame:
    """Score every forecast against every observation in the same hour, ignoring location.

    For one site this summarises the accuracy mart; for many it is a location-agnostic baseline.
    To avoid materialising the pairs, rows are aggregated by height, then by height band, then by
    hour, preserving the exact total absolute error at each level.
    """
    height = col("height")
    forecast_count = col("predicted")
    observed_count = col("seen")
    hour = hour_floor(col("timestamp")).alias("valid_time")
    sides = {
        "predicted": forecasts.select("valid_time", col("wave_height").alias("height")),
        "seen": observations.select(hour, col("wvht").alias("height")),
    }
    height_aggregates = (
        union_tagged("side", sides)
        .filter(all_present("valid_time"))
        .groupBy("valid_time", "height")
        .agg(*(count_if(col("side") == side).alias(f"all_{side}") for side in sides))
        .withColumns(
            {side: when(height.isNotNull(), col(f"all_{side}")) for side in sides}
        )
        .withColumns({f"{side}_sum": col(side) * height for side in sides})
        .withColumns(
            {"distance": lit(0.0), "band": value_chunks("height", resolution=4)}
        )
    )
    band_aggregates = _merge_height_aggregates(
        height_aggregates, ["valid_time", "band"], "height"
    )
    hourly_metrics = _merge_height_aggregates(
        band_aggregates, ["valid_time"], "band"
    ).select(
        "valid_time",
        (col("all_predicted") * col("all_seen")).alias("pairs"),
        coalesce(forecast_count * observed_count, lit(0)).alias("scored_pairs"),
        (
            try_divide("seen_sum", observed_count)
            - try_divide("predicted_sum", forecast_count)
        ).alias("bias_m"),
        try_divide("distance", forecast_count * observed_count).alias("mae_m"),
    )
    return hourly_metrics.filter(col("pairs") > 0)


def _merge_height_aggregates(
    partials: DataFrame, key: list[str], order: str
) -> DataFrame:
    """Merge partial height aggregates into one row per key.

    Each partial holds the count and sum of forecast and observed heights, and their total pairwise
    absolute error in `distance`. Partials must cover disjoint height ranges that increase with
    `order`, so the error across partials can be derived from the counts and sums alone.
    """
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_error_against_preceding(side: str, other_side: str) -> Column:
        count_below = F.sum(other_side).over(preceding_window)
        sum_below = F.sum(f"{other_side}_sum").over(preceding_window)
        return coalesce(
            col(f"{side}_sum") * count_below - col(side) * sum_below, lit(0.0)
        )

    absolute_error = (
        col("distance")
        + sum_error_against_preceding("seen", "predicted")
        + sum_error_against_preceding("predicted", "seen")
    )
    sum_exprs = (F.sum(name).alias(name) for name in partials.drop(*key, order).columns)
    return partials.withColumn("distance", absolute_error).groupBy(key).agg(*sum_exprs)
