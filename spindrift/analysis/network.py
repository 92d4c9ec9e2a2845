"""Spatial analysis across stations and forecast points.

Neighbours are computed once from the station list using a spatial grid. Observations are aggregated
to one value per station and hour before being joined to neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    when,
)

from spindrift.analysis.conditions import HIGH_WAVE_THRESHOLD_M
from spindrift.functions.errors import correlation
from spindrift.functions.time import HOUR, period_number, period_start
from spindrift.functions.values import all_present
from spindrift.operators.components import connected_components
from spindrift.operators.joins import materialize_with_join_hint
from spindrift.operators.latest import top_per_key
from spindrift.operators.nearby import join_within_radius
from spindrift.schemas import POINT_KEY
from spindrift.session import checkpoint

_TOLERANCE = 1e-9
_HOURS_PER_WEEK = 168


def find_neighbours(stations: DataFrame, radius_km: float) -> DataFrame:
    """Return all (`station_id`, `neighbour`) pairs within `radius_km`, including self-pairs."""
    candidates = stations.select(col("station_id").alias("neighbour"), *POINT_KEY)
    neighbours = join_within_radius(
        stations.select("station_id", *POINT_KEY), candidates, radius_km
    )
    return materialize_with_join_hint(neighbours.select("station_id", "neighbour"))


def find_nearest_stations(
    forecast_keys: DataFrame, stations: DataFrame, radius_km: float = 25
) -> DataFrame:
    """Return each forecast point's issue count and nearest station within `radius_km`, if any.

    Distances are compared to the nearest metre, with ties broken by the smallest station id.
    """
    points = (
        forecast_keys.filter(all_present(*POINT_KEY))
        .groupBy(*POINT_KEY)
        .agg(count_distinct("forecast_issued_at").alias("issues"))
    )
    candidates = join_within_radius(
        points.select(*POINT_KEY), stations.select("station_id", *POINT_KEY), radius_km
    )
    order_by = [F.round(col("distance_km") * 1000), col("station_id")]
    nearest = top_per_key(candidates, POINT_KEY, order_by, 1, "place").drop("place")
    return points.join(nearest, list(POINT_KEY), "left")


def check_heights_against_neighbours(
    observations: DataFrame,
    stations: DataFrame,
    radius_km: float = 150,
    min_neighbours: int = 2,
) -> DataFrame:
    """Compare each station's hourly maximum height with the median of its neighbours.

    A row is flagged `suspect` if either value is more than twice the other.
    """
    heights = _compute_hourly_maxima(observations, "wvht").toDF(
        "neighbour", "hour", "height"
    )
    is_self_pair = col("neighbour") == col("station_id")
    height = col("height")
    station_height = col("height_m")
    median = col("neighbour_median_m")
    # Repartition by hour so each height is shuffled once rather than once per neighbour.
    compared = (
        heights.repartition("hour")
        .join(find_neighbours(stations, radius_km), "neighbour")
        .groupBy("station_id", "hour")
        .agg(
            F.max(when(is_self_pair, height)).alias("height_m"),
            count_if(~is_self_pair).alias("neighbours"),
            F.median(when(~is_self_pair, height)).alias("neighbour_median_m"),
        )
    )
    return compared.filter(
        station_height.isNotNull() & (col("neighbours") >= min_neighbours)
    ).select(
        "station_id",
        period_start(col("hour"), HOUR).alias("hour_start"),
        station_height,
        "neighbours",
        median,
        (
            greatest(station_height - 2 * median, median - 2 * station_height)
            > _TOLERANCE
        ).alias("suspect"),
    )


def estimate_swell_lags(
    observations: DataFrame,
    stations: DataFrame,
    radius_km: float = 150,
    max_lag_hours: int = 12,
    min_hours: int = 24,
) -> DataFrame:
    """Find the lag that maximizes swell height correlation for each pair of nearby stations.

    A positive `lag_hours` means that swell reaches `station_a` first.
    """
    hourly_swell = _compute_hourly_maxima(observations, "swh")
    neighbours = find_neighbours(stations, radius_km).toDF("station_a", "station_b")
    # Binned range join: each block spans the full lag range, so all matches for an hour fall in
    # two blocks. The series is therefore shuffled twice rather than once per lag.
    block_hours = max(2 * max_lag_hours, 1)
    series_a = (
        hourly_swell.toDF("station_a", "hour_a", "swell_a")
        .join(neighbours.filter(col("station_a") < col("station_b")), "station_a")
        .withColumn("block", floor(col("hour_a") / block_hours))
    )
    earlier_block = floor((col("hour_b") - max_lag_hours) / block_hours)
    series_b = hourly_swell.toDF("station_b", "hour_b", "swell_b").withColumn(
        "block", explode(array(earlier_block, earlier_block + 1))
    )
    lag = col("hour_b") - col("hour_a")
    pair_keys = ["station_a", "station_b"]
    correlations = (
        series_a.join(series_b.hint("merge"), ["station_b", "block"])
        .filter(F.abs(lag) <= max_lag_hours)
        .groupBy(*pair_keys, lag.cast("int").alias("lag_hours"))
        .agg(
            correlation(col("swell_a"), col("swell_b")).alias("correlation"),
            count("*").alias("matched_hours"),
        )
        .filter(all_present("correlation") & (col("matched_hours") >= min_hours))
    )
    diff_from_max = F.max("correlation").over(Window.partitionBy(pair_keys)) - col(
        "correlation"
    )
    best_lags = correlations.withColumn("shortfall", diff_from_max).filter(
        col("shortfall") <= _TOLERANCE
    )
    return top_per_key(best_lags, pair_keys, [col("lag_hours")], 1, "place").select(
        *correlations.columns
    )


def detect_storm_systems(
    observations: DataFrame,
    stations: DataFrame,
    threshold_m: float = HIGH_WAVE_THRESHOLD_M,
    radius_km: float = 100,
) -> DataFrame:
    """Detect storms as connected components of high waves across adjacent hours and stations."""
    high_wave_hours = _compute_hourly_maxima(
        observations.filter(col("wvht") >= threshold_m), "wvht"
    )
    intervals = checkpoint(
        _build_interval_nodes(high_wave_hours.join(stations, "station_id", "left_semi"))
    )
    storms = connected_components(
        intervals,
        _build_adjacency_edges(intervals, find_neighbours(stations, radius_km)),
    )
    return (
        storms.groupBy("component")
        .agg(
            period_start(F.min("first"), HOUR).alias("first_hour"),
            F.min(struct("first", "station_id"))["station_id"].alias("first_station"),
            period_start(F.max("last"), HOUR).alias("last_hour"),
            count_distinct("station_id").alias("stations"),
            F.sum(col("last") - col("first") + 1).alias("cells"),
            F.max("peak_m").alias("peak_m"),
        )
        .drop("component")
    )


def _compute_hourly_maxima(observations: DataFrame, measure: str) -> DataFrame:
    """Return `station_id`, the `hour` index, and the maximum of `measure` in that hour."""
    hour = period_number(col("timestamp"), HOUR).alias("hour")
    non_null = observations.filter(all_present(measure))
    return non_null.groupBy("station_id", hour).agg(F.max(measure).alias(measure))


def _build_interval_nodes(high_wave_hours: DataFrame) -> DataFrame:
    """Merge consecutive hours per station and week into interval nodes to reduce graph size."""
    week_window = Window.partitionBy("station_id", "week").orderBy("hour")
    return (
        high_wave_hours.withColumn("week", floor(col("hour") / _HOURS_PER_WEEK))
        .withColumn("spell", col("hour") - row_number().over(week_window))
        .groupBy("station_id", "week", "spell")
        .agg(
            F.min("hour").alias("first"),
            F.max("hour").alias("last"),
            F.max("wvht").alias("peak_m"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _build_adjacency_edges(intervals: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Build edges between intervals at most an hour apart at the same or neighbouring stations."""
    # An interval that ends on a week boundary must also be joined against the following week.
    weeks = sequence("week", floor((col("last") + 1) / _HOURS_PER_WEEK))
    padded_intervals = intervals.join(neighbours, "station_id").select(
        col("node").alias("a"),
        col("neighbour").alias("station_id"),
        explode(weeks).alias("week"),
        (col("first") - 1).alias("reach_from"),
        (col("last") + 1).alias("reach_to"),
    )
    overlaps = (col("first") <= col("reach_to")) & (col("last") >= col("reach_from"))
    adjacent_pairs = padded_intervals.join(intervals, ["station_id", "week"]).filter(
        overlaps
    )
    return adjacent_pairs.select("a", col("node").alias("b"))
