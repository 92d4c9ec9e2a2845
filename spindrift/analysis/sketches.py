"""Approximate aggregates from mergeable, bounded-size sketches, for when estimates are enough."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from spindrift.functions.time import month_start
from spindrift.functions.values import all_present, clamp_non_negative
from spindrift.schemas import FORECASTS, ISSUE_KEY

# Rank error of at most 0.1 percent.
QUANTILE_ACCURACY = 1000
# 2**14 HyperLogLog registers: a standard error of 0.8 percent in 16 kB.
DISTINCT_PRECISION = 14
# Rank error of about 0.4 percent in roughly 20 kB, regardless of how many sketches are merged.
HEIGHT_SKETCH_SIZE = 800


def estimate_error_quantiles(scored_pairs: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of wave height error per lead hour."""
    quantiles = {"p05_m": 0.05, "p50_m": 0.5, "p95_m": 0.95}
    estimates = percentile_approx(
        "error_m", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return scored_pairs.groupBy("lead_time_hours").agg(
        count("*").alias("pairs"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )


def estimate_forecast_duplicate_rate(raw_forecasts: DataFrame) -> DataFrame:
    """Estimate the duplicate key rate of raw forecasts per issue month and overall (null month).

    Shows whether compaction is worthwhile in a single pass, without shuffling the raw rows.
    """
    monthly_sketches = raw_forecasts.groupBy(
        month_start(col("forecast_issued_at")).alias("issue_month")
    ).agg(
        count("*").alias("raw_rows"),
        hll_sketch_agg(xxhash64(*FORECASTS.key), DISTINCT_PRECISION).alias("keys"),
        hll_sketch_agg(xxhash64(*ISSUE_KEY), DISTINCT_PRECISION).alias("issues"),
    )
    estimated_counts = monthly_sketches.rollup("issue_month").agg(
        F.sum("raw_rows").alias("raw_rows"),
        hll_sketch_estimate(hll_union_agg("keys")).alias("distinct_keys"),
        hll_sketch_estimate(hll_union_agg("issues")).alias("distinct_issues"),
    )
    duplicate_rate = clamp_non_negative(1 - col("distinct_keys") / col("raw_rows"))
    return estimated_counts.withColumn("repeat_share", duplicate_rate)


def build_height_sketches(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch of wave heights for each listed station and month."""
    height_sketches = (
        observations.filter(all_present("wvht"))
        .groupBy("station_id", month_start(col("timestamp")).alias("observed_month"))
        .agg(
            count("*").alias("observations"),
            kll_sketch_agg_double("wvht", HEIGHT_SKETCH_SIZE).alias("heights"),
        )
    )
    return height_sketches.join(stations.select("station_id", "coast"), "station_id")


def estimate_height_percentiles(height_sketches: DataFrame) -> DataFrame:
    """Estimate coast and network wave height percentiles from `build_height_sketches` output."""
    merged_sketches = height_sketches.rollup("coast").agg(
        when(grouping("coast") == 1, "network").otherwise("coast").alias("scope"),
        F.sum("observations").alias("observations"),
        kll_merge_agg_double("heights", HEIGHT_SKETCH_SIZE).alias("heights"),
    )
    percentiles = (
        kll_sketch_get_quantile_double("heights", lit(percent / 100)).alias(
            f"p{percent}_m"
        )
        for percent in (50, 90, 99)
    )
    return merged_sketches.select("scope", "coast", "observations", *percentiles)
