"""Time-based train/test splits per station, so models are evaluated on later, unseen data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit

from spindrift.functions.time import MICROSECOND


def compute_station_cutoffs(observation_keys_df: DataFrame) -> DataFrame:
    """Compute each station's holdout cutoff (`cut`), the start of the last 25% of its time range.

    Only complete keys matter, so the input may be raw rows with duplicates.
    """
    min_time = F.min("timestamp")
    max_time = F.max("timestamp")
    holdout_duration = call_function(
        "div", max_time - min_time, lit(4 * MICROSECOND)
    ) * lit(MICROSECOND)
    return observation_keys_df.groupBy("station_id").agg(
        (max_time - holdout_duration).alias("cut")
    )


def mark_held_out(df: DataFrame, cutoffs_df: DataFrame, time: Column) -> DataFrame:
    """Add a `held_out` flag that is true when `time` is at or after the station's cutoff."""
    return (
        df.join(cutoffs_df, "station_id")
        .withColumn("held_out", time >= col("cut"))
        .drop("cut")
    )
