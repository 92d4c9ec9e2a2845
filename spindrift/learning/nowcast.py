"""Predict a station's wave height six hours ahead from its own recent observations.

One linear model, shared by all stations, predicts the change in height from the differences
between several lagged means and the current height. Empty windows count as a difference of 0.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
)

from spindrift.functions.errors import root_mean_square_error
from spindrift.functions.time import HOUR, period_number, period_start
from spindrift.functions.values import all_present, clamp_non_negative

HORIZON_HOURS = 6
# Lookback windows for the lagged mean features, as inclusive (start, end) hours in the past.
LOOKBACKS = ((1, 1), (3, 2), (8, 4), (15, 9), (20, 16), (72, 21))

_BLOCK_HOURS = 24 * 28


def build_examples(observations_df: DataFrame) -> DataFrame:
    """Build `current_m`, `inputs` and, if known, `actual_m` per station and hour with a height.

    Windows are partitioned by station and four-week block, with boundary rows replicated.
    """
    hour, current = col("hour"), col("current_m")
    hourly_df = (
        observations_df.filter(all_present("wvht"))
        .groupBy("station_id", period_number(col("timestamp"), HOUR).alias("hour"))
        .agg(avg("wvht").alias("current_m"))
    )
    max_lookback = max(start for start, _ in LOOKBACKS)
    blocks = sequence(
        floor((hour - HORIZON_HOURS) / _BLOCK_HOURS),
        floor((hour + max_lookback) / _BLOCK_HOURS),
    )
    block_window = Window.partitionBy("station_id", "block").orderBy(hour)
    lag_features = (
        coalesce(
            avg(current).over(block_window.rangeBetween(-start, -end)) - current,
            lit(0.0),
        )
        for start, end in LOOKBACKS
    )
    target_window = block_window.rangeBetween(HORIZON_HOURS, HORIZON_HOURS)
    return (
        hourly_df.withColumn("block", explode(blocks))
        .withColumns(
            {
                "inputs": array(*lag_features),
                "actual_m": F.max(current).over(target_window),
            }
        )
        .filter(col("block") == floor(hour / _BLOCK_HOURS))
        .withColumn("hour_start", period_start(hour, HOUR))
        .select("station_id", "hour_start", current, "actual_m", "inputs")
    )


def filter_known_as_of(examples_df: DataFrame, as_of_col: str) -> DataFrame:
    """Keep the examples whose target hour had ended by the time in `as_of_col`."""
    return examples_df.filter(
        col("hour_start") + lit((HORIZON_HOURS + 1) * HOUR) <= col(as_of_col)
    )


def learn(training_df: DataFrame) -> LinearRegressionModel:
    """Fit the model in a single pass over the examples with a non-null `actual_m`."""
    labelled_df = training_df.filter(all_present("actual_m")).select(
        "inputs", (col("actual_m") - col("current_m")).alias("label")
    )
    # Add an all-zero example so the model predicts no change when the training set is empty.
    zero_example_df = training_df.sparkSession.range(1, numPartitions=1).select(
        lit([0.0] * len(LOOKBACKS)), lit(0.0)
    )
    estimator = LinearRegression(solver="normal", fitIntercept=False, regParam=1e-3)
    return estimator.fit(
        labelled_df.union(zero_example_df).withColumn(
            "features", array_to_vector("inputs")
        )
    )


def predict(model: LinearRegressionModel, examples_df: DataFrame) -> DataFrame:
    """Apply the model, replacing the `inputs` column with `predicted_m`."""
    predictions_df = model.transform(
        examples_df.withColumn("features", array_to_vector("inputs"))
    )
    height = clamp_non_negative(col("current_m") + col("prediction"))
    return predictions_df.select(
        *examples_df.drop("inputs").columns, height.alias("predicted_m")
    )


def score(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the model and of a persistence (no-change) baseline."""
    actual = col("actual_m")
    return predictions_df.agg(
        count(actual).alias("hours"),
        root_mean_square_error(actual - col("current_m")).alias("unchanged_rmse_m"),
        root_mean_square_error(actual - col("predicted_m")).alias("predicted_rmse_m"),
    )
