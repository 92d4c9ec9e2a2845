"""Steepness classification from wave measurements, used to impute missing or unknown labels.

Steepness is a ratio of height to squared period, so the class boundaries are approximately linear
in the log-transformed features. They are fitted with multinomial logistic regression.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    asinh,
    avg,
    col,
    count,
    get,
    lit,
    when,
)

from spindrift.functions.values import all_present
from spindrift.schemas import OBSERVATIONS, STEEPNESS_LABELS

FEATURE_COLUMNS = ("wvht", "swh", "swp", "wwh", "wwp", "apd")
# Buoys report heights and periods to one decimal place.
_RESOLUTION = 0.1


def prepare_examples(observations: DataFrame) -> DataFrame:
    """Select observations with all features; `known_label` is null unless the label is valid."""
    known_label = when(col("steepness").isin(*STEEPNESS_LABELS), col("steepness"))
    complete_df = observations.filter(all_present(*FEATURE_COLUMNS))
    return complete_df.select(
        *OBSERVATIONS.key, *FEATURE_COLUMNS, known_label.alias("known_label")
    )


def learn(training: DataFrame, max_steps: int = 500) -> LogisticRegressionModel:
    """Fit the classifier on rows with a `known_label`.

    Raises `ArithmeticError` if it does not converge within `max_steps` iterations.
    """
    label_index = array_position(lit(list(STEEPNESS_LABELS)), col("known_label")) - 1
    # Collapse duplicate examples so that each training pass reads them as one weighted row.
    examples_df = (
        training.filter(all_present("known_label"))
        .groupBy(*FEATURE_COLUMNS, label_index.alias("label"))
        .agg(count("*").cast("double").alias("weight"))
    )
    # A dummy example per class with negligible weight keeps the fit defined if a class has no data.
    classes_df = training.sparkSession.range(len(STEEPNESS_LABELS), numPartitions=1)
    weighted_df = examples_df.union(
        classes_df.select(*(lit(1.0) for _ in FEATURE_COLUMNS), "id", lit(1e-6))
    )
    estimator = LogisticRegression(family="multinomial", weightCol="weight", tol=1e-4)
    model = estimator.setMaxIter(max_steps).fit(
        weighted_df.select(_feature_vector(), "label", "weight")
    )
    if model.summary.totalIterations >= max_steps:
        raise ArithmeticError(
            f"The steepness classifier did not settle in {max_steps} steps"
        )
    return model


def predict(model: LogisticRegressionModel, observations: DataFrame) -> DataFrame:
    """Add a `predicted_label` column."""
    label = get(lit(list(STEEPNESS_LABELS)), col("prediction").cast("int"))
    predictions_df = model.transform(observations.select("*", _feature_vector()))
    return predictions_df.select(*observations.columns, label.alias("predicted_label"))


def score(predictions_df: DataFrame) -> DataFrame:
    """Compute prediction accuracy for each known label."""
    is_correct = col("predicted_label") == col("known_label")
    return (
        predictions_df.filter(all_present("known_label"))
        .groupBy("known_label")
        .agg(
            count("*").alias("observations"),
            avg(is_correct.cast("int")).alias("accuracy"),
        )
    )


def _feature_vector() -> Column:
    # asinh behaves like log well above the resolution, but also handles zeros and fault codes.
    log_features = (asinh(col(name) / _RESOLUTION) for name in FEATURE_COLUMNS)
    return array_to_vector(array(*log_features)).alias("features")
