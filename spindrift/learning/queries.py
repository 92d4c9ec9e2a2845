"""Calibration and model training queries over a directory of input tables.

Each model is trained on the first 75% of each station's history and returns predictions for the
remainder. The model and its holdout metrics are saved to the warehouse at `output_dir`, or by
default to a new warehouse in the session's shared directory. Retraining preserves earlier models;
the metrics table's `last_note()["model"]` is the path of the model those metrics describe.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from spindrift.analysis.conditions import HIGH_WAVE_THRESHOLD_M
from spindrift.learning import calibration, heights, nowcast, regimes, steepness
from spindrift.learning.holdout import mark_held_out, compute_station_cutoffs
from spindrift.models.staged_dataset import StagedDataset
from spindrift.models.staging import publish_view
from spindrift.operators.joins import materialize_with_join_hint
from spindrift.schemas import OBSERVATIONS, PAIR_KEY
from spindrift.session import checkpoint
from spindrift.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def linear_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a linear fit of observed on forecast height per station and lead day."""
    dataset = StagedDataset(spark, data_dir)
    table = dataset.warehouse(output_dir).small("linear_calibration")
    return table.replace(calibration.fit_linear_calibration(dataset.scored_pairs))


def clipped_error_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's baseline forecast error after sigma-clipping outliers."""
    return calibration.compute_sigma_clipped_baseline(
        StagedDataset(spark, data_dir).scored_pairs
    )


def robust_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust linear regression of observed on forecast height per station."""
    return calibration.robust_calibration(StagedDataset(spark, data_dir).scored_pairs)


def learned_height_correction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return corrected wave heights for the holdout pairs."""
    model, _, holdout_df = _train_height_model(
        StagedDataset(spark, data_dir), output_dir
    )
    corrected_df = model.correct(holdout_df)
    _publish_metrics(
        model.warehouse,
        "height_correction_scores",
        heights.score_correction(corrected_df),
    )
    return corrected_df.select(*PAIR_KEY, "observed_m", "raw_m", "corrected_m")


def forecast_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return 90% wave height prediction intervals for the holdout pairs."""
    model, train_df, holdout_df = _train_height_model(
        StagedDataset(spark, data_dir), output_dir
    )
    model.learn_errors(train_df)
    intervals_df = model.with_range(holdout_df)
    _publish_metrics(
        model.warehouse,
        "height_range_scores",
        heights.score_prediction_intervals(intervals_df),
    )
    return intervals_df.select(*PAIR_KEY, "observed_m", "raw_m", "low_m", "high_m")


def high_wave_probability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability of waves of at least two metres for the holdout pairs."""
    model, train_df, holdout_df = _train_height_model(
        StagedDataset(spark, data_dir), output_dir
    )
    model.learn_errors(train_df)
    predictions_df = model.with_probability(holdout_df, HIGH_WAVE_THRESHOLD_M)
    metrics_df = heights.score_probabilities(predictions_df, HIGH_WAVE_THRESHOLD_M)
    _publish_metrics(model.warehouse, "high_wave_probability_scores", metrics_df)
    return predictions_df.select(
        *PAIR_KEY,
        (col("observed_m") >= HIGH_WAVE_THRESHOLD_M).alias("was_high"),
        (col("raw_m") >= HIGH_WAVE_THRESHOLD_M).alias("forecast_high"),
        "probability",
    )


def steepness_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict steepness for the holdout observations and all those without a known label."""
    dataset = StagedDataset(spark, data_dir)
    warehouse = dataset.warehouse(output_dir)
    examples_df = steepness.prepare_examples(dataset.observations)
    split_df = checkpoint(
        mark_held_out(examples_df, _compute_holdout_cutoffs(dataset), col("timestamp"))
    )
    model = steepness.learn(split_df.filter(~col("held_out")))
    predictions_df = steepness.predict(
        model, split_df.filter(col("held_out") | isnull("known_label"))
    )
    _save_model(warehouse, "steepness", model, steepness.score(predictions_df))
    return predictions_df.select(*OBSERVATIONS.key, "known_label", "predicted_label")


def height_nowcast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict wave height six hours ahead of each holdout hour, using only observations."""
    dataset = StagedDataset(spark, data_dir)
    warehouse = dataset.warehouse(output_dir)
    labelled_df = nowcast.build_examples(dataset.observations).filter(
        isnotnull("actual_m")
    )
    examples_df = checkpoint(
        labelled_df.join(_compute_holdout_cutoffs(dataset), "station_id")
    )
    model = nowcast.learn(nowcast.filter_known_as_of(examples_df, "cut"))
    predictions_df = nowcast.predict(
        model, examples_df.filter(col("hour_start") >= col("cut")).drop("cut")
    )
    _save_model(warehouse, "nowcast", model, nowcast.score(predictions_df))
    return predictions_df


def sea_state_regimes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each observation to one of six sea states, and write their centroids and sizes."""
    dataset = StagedDataset(spark, data_dir)
    assignments_df = regimes.assign_regimes(dataset.observations)
    _publish_metrics(
        dataset.warehouse(output_dir),
        "sea_state_centres",
        regimes.describe_regimes(assignments_df),
    )
    return assignments_df.select(*OBSERVATIONS.key, "regime")


def _compute_holdout_cutoffs(dataset: StagedDataset) -> DataFrame:
    return materialize_with_join_hint(
        compute_station_cutoffs(dataset.keyed(OBSERVATIONS))
    )


def _train_height_model(
    dataset: StagedDataset, output_dir: str | None
) -> tuple[heights.HeightModel, DataFrame, DataFrame]:
    """Train a height correction model and return it with the training and holdout pairs."""
    renamed_df = dataset.scored_pairs.withColumnsRenamed(
        {"wvht": "observed_m", "wave_height": "raw_m"}
    )
    pairs_df = renamed_df.select(*PAIR_KEY, "lead_day", "observed_m", "raw_m")
    split_df = checkpoint(
        mark_held_out(pairs_df, _compute_holdout_cutoffs(dataset), col("observed_at"))
    )
    train_df = split_df.filter(~col("held_out"))
    model = heights.HeightModel(dataset.warehouse(output_dir))
    model.learn_correction(train_df)
    return model, train_df, split_df.filter("held_out")


def _save_model(
    warehouse: Warehouse, name: str, model: MLWritable, metrics_df: DataFrame
) -> None:
    """Save a model to a new directory. It becomes current once its metrics are committed."""
    path = warehouse.location(f"{name}_model/{uuid.uuid4().hex}")
    model.save(path)
    _publish_metrics(warehouse, f"{name}_scores", metrics_df, {"model": path})


def _publish_metrics(
    warehouse: Warehouse, name: str, metrics_df: DataFrame, metadata: dict | None = None
) -> None:
    """Write a model's metrics to its warehouse and publish them as the view `name`."""
    published_df = publish_view(
        name, warehouse.small(name, metadata).replace(metrics_df)
    )
    if log.isEnabledFor(logging.INFO):
        log.info("%s in %s: %s", name, warehouse.root, published_df.collect())
