"""Bias correction, prediction intervals and exceedance probabilities for forecast wave heights.

The model has three components, each a small table fitted by one aggregation:

* per station, the `gain` (ratio of observed to forecast height) and the mean height `normal_m`;
* per lead day, `trust`, the weight of a forecast's anomaly from the mean, which decays with lead;
* per lead day, quantiles of the residual error, relative to the height.

Stations with few pairs are shrunk towards the network-wide estimate, and those with none fall back
to it. Likewise, each lead day's error quantiles are shrunk towards those pooled over all leads.
Inputs need `station_id`, `lead_day` and `raw_m`, plus `observed_m` for training or scoring.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    greatest,
    isnull,
    least,
    lit,
    percentile,
    rint,
    sinh,
    try_divide,
)

from spindrift.functions.errors import mean_absolute_error
from spindrift.functions.values import clamp_non_negative
from spindrift.operators.joins import broadcast_if_small
from spindrift.session import checkpoint, run_concurrently
from spindrift.storage.tables import Table
from spindrift.storage.warehouse import Warehouse

# Weight of the pooled prior in each station or lead day estimate, as a pseudo-count of pairs.
PRIOR_PAIRS = 50
# Errors scale with the height plus this offset, since they are non-zero even in calm seas.
ERROR_FLOOR_M = 0.5
# Relative half-width of the prediction interval when there is no training data.
DEFAULT_HALF_WIDTH = 0.3

_TAIL_PROBABILITY = 0.05


@dataclass(frozen=True)
class HeightModel:
    """Wave height post-processing model, persisted in a warehouse for reuse across sessions."""

    warehouse: Warehouse

    def learn_correction(self, training_df: DataFrame) -> None:
        """Fit and store the station and lead day parameters used by `correct`."""
        raw = col("raw_m")
        observed = col("observed_m")
        sums_df = checkpoint(
            training_df.groupBy("station_id", "lead_day").agg(
                count("*").alias("n"),
                F.sum(raw).alias("x"),
                F.sum(observed).alias("y"),
                F.sum(raw * raw).alias("xx"),
                F.sum(raw * observed).alias("xy"),
            )
        )
        n, x, y, xx, xy = map(col, ("n", "x", "y", "xx", "xy"))
        global_means = sums_df.agg(F.sum(x) / F.sum(n), F.sum(y) / F.sum(n)).first()
        prior_x, prior_y = (PRIOR_PAIRS * (mean or 1.0) for mean in global_means)

        def sum_with_prior(value: Column, prior: float) -> Column:
            return coalesce(F.sum(value), lit(0)) + prior

        station_aggs = [
            try_divide(sum_with_prior(y, prior_y), sum_with_prior(x, prior_x)).alias(
                "gain"
            ),
            (sum_with_prior(y, prior_y) / sum_with_prior(n, PRIOR_PAIRS)).alias(
                "normal_m"
            ),
        ]
        stations_df = sums_df.groupBy("station_id").agg(*station_aggs)

        # Least-squares slope of observed on forecast anomaly, computed from the aggregated sums.
        gain, normal = col("gain"), col("normal_m")
        sum_of_products = gain * xy - normal * (gain * x + y) + n * normal * normal
        sum_of_squares = gain * gain * xx - 2 * normal * gain * x + n * normal * normal
        anomaly_weight = least(
            sum_with_prior(sum_of_products, 1.0) / sum_with_prior(sum_of_squares, 1.0),
            lit(1.0),
        )
        leads_df = (
            sums_df.join(stations_df, "station_id")
            .groupBy("lead_day")
            .agg(anomaly_weight.alias("trust"))
        )

        stations_with_fallback_df = stations_df.unionByName(
            sums_df.agg(*station_aggs), allowMissingColumns=True
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: self._table("stations").replace(stations_with_fallback_df),
            lambda: self._table("leads").replace(leads_df),
        )

    def learn_errors(self, training_df: DataFrame) -> None:
        """Fit and store error quantiles for intervals and probabilities, after `learn_correction`."""
        relative_error = (col("observed_m") - col("corrected_m")) / _error_scale()
        # Bins of 0.001 in asinh space widen with the error, keeping cardinality low despite outliers.
        binned_error = sinh(rint(asinh(relative_error) * 1000) / 1000)
        counts_df = (
            self.correct(training_df)
            .groupBy("lead_day", binned_error.alias("relative"))
            .count()
        )
        quantiles = percentile(
            "relative", [_TAIL_PROBABILITY, 0.5, 1 - _TAIL_PROBABILITY], col("count")
        )
        quantiles_df = checkpoint(
            counts_df.rollup("lead_day").agg(
                F.sum("count").alias("pairs"), quantiles.alias("own")
            )
        )
        pooled_row = (
            quantiles_df.filter(isnull("lead_day")).orderBy(desc("pairs")).first()
        )
        weight = col("pairs") / (col("pairs") + PRIOR_PAIRS)
        pooled_quantiles = pooled_row.own if pooled_row else [0.0] * 3
        shrunk_quantiles = (
            (weight * col("own")[i] + (1 - weight) * pooled_quantiles[i]).alias(name)
            for i, name in enumerate(("low", "median", "high"))
        )
        self._table("errors").replace(
            quantiles_df.select("lead_day", *shrunk_quantiles)
        )

    def correct(self, forecasts_df: DataFrame) -> DataFrame:
        """Add the bias-corrected wave height as `corrected_m`."""
        with_station_df = self._look_up(
            forecasts_df, "stations", "station_id", {"gain": 1.0, "normal_m": 0.0}
        )
        joined_df = with_station_df.join(self._read("leads"), "lead_day", "left")
        anomaly = col("gain") * col("raw_m") - col("normal_m")
        corrected = col("normal_m") + coalesce("trust", lit(1.0)) * anomaly
        return joined_df.select(
            *forecasts_df.columns, clamp_non_negative(corrected).alias("corrected_m")
        )

    def with_range(self, forecasts_df: DataFrame) -> DataFrame:
        """Add `low_m` and `high_m`, the bounds of the 90% prediction interval."""
        bounds = (
            clamp_non_negative(_height_at_quantile(bound)).alias(f"{bound}_m")
            for bound in ("low", "high")
        )
        return self._with_errors(forecasts_df).select(*forecasts_df.columns, *bounds)

    def with_probability(
        self, forecasts_df: DataFrame, threshold_m: float
    ) -> DataFrame:
        """Add the `probability` of reaching `threshold_m`, from a logistic fit to the quantiles."""
        width = greatest(
            _height_at_quantile("high") - _height_at_quantile("low"), lit(1e-3)
        )
        scale = width / (2 * math.log(1 / _TAIL_PROBABILITY - 1))
        odds_against = exp((threshold_m - _height_at_quantile("median")) / scale)
        probability = (1 / (1 + odds_against)).alias("probability")
        return self._with_errors(forecasts_df).select(
            *forecasts_df.columns, probability
        )

    def _with_errors(self, forecasts_df: DataFrame) -> DataFrame:
        defaults = {
            "low": -DEFAULT_HALF_WIDTH,
            "median": 0.0,
            "high": DEFAULT_HALF_WIDTH,
        }
        return self._look_up(self.correct(forecasts_df), "errors", "lead_day", defaults)

    def _look_up(
        self, df: DataFrame, component: str, key: str, defaults: dict[str, float]
    ) -> DataFrame:
        """Left-join a model table; unmatched keys fall back to its null-key row, else `defaults`."""
        lookup_df = self._read(component)
        fallback_row = (
            lookup_df.filter(col(key).isNull()).select(*defaults).dropna().first()
        )
        return df.join(lookup_df, key, "left").fillna(
            fallback_row.asDict() if fallback_row else defaults
        )

    def _read(self, component: str) -> DataFrame:
        table = self._table(component)
        return broadcast_if_small(
            table.read(), table.folder.size_in_bytes(table.last_write())
        )

    def _table(self, component: str) -> Table:
        return self.warehouse.small(f"height_model_{component}")


def score_correction(corrected_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error before and after correction."""
    observed = col("observed_m")
    return corrected_df.agg(
        count("*").alias("pairs"),
        mean_absolute_error(observed - col("raw_m")).alias("raw_mae_m"),
        mean_absolute_error(observed - col("corrected_m")).alias("corrected_mae_m"),
    )


def score_prediction_intervals(intervals_df: DataFrame) -> DataFrame:
    """Return one row with the coverage and mean width of the prediction intervals."""
    low, high = col("low_m"), col("high_m")
    return intervals_df.agg(
        count("*").alias("pairs"),
        avg(col("observed_m").between(low, high).cast("int")).alias("coverage"),
        avg(high - low).alias("mean_width_m"),
    )


def score_probabilities(predictions_df: DataFrame, threshold_m: float) -> DataFrame:
    """Return one row with Brier scores for the model and the raw deterministic forecast."""

    def reaches_threshold(height_col: str) -> Column:
        return (col(height_col) >= threshold_m).cast("int")

    def brier_score(probability: Column) -> Column:
        return avg(F.pow(probability - reaches_threshold("observed_m"), 2))

    return predictions_df.agg(
        count("*").alias("pairs"),
        brier_score(reaches_threshold("raw_m")).alias("raw_brier_score"),
        brier_score(col("probability")).alias("brier_score"),
    )


def _error_scale() -> Column:
    return col("corrected_m") + ERROR_FLOOR_M


def _height_at_quantile(quantile: str) -> Column:
    return col("corrected_m") + col(quantile) * _error_scale()
