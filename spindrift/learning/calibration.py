"""Per-station calibration of observed against forecast wave height, using scorable pairs.

All stations are fitted together. The iterative fits pre-aggregate identical pairs into counts,
then run one aggregation per iteration. Their state is one row per station, and converged stations
are excluded from later iterations, so a station's pairs are never collected in a single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    greatest,
    inline,
    least,
    lit,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from spindrift.functions.errors import root_mean_square_error, has_multiple_values
from spindrift.functions.values import clamp_non_negative
from spindrift.operators.joins import materialize_with_join_hint, with_join_hint
from spindrift.operators.latest import top_per_key
from spindrift.operators.shape import union_all
from spindrift.session import checkpoint

_TOLERANCE = 1e-9
# Scale factors for the outliers' iteratively reweighted least squares weights in the Hessian:
# 1 always lowers the loss, and values near 0 give the Newton step, which converges quickly.
_DAMPING_FACTORS = (1.0, 0.2, 0.02, 1e-4)


def fit_linear_calibration(scored: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Fit a least-squares line per station and lead day, and report the raw and fitted RMSE."""
    observed = col("wvht")
    forecast = col("wave_height")
    covariance = covar_pop(observed, forecast)
    slope = try_divide(covariance, var_pop(forecast))
    raw_rmse = root_mean_square_error(col("error_m"))
    residual_variance = clamp_non_negative(var_pop(observed) - slope * covariance)
    fitted_df = scored.groupBy("station_id", "lead_day").agg(
        F.count("*").alias("pairs"),
        (avg(observed) - slope * avg(forecast)).alias("intercept_m"),
        slope.alias("slope"),
        raw_rmse.alias("raw_rmse_m"),
        least(sqrt(residual_variance), raw_rmse).alias("fitted_rmse_m"),
        has_multiple_values(forecast).alias("has_slope"),
    )
    return fitted_df.filter(col("has_slope") & (col("pairs") >= min_pairs)).drop(
        "has_slope"
    )


def compute_sigma_clipped_baseline(
    scored: DataFrame, num_sigmas: float = 3, max_rounds: int = 10
) -> DataFrame:
    """Compute each station's error mean and standard deviation with iterative sigma clipping.

    Each round removes errors more than `num_sigmas` standard deviations from the mean of the
    remaining errors. The `rounds` column counts the rounds that removed at least one.
    """
    errors = col("error_m")
    count = col("count")
    mean = col("bias_m")
    counts_df = checkpoint(scored.groupBy("station_id", errors).count())

    def compute_stats(df: DataFrame, *extra_keys: str) -> DataFrame:
        # Centre on the previous mean to avoid catastrophic cancellation in the sum of squares.
        shift = _weighted_mean(errors - mean)
        variance = _weighted_mean((errors - mean) * (errors - mean)) - shift * shift
        return df.groupBy("station_id", *extra_keys).agg(
            F.sum(count).alias("kept"),
            (F.max(mean) + shift).alias("bias_m"),
            sqrt(clamp_non_negative(variance)).alias("spread_m"),
            F.min(errors).alias("low"),
            F.max(errors).alias("high"),
        )

    def clip_outliers(state_df: DataFrame) -> DataFrame:
        # After the last round, one step without clipping recentres the statistics on the inliers.
        max_deviation = when(
            col("rounds") < max_rounds, num_sigmas * col("spread_m") + _TOLERANCE
        )
        is_inlier = errors.between(
            greatest("low", mean - max_deviation), least("high", mean + max_deviation)
        )
        inliers_df = counts_df.join(
            state_df.withColumn("before", col("kept")), "station_id"
        ).filter(is_inlier)
        removed_any = col("kept") < col("before")
        return compute_stats(inliers_df, "pairs", "rounds", "before").withColumns(
            {"rounds": col("rounds") + removed_any.cast("int"), "settled": ~removed_any}
        )

    initial_df = compute_stats(counts_df.withColumn("bias_m", lit(0.0)))
    initial_df = initial_df.withColumns({"pairs": col("kept"), "rounds": lit(0)})
    return _iterate_until_converged(initial_df, clip_outliers, max_rounds + 1).select(
        "station_id", "pairs", "kept", "rounds", "bias_m", "spread_m"
    )


def robust_calibration(
    scored: DataFrame,
    threshold_m: float = 0.25,
    min_pairs: int = 30,
    relative_gap: float = 5e-5,
    max_steps: int = 100,
) -> DataFrame:
    """Fit a line per station by minimising the mean Huber loss, which is robust to sensor spikes.

    Each iteration evaluates several damped Newton steps and keeps the best. A station converges
    once its gradient bounds the loss to within `relative_gap` of the minimum. Raises
    `ArithmeticError` if any station needs more than `max_steps` iterations.
    """
    count = col("count")
    forecast = col("wave_height")
    x = col("x")
    counts_df = checkpoint(scored.groupBy("station_id", forecast, "wvht").count())

    # Parameterise each line by its `slope` and `level`, its value at the station's mean forecast.
    mean_forecast = _weighted_mean(forecast)
    mean_observed = _weighted_mean(col("wvht"))
    covariance = _weighted_mean(forecast * col("wvht")) - mean_forecast * mean_observed
    variance = _weighted_mean(forecast * forecast) - mean_forecast * mean_forecast
    ols_coefficients = _coefficients_struct(
        mean_observed, coalesce(try_divide(covariance, variance), lit(0.0))
    )
    initial_df = (
        counts_df.groupBy("station_id")
        .agg(
            F.sum(count).alias("pairs"),
            mean_forecast.alias("centre"),
            array(ols_coefficients).alias("candidates"),
            has_multiple_values(forecast).alias("has_slope"),
        )
        .filter(col("has_slope") & (col("pairs") >= min_pairs))
    )

    residual = col("residual")
    abs_residual = F.abs("residual")
    is_inlier = abs_residual <= threshold_m
    clipped_residual = when(is_inlier, residual).otherwise(
        signum(residual) * threshold_m
    )
    weights = {
        "inlier": is_inlier.cast("int"),
        "outlier": when(~is_inlier, threshold_m / abs_residual),
    }
    moments = [
        coalesce(_weighted_mean(weight * factor), lit(0.0)).alias(f"{kind}_{power}")
        for kind, weight in weights.items()
        for power, factor in enumerate((1, x, x * x))
    ]
    aggregations = [
        _weighted_mean(clipped_residual * (residual - clipped_residual / 2)).alias(
            "mean_loss"
        ),
        _weighted_mean(clipped_residual).alias("pull_0"),
        _weighted_mean(clipped_residual * x).alias("pull_1"),
        try_divide(F.max(F.abs(x)), _weighted_mean(x * x)).alias("leverage"),
        *moments,
    ]
    # By convexity, the optimality gap is at most the largest value of the line fitted to the
    # clipped residuals, times the mean distance to the optimal line, which the loss itself bounds.
    gradient_bound = F.abs("pull_0") + F.abs("pull_1") * col("leverage")
    gap_bound = gradient_bound * (2 * col("mean_loss") / threshold_m + threshold_m)
    state_updates = {
        "settled": gap_bound <= relative_gap * col("mean_loss") + _TOLERANCE / 2,
        "candidates": array(*map(_damped_newton_step, _DAMPING_FACTORS)),
    }

    def update_fit(state_df: DataFrame) -> DataFrame:
        candidates_df = state_df.select(
            "station_id", "pairs", "centre", inline("candidates")
        )
        evaluated_df = (
            counts_df.join(candidates_df, "station_id")
            .withColumn("x", forecast - col("centre"))
            .withColumn("residual", col("wvht") - col("level") - col("slope") * x)
            .groupBy(*candidates_df.columns)
            .agg(*aggregations)
        )
        best_df = top_per_key(
            evaluated_df, ["station_id"], [col("mean_loss")], 1, "place"
        )
        return best_df.withColumns(state_updates)

    intercept = col("level") - col("slope") * col("centre")
    return _iterate_until_converged(initial_df, update_fit, max_steps).select(
        "station_id", "pairs", intercept.alias("intercept_m"), "slope", "mean_loss"
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(col("count") * value) / F.sum("count")


def _coefficients_struct(level: Column, slope: Column) -> Column:
    return struct(level.alias("level"), slope.alias("slope"))


def _damped_newton_step(damping: float) -> Column:
    a, b, c = (
        col(f"inlier_{power}") + damping * col(f"outlier_{power}") for power in range(3)
    )
    neg_grad_level = col("pull_0")
    neg_grad_slope = col("pull_1")

    def divide_by_determinant(numerator: Column) -> Column:
        return coalesce(try_divide(numerator, a * c - b * b), lit(0.0))

    return _coefficients_struct(
        col("level") + divide_by_determinant(c * neg_grad_level - b * neg_grad_slope),
        col("slope") + divide_by_determinant(a * neg_grad_slope - b * neg_grad_level),
    )


def _iterate_until_converged(
    state_df: DataFrame, step: Callable[[DataFrame], DataFrame], max_steps: int
) -> DataFrame:
    """Apply `step` to unconverged rows until all are marked `settled`; return their final state."""
    converged_dfs = []
    state_df = materialize_with_join_hint(state_df)
    for _ in range(max_steps):
        updated_df = checkpoint(step(state_df))
        converged_dfs.append(updated_df.filter("settled"))
        unconverged_df = updated_df.filter(~col("settled").eqNullSafe(True))
        if not (unconverged_count := unconverged_df.count()):
            return union_all(converged_dfs)
        state_df = with_join_hint(unconverged_df, unconverged_count)
    raise ArithmeticError(
        f"{unconverged_count} stations did not settle in {max_steps} steps"
    )
