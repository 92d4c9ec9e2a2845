"""Forecast error expressions and aggregate error metrics. All aggregates ignore nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, covar_pop, sqrt, stddev_pop, try_divide, when


def error(observed: Column, forecast: Column) -> Column:
    """Return observed minus forecast; positive values mean the forecast was too low."""
    return observed - forecast


def abs_error(observed: Column, forecast: Column) -> Column:
    """Return the absolute forecast error."""
    return F.abs(error(observed, forecast))


def mean_absolute_error(errors: Column) -> Column:
    """Aggregate errors into the mean absolute error (MAE)."""
    return avg(F.abs(errors))


def root_mean_square_error(errors: Column) -> Column:
    """Aggregate errors into the root mean square error (RMSE)."""
    return sqrt(avg(errors * errors))


def has_multiple_values(column: Column) -> Column:
    """Return whether a group contains at least two distinct values."""
    return F.min(column) < F.max(column)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant.

    Spark's `corr` divides by zero on a constant column, which is an error in ANSI mode.
    """
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), pearson)
