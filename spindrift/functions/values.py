"""Null handling and shared column expression helpers."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, greatest, lit, nanvl, when

# Sentinel tokens that represent missing values in text feeds.
MISSING_TOKENS = ("MM", "N/A", "NA", "NaN", "null")


def null_tokens(token: Column, missing: Iterable[str] = MISSING_TOKENS) -> Column:
    """Replace tokens that exactly match a `missing` sentinel with null."""
    return when(~token.isin(*missing), token)


def nan_to_null(column: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return nanvl(column, lit(None).cast("double"))


def clamp_non_negative(column: Column) -> Column:
    """Replace negative and null values with 0."""
    return greatest(column, lit(0.0))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with a logical AND."""
    return functools.reduce(operator.and_, conditions)


def all_present(*columns: str) -> Column:
    """Return whether all columns are non-null; unlike `dropna`, this allows predicate pushdown."""
    return all_of(col(name).isNotNull() for name in columns)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that downstream filters do not recompute it.

    Catalyst inlines a projected expression into every filter that references it. It does not inline
    through a generator, so a one-element explode limits a costly parse to one evaluation per row.
    """
    return explode(array(expr))
