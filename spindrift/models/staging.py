"""Staging: deduplicate the append-only raw tables to the latest record per key.

Reloads and corrections only append raw rows. The entire row from the latest load is kept, nulls
included, even if it comes from an older extract. Filter on values only after staging: filtering
first would restore values that a later load superseded. Key filters are safe before or after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spindrift.functions.values import all_present
from spindrift.operators.latest import keep_latest
from spindrift.operators.ranges import SizeEstimate
from spindrift.schemas import LOAD_ORDER, Series


def stage(
    series: Series,
    raw: DataFrame,
    range_col: str | None = None,
    lazy: bool = False,
    size_estimate: SizeEstimate | None = None,
) -> DataFrame:
    """Return the latest record per key, without load metadata. Null key values compare equal.

    A forecast's key includes its issue time, so all runs for the same hour are kept. `range_col`,
    `lazy` and `size_estimate` are passed to `keep_latest`.
    """
    latest = keep_latest(raw, series.key, LOAD_ORDER, range_col, lazy, size_estimate)
    return latest.select(*series.key, *series.values)


def drop_null_keys(series: Series, df: DataFrame) -> DataFrame:
    """Drop rows with a null in any key column, as they lack a location or time."""
    return df.filter(all_present(*series.key))


def publish_view(name: str, model: DataFrame) -> DataFrame:
    """Create or replace the temporary view `name` from `model` and return it."""
    model.createOrReplaceTempView(name)
    return model.sparkSession.table(name)
