"""Skew-aware join of rows to their per-key aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from spindrift.session import checkpoint

MAX_HOT_KEYS = 10_000


def skew_join_summary(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Inner join `rows` to `summary`, which has one narrow row per `key` with an `n_rows` count.

    A key is hot if it has more than 1 / `MAX_HOT_KEYS` of the rows, which bounds the number of hot
    keys. Their summaries are broadcast, so only rows with other keys are shuffled.
    `rows` is read twice and should be materialised or cheap to compute. The result omits `n_rows`.
    """
    summary = checkpoint(summary)
    total_rows = summary.agg(F.sum("n_rows")).first()[0] or 0
    is_hot = col("n_rows") > total_rows / MAX_HOT_KEYS
    hot_summary = broadcast(summary.filter(is_hot))
    cold_joined = rows.join(hot_summary, key, "left_anti").join(
        summary.filter(~is_hot), key
    )
    return rows.join(hot_summary, key).unionByName(cold_joined).drop("n_rows")
