"""Exact quantiles for groups of any size.

Spark's `percentile` holds each group's distinct values in one task's memory. This module counts
the values, ranks them chunk by chunk, and aggregates only those at the required ranks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, floor, lit, when

from spindrift.operators.ordered import with_running_aggregates, total, value_chunks

_CHUNK_RESOLUTION = 64


def exact_quantiles(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per non-null key with a column per quantile of `value_col`, ignoring nulls.

    Quantile p is at position p * (n - 1) of the sorted values, with linear interpolation. `weight`
    names an optional frequency column with the number of occurrences each row represents.
    """
    frequency = F.sum(weight) if weight else count("*")
    value_counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*key, value_col)
        .agg(frequency.alias("_count"))
    )
    ranked_df = with_running_aggregates(
        value_counts_df,
        key,
        [value_col],
        value_chunks(value_col, _CHUNK_RESOLUTION),
        before={"_smaller": total(col("_count"))},
        overall={"_size": total(col("_count"))},
    )
    first_rank = coalesce("_smaller", lit(0))

    def interpolate_quantile(probability: float) -> Column:
        position = (col("_size") - 1) * probability
        lower = F.max(when(first_rank <= floor(position), col(value_col)))
        upper = F.max(when(first_rank <= ceil(position), col(value_col)))
        fraction = F.max(position - floor(position))
        return when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)

    return ranked_df.groupBy(*key).agg(
        *(interpolate_quantile(p).alias(name) for name, p in quantiles.items())
    )
