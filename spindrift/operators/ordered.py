"""Window calculations over ordered groups too large for one task.

A window partitioned by station sends the station's whole history to a single task. These operators
split each group into ordered chunks, evaluate the windows per chunk, and exchange only partial
aggregates between chunks. Results are exact and independent of the chunk boundaries.

Keys and ordering columns must not be null.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from types import MappingProxyType
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    when,
)

from spindrift.functions.time import MICROSECOND, WEEK, period_number
from spindrift.session import checkpoint


@dataclass(frozen=True)
class PartialAggregate:
    """An aggregate of `value` whose partial results can be combined; nulls are ignored."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


PartialAggregates = Mapping[str, PartialAggregate]
NO_AGGREGATES: PartialAggregates = MappingProxyType({})


def total(value: Column) -> PartialAggregate:
    """Build a sum aggregate."""
    return PartialAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def min_aggregate(value: Column) -> PartialAggregate:
    """Build a min aggregate; on a struct whose first field is a time, it gives the earliest row."""
    return PartialAggregate(value, F.min, least)


def max_aggregate(value: Column) -> PartialAggregate:
    """Build a max aggregate; on a struct whose first field is a time, it gives the latest row."""
    return PartialAggregate(value, F.max, greatest)


def week_chunks(time_col: str) -> Column:
    """Bucket a time column into weekly chunks: 52 a year, each at most 10,080 whole minutes."""
    return period_number(col(time_col), WEEK)


def value_chunks(value_col: str, resolution: int) -> Column:
    """Bucket a numeric column on a log scale, so that outliers add only a few chunks."""
    return floor(signum(value_col) * log1p(F.abs(value_col)) * resolution)


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    chunk_id: Column,
    *,
    before: PartialAggregates = NO_AGGREGATES,
    after: PartialAggregates = NO_AGGREGATES,
    overall: PartialAggregates = NO_AGGREGATES,
) -> DataFrame:
    """Add per-key aggregates over preceding (`before`), following (`after`) or all (`overall`) rows.

    Only `overall` includes the current row, and an aggregate over no rows is null. `order` must be
    unique within a key, and `chunk_id` must be non-decreasing in that order.
    """

    def build_preceding_window(
        partition_cols: Sequence[str], sort_cols: Sequence[Column]
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def build_windows(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> dict[str, WindowSpec]:
        # Unbounded following frames take quadratic time, so reverse the sort order instead.
        preceding = build_preceding_window(
            partition_cols, [asc(name) for name in sort_cols]
        )
        following = build_preceding_window(
            partition_cols, [desc(name) for name in sort_cols]
        )
        return dict.fromkeys(before, preceding) | dict.fromkeys(after, following)

    aggregates = {**before, **after, **overall}
    chunk_key = [*key, "_chunk"]
    chunked_df = df.withColumn("_chunk", chunk_id)

    all_chunks_window = build_preceding_window(key, [asc("_chunk")]).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cross_chunk_windows = build_windows(key, ["_chunk"]) | dict.fromkeys(
        overall, all_chunks_window
    )
    partials_df = (
        chunked_df.groupBy(*chunk_key)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .withColumns(
            {
                name: agg.aggregate(col(name)).over(cross_chunk_windows[name])
                for name, agg in aggregates.items()
            }
        )
    )
    result_cols = {
        name: aggregates[name].combine(
            col(name), aggregates[name].aggregate(aggregates[name].value).over(window)
        )
        for name, window in build_windows(chunk_key, order).items()
    }
    # The join partitions the rows by chunk, so the windows can reuse its shuffle.
    joined_df = chunked_df.join(partials_df.hint("shuffle_hash"), chunk_key)
    return joined_df.withColumns(result_cols).drop("_chunk")


def with_rolling_aggregates(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    duration: timedelta,
    aggregates: PartialAggregates,
    closed: Literal["left", "right", "both"],
) -> DataFrame:
    """Add per-key aggregates over a trailing window of `duration` that ends at each row.

    `closed` specifies which window bounds are inclusive. Duplicate timestamps are allowed.

    Chunks are `duration` long, so a window covers the end of one chunk and the start of the next.
    Each row is therefore copied `duration` later, making each part a running aggregate. This
    doubles the row count, regardless of how many rows a window contains.
    """
    duration_micros = duration // MICROSECOND
    is_shifted = col("_echo")
    expanded_df = (
        df.withColumn("_echo", explode(lit([False, True])))
        .withColumn(
            "_at",
            period_number(col(time_col), MICROSECOND)
            + is_shifted.cast("long") * duration_micros,
        )
        .withColumn("_chunk", call_function("div", col("_at"), lit(duration_micros)))
    )

    def build_running_window(sort_col: Column, inclusive: bool) -> WindowSpec:
        window = Window.partitionBy(*key, "_chunk").orderBy(sort_col)
        return window.rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)

    current_chunk_window = build_running_window(asc("_at"), closed != "left")
    previous_chunk_window = build_running_window(desc("_at"), closed != "right")
    result_cols = {
        name: agg.combine(
            agg.aggregate(when(~is_shifted, agg.value)).over(current_chunk_window),
            agg.aggregate(when(is_shifted, agg.value)).over(previous_chunk_window),
        )
        for name, agg in aggregates.items()
    }
    return (
        expanded_df.withColumns(result_cols)
        .filter(~is_shifted)
        .drop("_echo", "_at", "_chunk")
    )


def with_row_index(
    df: DataFrame, order: Sequence[Column | str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based global row index by `order`; return the DataFrame and its row count.

    The rows are range-partitioned, sorted and checkpointed, so the index is stable across task
    retries. Only one count per partition is collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_id"), count("*")).collect()
    )
    start_indices = list(
        itertools.accumulate(
            (row_count for _, _, row_count in partition_stats), initial=0
        )
    )
    offsets = {
        partition_id: start - first_id
        for (partition_id, first_id, _), start in zip(partition_stats, start_indices)
    }
    offset_array = [
        offsets.get(partition_id, 0)
        for partition_id in range(max(offsets, default=0) + 1)
    ]
    row_index = col("_id") + get(lit(offset_array), col("_part"))
    return (
        sorted_df.withColumn(index_col, row_index).drop("_part", "_id"),
        start_indices[-1],
    )
