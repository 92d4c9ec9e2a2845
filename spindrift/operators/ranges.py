"""Range-partitioned grouping that keeps the input per task bounded as a table grows.

Spark sizes tasks by compressed bytes, and these tables are about twenty times larger in memory, so
a grouping that starts by sorting its file split spills. These operators first range-partition the
rows based on their measured size. If the key starts with a time column, each partition holds a few
consecutive days, so the result can also be written by period without another shuffle.

Sizes are measured in shares, where one share is the target input size of a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    isnull,
    octet_length,
    struct,
    xxhash64,
)

from spindrift.functions.values import all_present
from spindrift.operators.joins import join_null_safe, materialize_with_join_hint
from spindrift.operators.shape import union_all

# Sorting either amount takes about 100 MB of memory (for text, after parsing).
ROWS_PER_TASK = 500_000
TEXT_BYTES_PER_TASK = 16 * 2**20

_SAMPLES_PER_TASK = 200
# Maximum number of tasks to split one share across in order to use idle cores.
_MAX_SPLIT_FACTOR = 32
# Maximum shares allowed per task to keep upstream map tasks from buffering their file splits.
_MAX_SHARES = 6


class SizeEstimate(NamedTuple):
    """Estimated size, in task shares, of all rows (`total`) and of the `largest` key group."""

    total: float
    largest: float


def estimate_size(
    rows: DataFrame, key: Sequence[str], text: str | None = None
) -> SizeEstimate:
    """Eagerly estimate size from the row count and, if given, the bytes in the `text` column."""
    shares_df = _estimate_key_shares(rows, _split_key(rows, key)[0], text)
    return SizeEstimate(
        *(size or 0 for size in shares_df.agg(F.sum("_share"), F.max("_share")).first())
    )


def task_count(spark: SparkSession, shares: float) -> int:
    """Choose the number of shuffle partitions for an input of `shares` task shares.

    Up to the bypass merge threshold, Spark writes each shuffle row as it is read. Above it, Spark
    buffers and sorts the whole file split, which takes gigabytes and spills. Somewhat larger tasks
    cost far less, so the threshold is exceeded only with more cores than that or far more input.
    """
    cores = spark.sparkContext.defaultParallelism
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if cores <= bypass_threshold < shares <= bypass_threshold * _MAX_SHARES:
        return bypass_threshold
    return math.ceil(max(2, shares, min(cores, shares * _MAX_SPLIT_FACTOR)))


def apply_range_partitioned(
    rows: DataFrame,
    key: Sequence[str],
    step: Callable[..., DataFrame],
    *,
    text: str | None = None,
    anywhere: bool = False,
    thin: Callable[[DataFrame], DataFrame] | None = None,
    divisible: bool = False,
    size: SizeEstimate | None = None,
) -> DataFrame:
    """Apply `step`, which must group by and retain `key`, with range partitioning on the key.

    `estimate_size` scans the rows eagerly unless the caller passes a precomputed `size`.
    Skewed keys that exceed one task are handled separately: `step` runs first, so that Spark
    reduces their rows map-side, and its result is repartitioned instead. Before that, `thin` can
    filter out skewed rows that cannot affect the result. If `anywhere` is set, range partitioning
    is optional and is skipped for input that fits in a single task.

    Range partitioning excludes floating-point columns, so all points in one hour count as one key.
    If they exceed one task, they are split by a hash of those columns, provided that `step` is
    `divisible`: it accepts the name of an extra column to group by and retain.
    """
    range_cols, float_cols = _split_key(rows, key)
    total_shares, max_key_shares = size or estimate_size(rows, key, text)
    if anywhere and total_shares <= 1:
        return step(rows)
    num_partitions = task_count(rows.sparkSession, total_shares)
    if max_key_shares <= 1:
        return step(rows.repartitionByRange(num_partitions, *range_cols))
    if divisible and float_cols:
        # Like grouping, the hash treats -0.0 and 0.0 as equal, and all NaNs as equal.
        hashed_df = rows.withColumn("_hash", xxhash64(*float_cols))
        result_df = apply_range_partitioned(
            hashed_df,
            [*key, "_hash"],
            lambda df: step(df, "_hash"),
            text=text,
            thin=thin,
        )
        return result_df.drop("_hash")
    skewed_keys_df = materialize_with_join_hint(
        _estimate_key_shares(rows, range_cols, text)
        .filter(col("_share") > 1)
        .drop("_share")
    )
    non_skewed_df, skewed_df = (
        join_null_safe(rows, skewed_keys_df, range_cols, how)
        for how in ("left_anti", "left_semi")
    )
    reduced_df = step(thin(skewed_df) if thin else skewed_df).repartitionByRange(
        num_partitions, *key
    )
    return step(non_skewed_df.repartitionByRange(num_partitions, *range_cols)).union(
        reduced_df
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the rows fit in a single task. Triggers a count."""
    return rows.count() <= ROWS_PER_TASK


def required_task_count(*tables: DataFrame) -> int | None:
    """Return the task count the stored tables need, or None if the shuffle partitions suffice."""
    spark = tables[0].sparkSession
    shares = sum(table.count() for table in tables) / ROWS_PER_TASK
    tasks = task_count(spark, shares)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return tasks if shuffle_partitions < min(shares, tasks) else None


def move_to_front(first: str | None, key: Sequence[str]) -> list[str]:
    """Return the key columns with `first` moved to the front."""
    return sorted(key, key=lambda name: name != first)


def join_range_partitioned(
    left: DataFrame, right: DataFrame, key: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Inner join with range partitioning on `key`. Each key's rows in `right` must fit in memory.

    Both sides are read more than once, so they should be materialized. Pass the partition count as
    `tasks` to skip the size estimation scan.
    """
    packed_right_df = right.select(
        *key, struct(*right.drop(*key).columns).alias("_right")
    )

    def join_via_window(df: DataFrame, *extra_keys: str) -> DataFrame:
        right_matches = collect_list("_right").over(
            Window.partitionBy(*key, *extra_keys)
        )
        with_matches_df = df.withColumn("_partners", right_matches).filter(
            isnull("_right")
        )
        return with_matches_df.select(
            *key, *left.drop(*key).columns, inline("_partners")
        )

    unioned_df = union_all([left, packed_right_df]).filter(all_present(*key))
    if not tasks:
        return apply_range_partitioned(unioned_df, key, join_via_window)
    range_cols, float_cols = _split_key(unioned_df, key)
    if not float_cols:
        return join_via_window(unioned_df.repartitionByRange(tasks, *range_cols))
    # Without a size estimate, any hour could exceed one task, so also partition by point hash.
    point_hash = xxhash64(*float_cols)
    partitioned_df = unioned_df.repartitionByRange(tasks, *range_cols, point_hash)
    return join_via_window(partitioned_df.withColumn("_hash", point_hash), "_hash")


def _split_key(
    rows: DataFrame, key: Sequence[str]
) -> tuple[Sequence[str], Sequence[str]]:
    """Split a key into its range partitioning columns and its floating-point columns."""
    # Spark normalises floating-point grouping keys, so range partitioning on them would not match.
    dtypes = dict(rows.dtypes)
    float_cols = [name for name in key if dtypes[name] in ("float", "double")]
    return [name for name in key if name not in float_cols] or key, float_cols


def _estimate_key_shares(
    rows: DataFrame, key: Sequence[str], text: str | None
) -> DataFrame:
    """Estimate each key's `_share` of a task; when sampled, small keys are accurate only in sum."""
    if text:
        share = (
            F.sum(octet_length(text)) / TEXT_BYTES_PER_TASK + count("*") / ROWS_PER_TASK
        )
    else:
        fraction = min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK)
        rows = rows.select(*key).sample(fraction, seed=0)
        share = count("*") / (fraction * ROWS_PER_TASK)
    return rows.groupBy(*key).agg(share.alias("_share"))
