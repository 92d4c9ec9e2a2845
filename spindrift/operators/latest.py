"""Top-N selection, deduplication and upserts by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, lit, row_number, struct, when

from spindrift.operators.joins import (
    join_null_safe,
    materialize_with_join_hint,
    with_join_hint,
)
from spindrift.operators.ranges import (
    SizeEstimate,
    fits_one_task,
    apply_range_partitioned,
    move_to_front,
)


def top_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key by `order`, numbered from 1 in `rank_col`.

    Spark applies a window group limit both before and after the shuffle, so each task shuffles at
    most `limit` rows per key regardless of skew. Null keys are grouped together.
    """
    window = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )


def keep_latest(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    range_col: str | None = None,
    lazy: bool = False,
    size: SizeEstimate | None = None,
) -> DataFrame:
    """Keep the row with the greatest `order` per key, without filling its nulls from older rows.

    If `range_col`, a time column in the key, is given, the result is range-partitioned by it and
    ready to be written by period.

    The keys are scanned eagerly to size the sort tasks. `lazy` skips the scan, for views that may
    never be read: the result is not range-partitioned, and each task sorts a whole file split.
    Passing `size`, as returned by `estimate_size` for the same key, also skips the scan.
    """

    def select_latest(df: DataFrame, *extra_keys: str) -> DataFrame:
        descending_order = [desc(order_col) for order_col in order]
        return top_per_key(df, [*extra_keys, *key], descending_order, 1, "_place").drop(
            "_place"
        )

    if lazy:
        return select_latest(rows)
    range_key = move_to_front(range_col, key)
    prefilter = partial(contenders, key=key, order=order)
    return apply_range_partitioned(
        rows,
        range_key,
        select_latest,
        anywhere=not range_col,
        thin=prefilter,
        divisible=True,
        size=size,
    )


def merge_changes(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    range_col: str | None = None,
) -> DataFrame:
    """Upsert `changes` into `target` and label each row's outcome; keys must be unique in both.

    Keys and values use null-safe equality. The added `outcome` column is `inserted`, `updated`,
    `unchanged` (matched with identical values) or `untouched` (not in `changes`).

    Both inputs are shuffled only once but read more than once, so they should be materialized.
    If `range_col`, a time column in the key, is given, the result is range-partitioned by it.
    """
    is_change = col("_is_change")
    old_values = col("_old")
    row_values = struct(*value_cols)
    outcome = (
        when(~is_change, "untouched")
        .when(old_values.isNull(), "inserted")
        .when(old_values == row_values, "unchanged")
        .otherwise("updated")
    )

    def apply_changes(unioned_df: DataFrame) -> DataFrame:
        target_values = first(when(~is_change, row_values), ignorenulls=True).over(
            Window.partitionBy(*key)
        )
        merged_df = _drop_superseded(unioned_df.withColumn("_old", target_values), key)
        return merged_df.select(*key, *value_cols, outcome.alias("outcome"))

    return apply_range_partitioned(
        _union_with_changes(target, changes, [*key, *value_cols]),
        move_to_front(range_col, key),
        apply_changes,
    )


def upsert_rows(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    range_col: str | None = None,
) -> DataFrame:
    """Upsert like `merge_changes`, without the cost of computing each row's outcome.

    If `range_col`, a time column in the key, is given, one shuffle range-partitions the result by
    it. Otherwise unmatched target rows are not shuffled, provided that `changes` is small.
    """
    if range_col:
        unioned_df = _union_with_changes(target, changes, target.columns)
        return apply_range_partitioned(
            unioned_df,
            move_to_front(range_col, key),
            partial(_drop_superseded, key=key),
        ).drop("_is_change")
    changed_keys_df = with_join_hint(changes.select(*key), changes.count())
    unmatched_df = join_null_safe(target, changed_keys_df, key, "left_anti")
    return unmatched_df.union(changes.select(*target.columns))


def contenders(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the rows tied for the greatest `order` per key; intended for a few skewed keys.

    Spark would sort all rows to find the maximum of a struct, so columns are compared one by one.
    If the ties are too many for one task to sort, as with mass duplicates, they are deduplicated.
    """
    for order_col in order:
        ranked_df = rows.withColumn(
            "_rank", col(order_col) if isinstance(order_col, str) else order_col
        )
        max_rank_df = materialize_with_join_hint(
            ranked_df.groupBy(*key).agg(F.max("_rank").alias("_rank"))
        )
        rows = join_null_safe(
            ranked_df, max_rank_df, [*key, "_rank"], "left_semi"
        ).drop("_rank")
    return rows if fits_one_task(rows) else _deduplicate_rows(rows, key)


def _deduplicate_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate on the key and all string columns, keeping one complete row per group."""
    # Spark sorts to retain a string column outside the deduplication key, but hashes one inside it.
    # It also normalises -0.0 to 0.0 in that key, so compare a copy to preserve the original values.
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    return (
        rows.withColumn("_key", struct(*key))
        .dropDuplicates(["_key", *string_cols])
        .drop("_key")
    )


def _union_with_changes(
    target: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    flagged_target_df = target.select(*columns, lit(False).alias("_is_change"))
    return flagged_target_df.union(changes.select(*columns, lit(True)))


def _drop_superseded(stacked: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep all change rows, plus the target rows whose key has no change."""
    key_has_change = F.max("_is_change").over(Window.partitionBy(*key))
    flagged_df = stacked.withColumn("_stays", col("_is_change") == key_has_change)
    return flagged_df.filter("_stays").drop("_stays")
