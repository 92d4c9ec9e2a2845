"""Split ordered groups into runs of related consecutive rows (gaps and islands).

Runs are detected per chunk and aggregated to one row each, called a piece. Only the first and last
piece of a chunk can cross its boundaries, so only those are shuffled to one task per key. A run may
span any number of chunks. Keys and the ordering column must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from spindrift.operators.ordered import NO_AGGREGATES, PartialAggregates, week_chunks


@dataclass(frozen=True)
class Runs:
    """Run detection per `key`, ordered by `time`, which must be unique within the key.

    `continues(previous, current)` returns whether a row extends the previous row's run.
    Both arguments are structs of `time` and the `compared` columns; a null result counts as false.
    """

    key: Sequence[str]
    time: str
    continues: Callable[[Column, Column], Column]
    compared: Sequence[str] = ()

    def summarise(
        self, df: DataFrame, aggregates: PartialAggregates = NO_AGGREGATES
    ) -> DataFrame:
        """Return one summary row per run.

        Each row has the key, `run_start`, `run_end`, `run_length`, `next_run_start` (null for a
        key's last run), the `compared` columns of the run's first row, and a column per aggregate.
        """
        runs_df = (
            self._pieces(df, aggregates)
            .groupBy(*self.key, "_lane", "run_start")
            .agg(
                F.max("_end").alias("run_end"),
                F.sum("_length").alias("run_length"),
                max_by("_next", "_end").alias("next_run_start"),
                min_by("_first", "_start").alias("_first"),
                *(
                    agg.aggregate(col(name)).alias(name)
                    for name, agg in aggregates.items()
                ),
            )
        )
        first_row_cols = [f"_first.{name}" for name in self.compared]
        return runs_df.select("*", *first_row_cols).drop("_lane", "_first")

    def members(self, df: DataFrame, min_length: int) -> DataFrame:
        """Return the rows that belong to a run of at least `min_length` rows."""
        run_window = Window.partitionBy(*self.key, "_lane", "run_start")
        piece_keys_df = (
            self._pieces(df, NO_AGGREGATES)
            .withColumn("run_length", F.sum("_length").over(run_window))
            .filter(col("run_length") >= min_length)
            .select(*self.key, "_chunk", "_start")
        )
        return (
            self._with_piece(df)
            .join(piece_keys_df, piece_keys_df.columns, "left_semi")
            .select(*df.columns)
        )

    def _is_continued(self, previous: Column, current: Column) -> Column:
        return previous.isNotNull() & self.continues(previous, current).eqNullSafe(True)

    def _with_piece(self, df: DataFrame) -> DataFrame:
        """Add each row's `_chunk`, the `_start` of its piece and the `_next` time in the chunk."""
        chunk_window = Window.partitionBy(*self.key, "_chunk").orderBy(self.time)
        running_window = chunk_window.rowsBetween(Window.unboundedPreceding, 0)
        is_piece_start = ~self._is_continued(col("_previous"), col("_row"))
        return (
            df.withColumns(
                {
                    "_chunk": week_chunks(self.time),
                    "_row": struct(self.time, *self.compared),
                }
            )
            .withColumns(
                {
                    "_previous": lag("_row").over(chunk_window),
                    "_next": lead(self.time).over(chunk_window),
                }
            )
            .withColumn(
                "_start",
                F.max(when(is_piece_start, col(self.time))).over(running_window),
            )
        )

    def _pieces(self, df: DataFrame, aggregates: PartialAggregates) -> DataFrame:
        """Return one row per piece, with the `run_start` of the run it belongs to."""
        pieces_df = (
            self._with_piece(df)
            .groupBy(*self.key, "_chunk", "_start")
            .agg(
                F.max(self.time).alias("_end"),
                count("*").alias("_length"),
                min_by("_row", self.time).alias("_first"),
                max_by("_row", self.time).alias("_last"),
                max_by("_next", self.time).alias("_next"),
                bool_or(col("_previous").isNull()).alias("_opens_chunk"),
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ),
            )
        )
        # Interior pieces are complete runs, so they stay partitioned by chunk. Boundary pieces
        # share the null `_lane` partition so that they can be merged across chunks.
        is_interior = ~col("_opens_chunk") & col("_next").isNotNull()
        merge_window = Window.partitionBy(*self.key, "_lane").orderBy("_start")
        running_window = merge_window.rowsBetween(Window.unboundedPreceding, 0)
        is_continuation = col("_opens_chunk") & self._is_continued(
            col("_previous"), col("_first")
        )
        return (
            pieces_df.withColumn("_lane", when(is_interior, col("_chunk")))
            .withColumns(
                {
                    "_previous": lag("_last").over(merge_window),
                    "_next": coalesce("_next", lead("_start").over(merge_window)),
                }
            )
            .withColumn(
                "run_start",
                F.max(when(~is_continuation, col("_start"))).over(running_window),
            )
        )
