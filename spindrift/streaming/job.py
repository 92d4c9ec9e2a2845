"""Write a stream to a table, with checkpointing to resume after a restart."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from spindrift.operators.joins import join_null_safe, with_join_hint
from spindrift.operators.latest import keep_latest, upsert_rows
from spindrift.session import checkpoint
from spindrift.sources.arrivals import StreamSource
from spindrift.storage.tables import Period, Table, VersionedTable


@dataclass(frozen=True)
class StreamJob:
    """A job that updates `table` by passing each micro-batch of `source` to the `take` handler.

    Spark replays an unfinished batch after a restart. Every handler is idempotent, so a replay
    neither loses nor duplicates data. The checkpoint is stored in the table directory under `name`.
    """

    name: str
    source: StreamSource
    take: Callable[[DataFrame], object]
    table: Table

    def start(self, interval: timedelta | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval`; if None, process available input and stop."""
        writer = self.source.stream.writeStream
        writer.foreachBatch(
            lambda batch_df, _: self.take(self.source.rows_of(batch_df))
        )
        writer.option("checkpointLocation", f"{self.table.path}/_progress/{self.name}")
        if interval is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{interval.total_seconds()} seconds"
        ).start()

    def drain(self) -> DataFrame:
        """Process all available input and return the table contents."""
        self.start().awaitTermination()
        return self.table.read()


class Changes:
    """A pending upsert of `rows` into a table by key, with the affected partitions in `periods`.

    Jobs commit derived results before the changes themselves, so a batch replayed after a failure
    between the two commits detects the same changes. Set `ranged` if `rows` are range-partitioned
    by the table's time column: new partitions are then written without a rebalance, preserving the
    existing task sizes.
    """

    def __init__(
        self,
        table: VersionedTable,
        rows: DataFrame,
        key: Sequence[str],
        ranged: bool = False,
    ) -> None:
        self.table = table
        self.key = key
        self.ranged = ranged
        self.rows = checkpoint(rows)
        self.periods = table.periods_of(self.rows)

    def applied(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Return the affected partitions and any additional `periods` with the upsert applied."""
        return upsert_rows(
            self.table.read({*self.periods, *(periods or ())}), self.rows, self.key
        )

    def commit(self) -> None:
        """Rewrite the affected partitions; a small upsert does not shuffle the unchanged rows."""
        if self.periods:
            all_partitions_new = self.table.partitions().keys().isdisjoint(self.periods)
            self.table.replace_periods(
                self.applied(), rebalance=all_partitions_new and not self.ranged
            )


def find_newer_rows(
    table: VersionedTable, batch_df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> Changes:
    """Return the batch's top row per key by `order`, if it is new or outranks the stored row.

    The ordering columns are stored in the table, so the result is independent of arrival order.
    """
    candidates = Changes(
        table, keep_latest(batch_df, key, order, table.time_column), key, ranged=True
    )
    if table.partitions().keys().isdisjoint(candidates.periods):
        return candidates
    keys_df = with_join_hint(candidates.rows.select(*key), candidates.rows.count())
    existing_df = join_null_safe(
        table.read(candidates.periods), keys_df, key, "left_semi"
    )
    rank = struct(*order)
    stored_rank = col("_stored")
    joined_df = join_null_safe(
        candidates.rows, existing_df.select(*key, rank.alias("_stored")), key, "left"
    )
    return Changes(
        table, joined_df.filter(stored_rank.isNull() | (rank > stored_rank)), key
    )
