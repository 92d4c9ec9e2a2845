"""Warehouse table definitions and their storage layout."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from spindrift.schemas import ALL_SERIES, OBSERVATIONS, STATIONS_TABLE, Series
from spindrift.storage.tables import (
    DEFAULT_GRAIN,
    AppendTable,
    Grain,
    Table,
    VersionedTable,
)


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables, each stored in its own directory under `root`.

    Daily partitions keep merges and backfills small on a large history. Use monthly partitions
    when daily volume is below a few hundred megabytes.
    """

    spark: SparkSession
    root: str
    grain: Grain = DEFAULT_GRAIN

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, grain: Grain = DEFAULT_GRAIN
    ) -> Warehouse:
        """Open a warehouse with its raw tables' partition granularity, or `grain` if none exist."""
        return cls(
            spark, str(root), cls(spark, str(root), grain).raw(OBSERVATIONS).grain
        )

    def location(self, name: str) -> str:
        """Return the path of a table or saved model."""
        return f"{self.root}/{name}"

    def stations(self) -> Table:
        """Return the table of configured stations."""
        return self.small(STATIONS_TABLE)

    def responses(self, series: Series) -> AppendTable:
        """Return the table of all unmodified responses, including failed requests."""
        return self.appended(series.response_table, "pulled_at")

    def quarantine(self, series: Series) -> AppendTable:
        """Return the table of invalid responses, with their bodies and rejection reasons."""
        return self.appended(f"quarantined_{series.response_table}", "pulled_at")

    def snapshots(self, series: Series) -> AppendTable:
        """Return the table of parsed rows, sorted by pull for data skipping on file statistics."""
        return self.appended(
            f"pulled_{series.name}", "pulled_at", [*series.pull, "row_no"]
        )

    def raw(self, series: Series) -> AppendTable:
        """Return the table of all loaded rows, including duplicates and corrections."""
        return self.appended(series.raw_table, series.partition_time)

    def inputs(self) -> dict[str, Table]:
        """Return the source tables for reports and streams, keyed by name."""
        return {
            STATIONS_TABLE: self.stations(),
            **{series.response_table: self.responses(series) for series in ALL_SERIES},
            **{series.raw_table: self.raw(series) for series in ALL_SERIES},
        }

    def small(self, name: str, note: dict | None = None) -> Table:
        """Return an unpartitioned table that is always fully overwritten."""
        return Table(self.spark, self.location(name), note=note)

    def appended(
        self, name: str, time_column: str, sort_by: Sequence[str] = ()
    ) -> AppendTable:
        """Return an append-only table."""
        return AppendTable(
            self.spark, self.location(name), time_column, self.grain, sort_by
        )

    def versioned(
        self,
        name: str,
        time_column: str,
        grain: Grain | None = None,
        note: dict | None = None,
    ) -> VersionedTable:
        """Return a table with full or partition overwrites; `grain` overrides the warehouse's."""
        path = self.location(name)
        return VersionedTable(
            self.spark, path, time_column, grain or self.grain, note=note
        )
