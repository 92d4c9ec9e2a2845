"""Batch and streaming readers for a folder of input tables.

Each table is a Parquet file or folder called `NAME.parquet`. A warehouse root is also valid input:
its stations, responses and raw tables have the same names and columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindrift.operators.joins import broadcast_if_small
from spindrift.schemas import (
    FORECASTS,
    INPUT_TABLES,
    OBSERVATIONS,
    STATIONS_TABLE,
    Series,
)
from spindrift.session import scratch_folder
from spindrift.sources.arrivals import MAX_FILE_AGE, StreamSource, stream_committed_rows
from spindrift.storage.folders import Folder
from spindrift.storage.tables import DEFAULT_GRAIN, Grain, Table
from spindrift.storage.warehouse import Warehouse

# A backlog is processed in micro-batches of this size, so a restart reprocesses at most one.
STREAM_BATCH_BYTES = 256 * 2**30


class Dataset:
    """Reads the input tables with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)

    def location(self, table: str) -> str:
        """Return the path of a table stored as plain Parquet."""
        return f"{self.folder.path}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a full table with its declared columns."""
        if warehouse_table := self._in_warehouse(table):
            return warehouse_table.read().select(*INPUT_TABLES[table].names)
        return self.spark.read.schema(INPUT_TABLES[table]).parquet(self.location(table))

    def read_as_stored(self, table: str) -> DataFrame:
        """Read a table with its stored schema, so that the schema can be validated."""
        if warehouse_table := self._in_warehouse(table):
            return warehouse_table.read()
        return self.spark.read.parquet(self.location(table))

    def stream(self, table: str, batch_bytes: int = STREAM_BATCH_BYTES) -> StreamSource:
        """Stream existing and new rows from a table's files or, in a warehouse, its commits."""
        schema = INPUT_TABLES[table]
        path = self.location(table)
        if warehouse_table := self._in_warehouse(table):
            return stream_committed_rows(warehouse_table).transform(
                lambda df: df.select(*schema.names)
            )
        if self.folder.is_file(f"{table}.parquet"):
            # The file source only accepts folders and globs, so match a single file with a glob.
            path = self.location(f"{{{table}}}")
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE
        )
        return StreamSource(reader.schema(schema).parquet(path))

    @property
    def stations(self) -> DataFrame:
        """The configured stations, with a broadcast hint if their size on disk is small enough.

        A broadcast join avoids shuffling a high-volume station's rows into one skewed partition.
        """
        return broadcast_if_small(
            self.read(STATIONS_TABLE), self._stored_bytes(STATIONS_TABLE)
        )

    @property
    def feeds(self) -> DataFrame:
        """The fetched weather and wave text responses."""
        return self.read(OBSERVATIONS.response_table)

    @property
    def documents(self) -> DataFrame:
        """The fetched forecast responses."""
        return self.read(FORECASTS.response_table)

    def landed(self, series: Series) -> DataFrame:
        """Return the snapshot files waiting to be loaded, one row per file."""
        return self.read(series.snapshot_table)

    def raw(self, series: Series) -> DataFrame:
        """Read the raw table of `series`."""
        return self.read(series.raw_table)

    def warehouse(
        self, root: str | None = None, grain: Grain = DEFAULT_GRAIN
    ) -> Warehouse:
        """Open the warehouse at `root` or create a scratch one; `grain` applies only if it is new."""
        return Warehouse.open(
            self.spark, root or scratch_folder(self.spark, "warehouse"), grain
        )

    def _stored_bytes(self, table: str) -> int:
        return sum(map(self.folder.size_in_bytes, self.folder.matching(f"{table}*")))

    def _in_warehouse(self, table: str) -> Table | None:
        if self.folder.exists(f"{table}.parquet") or not self.folder.exists(table):
            return None
        return Warehouse(self.spark, self.folder.path).inputs().get(table)
