"""Streaming sources whose micro-batches contain either data rows or references to new data."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.types import StructType

from spindrift.operators.shape import empty_dataframe, union_all, union_tagged
from spindrift.storage.tables import AppendTable

Transform = Callable[[DataFrame], DataFrame]

# The default `maxFileAge` skips files copied in with a modification time over a week old.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class StreamSource:
    """A `stream` of data rows, or of references that `resolve` maps to rows in each micro-batch."""

    stream: DataFrame
    resolve: Transform | None = None

    def rows_of(self, batch: DataFrame) -> DataFrame:
        """Return the data rows of a micro-batch, resolving references if needed."""
        return self.resolve(batch) if self.resolve else batch

    @property
    def schema(self) -> StructType:
        """The schema of the resolved data rows."""
        return self.rows_of(
            empty_dataframe(self.stream.sparkSession, self.stream.schema)
        ).schema

    def transform(self, func: Transform) -> StreamSource:
        """Apply a filter or projection as early as possible, so it is pushed down to the scan."""
        if self.resolve:
            return StreamSource(self.stream, lambda batch: func(self.resolve(batch)))
        return StreamSource(func(self.stream))


def stream_committed_rows(table: AppendTable) -> StreamSource:
    """Stream a table's existing rows, then those of each later append as it commits.

    Uncommitted writes and compactions emit no rows.
    """
    table.announce()
    commit_markers = table.spark.readStream.option("maxFileAge", MAX_FILE_AGE).text(
        table.announcements
    )
    return StreamSource(
        commit_markers,
        lambda batch: table.added_by([row.value for row in batch.collect()]),
    )


def union_sources(tag_col: str, sources: Mapping[str, StreamSource]) -> StreamSource:
    """Union several sources, recording each row's source name in `tag_col`."""

    def resolve(batch: DataFrame) -> DataFrame:
        source_batches = {
            name: batch.filter(isnotnull(name)).select(f"{name}.*") for name in sources
        }
        return union_tagged(
            tag_col,
            {name: sources[name].rows_of(source_batches[name]) for name in sources},
        )

    streams = (
        source.stream.select(struct("*").alias(name))
        for name, source in sources.items()
    )
    return StreamSource(union_all(streams), resolve)
