"""Parquet tables with atomic commits, so an interrupted job never leaves a partial update.

Every change is a regular Spark write to a new directory. It becomes visible once an empty commit
marker file is created in that directory::

    TABLE/write=00000007-3fa1c2d9/period=2024-03-10/part-....parquet
    TABLE/write=00000007-3fa1c2d9/_layout.json
    TABLE/write=00000007-3fa1c2d9/_COMMITTED
    TABLE/commits/00000007-3fa1c2d9

The manifest (`_layout.json`) records every data directory of the table as of that write, so
readers need no directory listing to find them. The commit log (`commits`) exposes the write to
streams and views, which cannot see the marker; it is only maintained once one of them requests it.

Stored files are never renamed, overwritten or deleted, so concurrent readers are unaffected and
the file system does not need atomic renames. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import StructType

from spindrift.functions.time import month_start
from spindrift.operators.joins import anti_join_known
from spindrift.operators.shape import empty_dataframe, validate_schema
from spindrift.session import run_concurrently
from spindrift.storage.folders import Folder

Grain = Literal["day", "month"]
DEFAULT_GRAIN: Grain = "day"
# The start date of a partition, or None for rows with a null timestamp.
Period = date | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Directory suffix of a full overwrite, which supersedes all earlier writes.
_FULL_WRITE_SUFFIX = "-whole"
# The leading underscore hides a write's receipts (lineage records) from data file scans.
_COMMIT_MARKERS_PATH = "_receipts/rows"


class Table:
    """A table partitioned by day or month of `time_column`, with each file sorted by `sort_by`.

    Without a `time_column` the table is unpartitioned and only supports full overwrites. `grain`
    applies to new tables; an existing table keeps the granularity it was written with. `note` is
    metadata committed with every write, which lets a job track its progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str | None = None,
        grain: Grain = DEFAULT_GRAIN,
        sort_by: Sequence[str] = (),
        note: dict | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.time_column = time_column
        self.sort_by = sort_by
        self.note = note or {}
        self.announcements = f"{self.path}/commits"
        self.grain: Grain = self._layout()["grain"] if self.exists() else grain

    def writes(self) -> list[str]:
        """Return the directory names of all committed writes, oldest first."""
        return [
            name.split("/")[0] for name in self.folder.matching("write=*/_COMMITTED")
        ]

    def last_write(self) -> str | None:
        """Return the directory name of the latest committed write, if any."""
        newest_first = reversed(self.folder.matching("write=*"))
        return next((name for name in newest_first if self._is_committed(name)), None)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.last_write() is not None

    def announce(self) -> None:
        """Publish all committed writes to the commit log, including those of interrupted jobs."""
        commit_log = Folder(self.spark, self.announcements)
        published = {f"write={name}" for name in commit_log.matching("*")}
        for write_dir in self.folder.matching("write=*"):
            if write_dir not in published and self._is_committed(write_dir):
                commit_log.publish_text(write_dir.removeprefix("write="), write_dir)

    def schema(self) -> StructType:
        """Return the table schema."""
        return StructType.fromJson(self._layout()["schema"])

    def last_note(self) -> dict:
        """Return the latest commit's `note`, or an empty dict if there is no note or no table."""
        return self._layout()["note"] if self.exists() else {}

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            with self._change(schema):
                pass

    def period(self) -> Column:
        """Return the expression for a row's partition value."""
        timestamp = col(self.time_column)
        return timestamp.cast("date") if self.grain == "day" else month_start(timestamp)

    def period_holding(self, day: date) -> date:
        """Return the start date of the partition containing `day`."""
        return day if self.grain == "day" else day.replace(day=1)

    def periods_of(self, df: DataFrame) -> list[Period]:
        """Collect the distinct partition values of `df`, bounded by one per calendar day."""
        return [row[0] for row in df.select(self.period()).distinct().collect()]

    def falls_in(self, periods: Collection[Period]) -> Column:
        """Return a predicate matching rows in any of the given partitions."""
        in_periods = self.period().isin(sorted(filter(None, periods)))
        return when(isnull(self.time_column), None in periods).otherwise(in_periods)

    def periods_from(self, day: date) -> list[Period]:
        """Return the existing partitions that cover `day` or any later date."""
        start_period = self.period_holding(day)
        return [
            period for period in self.partitions() if period and period >= start_period
        ]

    def periods_changed_since(self, write_dir: str) -> list[Period]:
        """Return the partitions modified after the given write."""
        latest_writes = {
            period: dirs[-1].split("/")[0] for period, dirs in self.partitions().items()
        }
        return [period for period, name in latest_writes.items() if name > write_dir]

    def partitions(self) -> dict[Period, list[str]]:
        """Map each partition to its active data directories, oldest first."""
        dirs_by_period: dict[Period, list[str]] = {}
        for name in self._in_use("folders"):
            dirs_by_period.setdefault(_parse_period(name), []).append(name)
        return dirs_by_period

    def read(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read the current version, isolated from later writes and pruned to `periods` if given.

        Spark cannot skip files using a TIMESTAMP_NTZ filter. Use `between` to read a date range.
        """
        manifest = self._layout()
        selected = None if periods is None else set(periods)
        folders = [
            name
            for name in manifest["folders"]
            if selected is None or _parse_period(name) in selected
        ]
        return self._scan(folders, StructType.fromJson(manifest["schema"]))

    def between(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read an inclusive date range, scanning only the partitions that overlap it."""
        if not (start or end):
            return self.read()
        start, end = start or date.min, end or date.max
        df = self.read([period for period in self.periods_from(start) if period <= end])
        return df.filter(
            col(self.time_column).cast("date").between(str(start), str(end))
        )

    def replace(
        self,
        df: DataFrame,
        rebalance: bool = True,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Atomically overwrite the whole table and return the stored result.

        The `rebalance` shuffle is unnecessary if `df` is range-partitioned by time or comes from a
        table with the same partitioning. `check` validates the written rows before the commit and
        can abort it by raising.
        """
        with self._change(df.schema, _FULL_WRITE_SUFFIX) as write_dir:
            self._write(write_dir, df, rebalance)
            if check:
                check(self._scan([write_dir], df.schema))
        return self.read()

    def initialise(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Create the table from `df` if it does not exist, and return the stored table."""
        return self.read() if self.exists() else self.replace(df, rebalance)

    def superseded(self) -> list[str]:
        """List directories of old versions and aborted writes for a retention policy to delete."""
        active_writes = _writes_since_last_full(self.writes())
        in_use = {*self._in_use("folders"), *self._in_use("receipts")}
        # Even if empty, the first active write masks older data and the last holds the manifest.
        retained = {name.split("/")[0] for name in in_use} | {
            active_writes[0],
            active_writes[-1],
        }
        stale_writes = {
            name for name in self.folder.matching("write=*") if name < active_writes[-1]
        } - retained
        stale_partitions = set(self.folder.matching("write=*/period=*")) - in_use
        stale_dirs = stale_writes | {
            name for name in stale_partitions if name.split("/")[0] in retained
        }
        return sorted(f"{self.path}/{name}" for name in stale_dirs)

    def _is_committed(self, write_dir: str) -> bool:
        return self.folder.exists(f"{write_dir}/_COMMITTED")

    def _in_use(self, kind: Literal["folders", "receipts"]) -> list[str]:
        return self._layout()[kind] if self.exists() else []

    def _outlasting(self, existing_dirs: list[str], new_dirs: list[str]) -> list[str]:
        """Return the existing directories that remain active after `new_dirs` are committed."""
        return existing_dirs

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/{name}" for name in folders))

    def _layout(self) -> dict:
        write_dir = self.last_write()
        if write_dir is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return json.loads(self.folder.read_text(f"{write_dir}/_layout.json"))

    @contextmanager
    def _change(self, schema: StructType, suffix: str = "") -> Iterator[str]:
        """Yield a new write directory name and commit the write if the block succeeds."""
        last_write = self.last_write()
        write_dir = f"write={_parse_write_number(last_write) + 1 if last_write else 1:08d}-{uuid.uuid4().hex[:8]}{suffix}"
        prev_manifest = (
            self._layout()
            if last_write and suffix != _FULL_WRITE_SUFFIX
            else {"folders": [], "receipts": []}
        )
        yield write_dir
        new_dirs = (
            self.folder.matching(f"{write_dir}/period=*")
            if self.time_column
            else [write_dir]
        )
        manifest = {
            "grain": self.grain,
            "schema": schema.toNullable().jsonValue(),
            "note": self.note,
            "folders": self._outlasting(prev_manifest["folders"], new_dirs) + new_dirs,
            "receipts": prev_manifest["receipts"]
            + self.folder.matching(f"{write_dir}/{_COMMIT_MARKERS_PATH}"),
        }
        self.folder.write_text(f"{write_dir}/_layout.json", json.dumps(manifest))
        self.folder.write_text(f"{write_dir}/_COMMITTED", "")
        if self.folder.exists("commits"):
            self.announce()

    def _write(self, write_dir: str, df: DataFrame, rebalance: bool = True) -> None:
        if self.time_column is None:
            df.write.mode("append").parquet(f"{self.path}/{write_dir}")
            return
        with_period_df = df.withColumn("period", self.period())
        # Rebalancing writes a small partition as one file and splits a skewed one across tasks.
        balanced_df = (
            with_period_df.hint("rebalance", "period") if rebalance else with_period_df
        )
        sorted_df = balanced_df.sortWithinPartitions("period", *self.sort_by)
        sorted_df.write.mode("append").partitionBy("period").parquet(
            f"{self.path}/{write_dir}"
        )


class AppendTable(Table):
    """An append-only table whose contents are the union of its committed batches."""

    def append(
        self, df: DataFrame, receipts: DataFrame | None = None, rebalance: bool = True
    ) -> None:
        """Atomically append `df`, matching columns by name.

        `receipts` are lineage records, such as the source files or pulls. They are committed with
        the data, so the two stay consistent wherever a job is interrupted. The `rebalance` shuffle
        is unnecessary if `df` is range-partitioned by time.
        """
        if self.exists():
            schema = self.schema()
            validate_schema(df, schema, self.path)
            df = df.select(*schema.names)
        with self._change(df.schema) as write_dir:
            jobs = [lambda: self._write(write_dir, df, rebalance)]
            if receipts is not None:
                jobs.append(
                    lambda: receipts.write.parquet(
                        f"{self.path}/{write_dir}/{_COMMIT_MARKERS_PATH}"
                    )
                )
            run_concurrently(self.spark, *jobs)

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Idempotently append the rows whose non-null key is not yet in the table."""
        if self.exists():
            df = anti_join_known(df, self.read(self.periods_of(df)), key)
        self.append(df)

    def receipts(self, schema: StructType) -> DataFrame:
        """Read the lineage records of all committed appends, which survive a full overwrite."""
        return self._scan(self._in_use("receipts"), schema)

    def added_by(self, writes: Collection[str]) -> DataFrame:
        """Read the rows added by committed `writes`, assuming all earlier writes were consumed.

        A full overwrite only compacts existing rows, so it is skipped unless the reader starts
        from the first write.
        """
        writes = sorted(writes)
        if writes and _parse_write_number(writes[0]) == 1:
            new_writes = _writes_since_last_full(writes)
        else:
            new_writes = [
                write for write in writes if not write.endswith(_FULL_WRITE_SUFFIX)
            ]
        if missing := [write for write in new_writes if not self._is_committed(write)]:
            raise FileNotFoundError(
                f"{self.path}/{missing[0]} was removed before it was read"
            )
        folders = [
            name
            for write in new_writes
            for name in self.folder.matching(f"{write}/period=*")
        ]
        return self._scan(folders, self.schema())

    def _write(self, write_dir: str, df: DataFrame, rebalance: bool = True) -> None:
        super()._write(write_dir, df, rebalance)
        if write_dir.endswith(_FULL_WRITE_SUFFIX) and (
            receipt_dirs := self._in_use("receipts")
        ):
            receipts = self.spark.read.parquet(
                *(f"{self.path}/{name}" for name in receipt_dirs)
            )
            receipts.write.parquet(f"{self.path}/{write_dir}/{_COMMIT_MARKERS_PATH}")


class VersionedTable(Table):
    """A table with partition-level overwrites; each partition is read from its latest write."""

    def replace_periods(
        self, df: DataFrame, rebalance: bool = True, also_clear: Collection[Period] = ()
    ) -> None:
        """Atomically overwrite the partitions present in `df`, leaving the others unchanged.

        Partitions in `also_clear` are overwritten even if that leaves them empty.
        """
        with self._change(df.schema) as write_dir:
            self._write(write_dir, df, rebalance)
            for period in also_clear:
                self.folder.make_folder(
                    f"{write_dir}/period={period or _NULL_PARTITION}"
                )

    def replace_with_remark(self, df: DataFrame, extra_column: str) -> DataFrame:
        """Overwrite the partitions present in `df` and return their stored rows.

        `df` should already be range-partitioned by time. `extra_column` is written and returned
        with the rows but excluded from the table schema.
        """
        with self._change(df.drop(extra_column).schema) as write_dir:
            self._write(write_dir, df, False)
        return self._scan([write_dir], df.schema)

    def _outlasting(self, existing_dirs: list[str], new_dirs: list[str]) -> list[str]:
        overwritten_periods = set(map(_parse_period, new_dirs))
        return [
            name
            for name in existing_dirs
            if _parse_period(name) not in overwritten_periods
        ]


def _parse_write_number(write_dir: str) -> int:
    return int(write_dir.removeprefix("write=").split("-")[0])


def _parse_period(folder: str) -> Period:
    value = folder.split("/period=")[1]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def _writes_since_last_full(writes: list[str]) -> list[str]:
    return writes[
        max(
            (i for i, name in enumerate(writes) if name.endswith(_FULL_WRITE_SUFFIX)),
            default=0,
        ) :
    ]
