"""Snapshots in the form that the loader takes, whether they landed as files or were ingested."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    date_format,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
)

from spindrift.functions import naming
from spindrift.functions.time import pull_stamp, utc_wall_time
from spindrift.functions.values import all_present, nan_to_null
from spindrift.operators.latest import keep_latest
from spindrift.schemas import OBSERVATIONS, POINT_KEY, TEXT_MEASURES, Series

# Latitude and longitude of a forecast file that does not say which point it is for.
DEFAULT_POINT = (32.933, -117.391)


@dataclass(frozen=True)
class Snapshots:
    """Snapshot files of one series.

    `files` has a row per file: `file_path`, `row_count` and a `status` of `ok`, `unreadable` or
    `bad_stamp`. `rows` has the records of the `ok` files under the raw table's names, with their
    `file_path` and `_row_no`. Landed files also come `packed`, as one row with all their `records`.
    """

    series: Series
    files: DataFrame
    rows: DataFrame
    packed: DataFrame | None = None

    def rows_with(self, per_file: DataFrame) -> DataFrame:
        """The `rows` of each `file_path` in `per_file`, with its other columns.

        Packed files are joined whole, so the join moves and sorts a row per file, not per record.
        """
        if self.packed is None:
            return self.rows.join(per_file, "file_path")
        added = per_file.drop("file_path").columns
        return _explode_records(
            self.series, self.packed.join(per_file, "file_path"), *added
        )

    def winners(self) -> DataFrame:
        """Per key, the record that loading all files would leave current.

        It comes with its `file_path` and the number of `candidates` that had the key.
        """
        record = struct(*self.series.values, "file_path")
        chosen = self.rows.groupBy(*self.series.key).agg(
            max_by(record, struct(*file_order(), "_row_no")).alias("_winner"),
            count("*").alias("candidates"),
        )
        return chosen.select(*self.series.key, "_winner.*", "candidates")

    def current_rows(self) -> DataFrame:
        """The winners in the shape of the staging model."""
        newest = keep_latest(self.rows, self.series.key, [*file_order(), "_row_no"])
        return newest.drop("file_path", "_row_no")


def row_columns(series: Series) -> list[str]:
    """The columns of `Snapshots.rows`."""
    return ["file_path", "_row_no", *series.key, *series.values]


def file_order() -> list[Column]:
    """The order in which files count as loaded: by base name, which puts later pulls later."""
    return [naming.base_name(col("file_path")), col("file_path")]


def landed_snapshots(
    series: Series,
    landed: DataFrame,
    prefix: naming.Prefix | None = None,
    default_point: tuple[float, float] = DEFAULT_POINT,
) -> Snapshots:
    """The snapshots among landed files: those called `PREFIX*.parquet`.

    Only its name tells an observation file's station and a forecast file's issue time.
    """
    path = col("file_path")
    prefix = prefix or series.file_prefix
    status = when(col("records").isNull(), "unreadable").otherwise("ok")
    if series is OBSERVATIONS:
        identity = {"station_id": naming.station_from_path(path)}
    else:
        identity = {
            name: when(all_present(*POINT_KEY), col(name)).otherwise(default)
            for name, default in zip(POINT_KEY, default_point)
        }
        identity["forecast_issued_at"] = naming.issued_at_from_path(path, prefix)
        status = when(col("forecast_issued_at").isNull(), "bad_stamp").otherwise(status)
    named = landed.filter(naming.is_snapshot_name(path, prefix))
    return _unpack_snapshots(
        series, named.withColumns(identity).withColumn("status", status)
    )


def pull_path(series: Series) -> Column:
    """The `file_path` by which the loader knows a pull: the name that its file would have.

    The folders tell points apart and, as a stamp has whole seconds only, order pulls within one.
    """
    if series is OBSERVATIONS:
        site = col("station_id")
        prefix = concat(lit(series.file_prefix), site, lit("_"))
    else:
        site = concat_ws(",", *POINT_KEY)
        prefix = lit(series.file_prefix)
    name = concat(prefix, pull_stamp(col("pulled_at")), lit(naming.SUFFIX))
    microseconds = date_format("pulled_at", "SSSSSS")
    return concat_ws("/", lit("pulls"), site, microseconds, name).alias("file_path")


def pulled_snapshots(series: Series, pulls: DataFrame, rows: DataFrame) -> Snapshots:
    """Parsed pulls as snapshots, given each pull with its `row_count` and their snapshot rows.

    A forecast counts as issued when it was pulled.
    """
    files = pulls.select(pull_path(series), lit("ok").alias("status"), "row_count")
    renamed = rows.select(pull_path(series), "*").withColumnsRenamed(
        {
            "row_no": "_row_no",
            "pulled_at": "forecast_issued_at",
            "timestamp": series.event_time,
        }
    )
    return Snapshots(series, files, renamed.select(*row_columns(series)))


def _unpack_snapshots(series: Series, identified: DataFrame) -> Snapshots:
    is_ok = col("status") == "ok"
    # Counting one field of the records spares the file list from reading all the others.
    sizes = identified.select(
        "file_path", "status", size("records.timestamp").alias("row_count")
    )
    loadable = when(is_ok, col("row_count")).otherwise(0)
    files = sizes.withColumn("row_count", loadable.cast("long"))
    packed = identified.filter(is_ok)
    return Snapshots(series, files, _explode_records(series, packed), packed)


def _explode_records(series: Series, packed: DataFrame, *carried: str) -> DataFrame:
    record = col("_record")
    records = packed.select("*", posexplode("records").alias("_at", "_record"))
    values = {
        name: record[name] if name in TEXT_MEASURES else nan_to_null(record[name])
        for name in series.values
    }
    rows = records.withColumns(
        {
            "_row_no": (col("_at") + 1).cast("long"),
            series.event_time: utc_wall_time(record["timestamp"]),
            **values,
        }
    )
    return rows.select(*row_columns(series), *carried)
