"""List and open individual files on executors.

Spark's file index skips empty files and everything under a folder whose name starts with `_`
or `.`. Every file in a landing folder must be accounted for, so listing uses Arrow's file systems,
which support local and mounted disks, HDFS, S3 and GCS.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

from spindrift.session import checkpoint
from spindrift.storage.folders import Folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "arrived_at": pa.timestamp("us"),
        "is_folder": pa.bool_(),
    }
)
_QUALIFIED_PATH = re.compile(r"([\w+.-]+):(?://([^/]*))?(.*)", re.S)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return `file_path` and `arrived_at` for every file under `folder`, or no rows if it is missing.

    Subfolders are listed in parallel, and the result is repartitioned to balance downstream reads.
    """
    root = Folder(spark, folder)
    schema = from_arrow_schema(_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
    entries = spark.range(int(root.exists()), numPartitions=1).select(
        lit(root.qualified()).alias("file_path"), lit(True).alias("is_folder")
    )
    for recursive in (False, True):
        entries = entries.mapInArrow(
            partial(_expand_folders, recursive=recursive), schema
        )
        entries = entries.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    return checkpoint(entries.where("NOT is_folder").drop("is_folder"))


class FileSystemCache:
    """Per-task cache of file system connections, keyed by URI scheme and authority."""

    def __init__(self) -> None:
        self._stores: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve a qualified path to its file system and the path within that file system."""
        scheme, authority, uri_path = _QUALIFIED_PATH.fullmatch(path).groups("")
        root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        if root_uri not in self._stores:
            self._stores[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, root_path = self._stores[root_uri]
        return filesystem, root_path.rstrip("/") + uri_path

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        filesystem, fs_path = self.locate(path)
        return filesystem.open_input_file(fs_path)


def _expand_folders(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its contents."""
    fs_cache = FileSystemCache()
    for batch in batches:
        entries = batch.to_pylist()
        yield pa.RecordBatch.from_pylist(
            [e for e in entries if not e["is_folder"]], _ENTRY_SCHEMA
        )
        for folder in (entry["file_path"] for entry in entries if entry["is_folder"]):
            filesystem, fs_path = fs_cache.locate(folder)
            file_infos = filesystem.get_file_info(
                fs.FileSelector(fs_path, recursive=recursive)
            )
            columns = [
                [folder + info.path.removeprefix(fs_path) for info in file_infos],
                [(info.mtime_ns or 0) // 1000 for info in file_infos],
                [info.type == fs.FileType.Directory for info in file_infos],
            ]
            yield pa.record_batch(columns, schema=_ENTRY_SCHEMA)
