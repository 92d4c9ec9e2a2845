"""Read folders of Parquet snapshots with schema drift between files.

A writer that infers types per pull stores a bearing as an integer in one file and as a double in
the next, stores an all-null label column as doubles, and writes nanosecond timestamps.
Spark's reader cannot handle any of these in a single scan, even with `mergeSchema`.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, timestamp_micros
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from spindrift import schemas
from spindrift.functions.naming import SUFFIX, Prefix, is_snapshot_name
from spindrift.operators.joins import anti_join_known
from spindrift.operators.shape import conform_to_schema, empty_dataframe, union_all
from spindrift.session import checkpoint
from spindrift.sources.listing import FileSystemCache, list_files

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NANOSECONDS, _NO_VALUES = "nanoseconds", "void"


def read_with_schema_drift(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read all Parquet files under `folder`, conform them to `schema` and union them by name.

    Names match case-insensitively, and integers widen to doubles. NaN, missing columns and text
    columns stored as floats become null. An empty or missing folder yields no rows, and a file
    without a readable footer raises an error.

    Executors first read only the footers. Files with the same types for the target columns then
    share one native Spark scan, which splits large files and prunes columns. As with any scan,
    the file paths are collected on the driver.
    """
    target_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }

    @arrow_udf("array<string>")
    def get_read_types(paths: pa.Array) -> pa.Array:
        fs_cache = FileSystemCache()
        return pa.array(
            [
                _resolve_read_types(fs_cache, path, target_types)
                for path in paths.to_pylist()
            ]
        )

    files = list_files(spark, folder).where(col("file_path").endswith(SUFFIX))
    paths_by_types = defaultdict(list)
    for path, types in files.select("file_path", get_read_types("file_path")).collect():
        paths_by_types[tuple(types)].append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path))
    scans = (
        _scan(spark, paths, dict(zip(target_types, types)))
        for types, paths in paths_by_types.items()
    )
    return union_all(
        [
            empty_dataframe(spark, schema),
            *(conform_to_schema(scan, schema) for scan in scans),
        ]
    )


def read_landing_files(
    spark: SparkSession,
    folder: str,
    series: schemas.Series,
    prefix: Prefix,
    known_files: DataFrame | None = None,
) -> DataFrame:
    """Return one row per `PREFIX*.parquet` file under `folder`, in the loader's input format.

    Files whose `file_path` is in `known_files` are skipped. A snapshot is one pull and loads
    atomically, so Arrow decodes each file in full within a task. `records` is null if the file is
    empty, cannot be decoded or has text in a numeric column. `latitude` and `longitude` come from
    the file's first row, if those columns exist.
    """
    files = list_files(spark, folder).where(is_snapshot_name(col("file_path"), prefix))
    if known_files is not None:
        files = anti_join_known(files, known_files, ["file_path"])
        files = files.repartition(spark.sparkContext.defaultParallelism, "file_path")
    return checkpoint(_read_file_records(files, series))


def _resolve_read_types(
    fs_cache: FileSystemCache, path: str, target_types: dict[str, str]
) -> list[str]:
    """Return the read type for each target column. Missing columns read as null with any type."""
    try:
        with fs_cache.open(path) as file:
            file_schema = pq.ParquetFile(file).schema
    except pa.ArrowException as error:
        raise OSError(f"{path} is no readable Parquet file") from error
    int96_columns = {
        column.name for column in file_schema if column.physical_type == "INT96"
    }
    types = dict(target_types)
    for field in file_schema.to_arrow_schema():
        name, dtype = field.name.lower(), field.type
        if name not in target_types:
            continue
        if field.name in int96_columns:
            types[name] = "timestamp"
        elif pa.types.is_timestamp(dtype) and dtype.unit == "ns":
            types[name] = _NANOSECONDS
        elif target_types[name] == "string" and pa.types.is_floating(dtype):
            types[name] = _NO_VALUES
        else:
            types[name] = from_arrow_type(
                dtype, prefer_timestamp_ntz=True
            ).simpleString()
    return list(types.values())


def _scan(spark: SparkSession, paths: list[str], types: dict[str, str]) -> DataFrame:
    nanosecond_columns = [
        name for name, dtype in types.items() if dtype == _NANOSECONDS
    ]
    if nanosecond_columns:
        # Spark rejects nanosecond timestamps without this setting, which is read when the scan runs.
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", True)
    types = types | dict.fromkeys(nanosecond_columns, "bigint")
    schema_ddl = ", ".join(
        f"`{name}` {dtype}" for name, dtype in types.items() if dtype != _NO_VALUES
    )
    timestamps = {
        name: timestamp_micros(expr(f"`{name}` div 1000"))
        for name in nanosecond_columns
    }
    return spark.read.schema(schema_ddl).parquet(*paths).withColumns(timestamps)


def _read_file_records(files: DataFrame, series: schemas.Series) -> DataFrame:
    spark_schema = schemas.struct_type(
        file_path=schemas.STRING,
        arrived_at=schemas.UTC_TIME,
        latitude=schemas.DOUBLE,
        longitude=schemas.DOUBLE,
        records=ArrayType(series.record_schema),
    )
    arrow_schema = to_arrow_schema(spark_schema)
    record_schema = to_arrow_schema(series.record_schema)
    point_schema = pa.schema([arrow_schema.field(name) for name in schemas.POINT_KEY])

    def decode_file(content: pa.Buffer) -> list[pa.Array]:
        try:
            table = _decode_parquet(content)
            columns = [
                column.combine_chunks()
                for column in _cast_to_schema(table, record_schema).columns
            ]
            point_columns = _cast_to_schema(table.slice(0, 1), point_schema).columns
        except (pa.ArrowException, OSError):
            return [
                pa.nulls(1, field.type)
                for field in [*point_schema, arrow_schema.field("records")]
            ]
        records = pa.StructArray.from_arrays(columns, fields=list(record_schema))
        location = [
            pa.array(column.to_pylist() or [None], pa.float64())
            for column in point_columns
        ]
        return [*location, pa.ListArray.from_arrays([0, len(records)], records)]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        for batch in batches:
            for index, path in enumerate(batch["file_path"].to_pylist()):
                with fs_cache.open(path) as file:
                    decoded = decode_file(file.read_buffer())
                yield pa.record_batch(
                    [*batch.slice(index, 1).columns, *decoded], schema=arrow_schema
                )

    return files.select("file_path", "arrived_at").mapInArrow(
        decode_batches, spark_schema
    )


def _decode_parquet(content: pa.Buffer) -> pa.Table:
    file = pq.ParquetFile(pa.BufferReader(content), coerce_int96_timestamp_unit="us")
    return file.read(use_threads=False)


def _cast_to_schema(table: pa.Table, target_schema: pa.Schema) -> pa.Table:
    columns_by_name = {
        name.lower(): column for name, column in zip(table.column_names, table.columns)
    }

    def cast_column(field: pa.Field) -> pa.Array | pa.ChunkedArray:
        column = columns_by_name.get(field.name.lower())
        if column is None or (
            pa.types.is_string(field.type) and pa.types.is_floating(column.type)
        ):
            return pa.nulls(table.num_rows, field.type)
        return column.cast(field.type, safe=False)

    return pa.table(
        [cast_column(field) for field in target_schema], schema=target_schema
    )
