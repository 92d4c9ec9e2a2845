"""Materialise intermediate tables in the shared scratch folder, so they survive executor loss.

Unlike checkpoints, these tables use columnar compression and support column pruning.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spindrift.session import scratch_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to scratch Parquet files and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialise_bucketed(
    df: DataFrame, purpose: str, key: str, n_buckets: int
) -> DataFrame:
    """Like `materialise`, but bucketed so later joins and aggregations on `key` avoid a shuffle.

    Every task writes one file per bucket that it has rows for, so each task should hold few keys,
    or `df` should already be partitioned to match the buckets.
    """
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(n_buckets, key).options(compression="zstd")
    with _shuffle_cleanup_enabled(spark):
        writer.saveAsTable(table_name, "parquet", path=scratch_folder(spark, purpose))
    table = spark.table(table_name)
    # Bucketing requires a catalog table. The table is external, so dropping it keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return table


def get_bucket_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, capped at its maximum bucket count."""
    settings = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(int(spark.conf.get(name)) for name in settings)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write finishes, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
