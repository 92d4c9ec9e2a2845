"""Streaming jobs that ingest responses and load snapshots as they arrive.

These jobs share their tables and load ledgers with the batch jobs, so a warehouse can switch
between batch and streaming without loading duplicates.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spindrift.functions.naming import Prefix
from spindrift.operators.joins import materialize_with_join_hint
from spindrift.operators.ranges import apply_range_partitioned, move_to_front
from spindrift.plans.ingest import ingest_feeds, validate_and_store_documents
from spindrift.plans.load import landed_files, load, raw_table
from spindrift.schemas import (
    FEED_RESPONSES_SCHEMA,
    FORECASTS,
    OBSERVATIONS,
    STATION_PULL_KEY,
    Series,
)
from spindrift.session import checkpoint
from spindrift.sources import feeds
from spindrift.sources.arrivals import StreamSource
from spindrift.sources.snapshots import (
    DEFAULT_POINT,
    landed_snapshots,
    pulled_snapshots,
)
from spindrift.storage.warehouse import Warehouse
from spindrift.streaming.job import StreamJob


def feed_ingest(warehouse: Warehouse, responses: StreamSource) -> StreamJob:
    """Build a job that writes a pull's snapshot once both of its responses have arrived.

    The responses may arrive in different micro-batches. An unmatched response is buffered in a
    state table with no timeout and removed as soon as it is matched.
    """
    pending_table = warehouse.versioned("waiting_feeds", "pulled_at")
    pending_table.create(FEED_RESPONSES_SCHEMA)
    snapshots = warehouse.snapshots(OBSERVATIONS)
    snapshots.create(feeds.SNAPSHOT_SCHEMA)

    def process_batch(batch_df: DataFrame) -> None:
        pull_key = list(STATION_PULL_KEY)
        response_key = move_to_front("pulled_at", feeds.RESPONSE_KEY)
        batch_df = batch_df.select(*FEED_RESPONSES_SCHEMA.names)
        batch_df = checkpoint(
            apply_range_partitioned(
                batch_df,
                response_key,
                lambda df: df.dropDuplicates(response_key),
                text="body",
            )
        )
        pulls_df = materialize_with_join_hint(batch_df.select(*pull_key).distinct())
        periods = pending_table.periods_of(batch_df)
        pending_df = pending_table.read(periods)
        matched_df = pending_df.join(pulls_df, pull_key, "left_semi")
        combined_df = matched_df.unionByName(batch_df)
        report = ingest_feeds(warehouse, combined_df, quarantine_absent=False)

        incomplete_df = materialize_with_join_hint(
            report.rejected.filter(col("reason") == "absent").select(*pull_key)
        )
        if affected_periods := pending_table.periods_of(
            incomplete_df.union(matched_df.select(*pull_key))
        ):
            unmatched_df = combined_df.join(
                incomplete_df, pull_key, "left_semi"
            ).dropDuplicates(response_key)
            unchanged_df = pending_table.read(affected_periods).join(
                pulls_df, pull_key, "left_anti"
            )
            pending_table.replace_periods(
                unchanged_df.unionByName(unmatched_df), also_clear=affected_periods
            )

    return StreamJob("feed_ingest", responses, process_batch, snapshots)


def forecast_ingest(warehouse: Warehouse, responses: StreamSource) -> StreamJob:
    """Build a job that appends each valid forecast's hourly rows to the raw table exactly once."""

    def load_pulls(pulls_df: DataFrame, hourly_df: DataFrame) -> None:
        load(warehouse, pulled_snapshots(FORECASTS, pulls_df, hourly_df), only_new=True)

    def process_batch(batch_df: DataFrame) -> None:
        validate_and_store_documents(warehouse, batch_df, load_pulls)

    return StreamJob(
        "forecast_ingest", responses, process_batch, raw_table(warehouse, FORECASTS)
    )


def snapshot_load(
    warehouse: Warehouse,
    series: Series,
    source: StreamSource,
    prefix: Prefix | None = None,
    default_point: tuple[float, float] = DEFAULT_POINT,
) -> StreamJob:
    """Build a job that appends each landed snapshot file to the raw table exactly once.

    `prefix` and `default_point` are site-specific settings; see `landed_snapshots`.
    """

    def process_batch(batch_df: DataFrame) -> None:
        load(
            warehouse,
            landed_snapshots(series, batch_df, prefix, default_point),
            only_new=True,
        )

    file_source = source.transform(lambda df: df.drop("file_columns"))
    return StreamJob(
        "snapshot_load", file_source, process_batch, raw_table(warehouse, series)
    )


def watch_folder(
    warehouse: Warehouse,
    series: Series,
    folder: str,
    prefix: Prefix | None = None,
    default_point: tuple[float, float] = DEFAULT_POINT,
) -> StreamJob:
    """Build a `snapshot_load` job that polls `folder` recursively for new Parquet files.

    Spark's file source would miss empty files and hidden directories. Instead, each trigger
    compares the directory listing with the load ledger, which acts as the checkpoint, and reads
    the files not yet loaded.
    """
    prefix = prefix or series.file_prefix
    rate_stream = warehouse.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    source = StreamSource(
        rate_stream, lambda _: landed_files(warehouse, series, folder, prefix)
    )
    job = snapshot_load(warehouse, series, source, prefix, default_point)
    return replace(job, name="landing_folder")
