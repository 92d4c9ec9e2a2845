"""Batch jobs that run over a folder of input tables.

Each job leaves its input unmodified and returns results read back from the stored tables. It
resumes from the state of the warehouse at `into` or, by default, creates a new warehouse in the
session's shared folder.
"""

from __future__ import annotations

import functools
import logging
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when

from spindrift.functions.time import DEFAULT_ZONE, HOUR, month_start, time_literal
from spindrift.models import marts
from spindrift.models.staged_dataset import StagedDataset
from spindrift.models.staging import stage
from spindrift.operators.shape import combine_summaries, union_all, union_tagged
from spindrift.plans import end_to_end, ingest, upkeep, views
from spindrift.schemas import ALL_SERIES, FORECASTS, OBSERVATIONS, Series
from spindrift.session import map_concurrently, checkpoint_to_parquet
from spindrift.sources import feeds
from spindrift.sources.dataset import Dataset
from spindrift.sources.snapshots import Snapshots, landed_snapshots, row_columns

log = logging.getLogger(__name__)


def ingest_buoy_feeds(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Save each pull's merged weather and wave lines, and return the saved rows."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(into)
    log.info("Ingested feeds: %s", ingest.ingest_feeds(warehouse, data.feeds))
    return warehouse.snapshots(OBSERVATIONS).read().drop("row_no", "other_fields")


def ingest_forecast_documents(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Save the hourly rows of each forecast response, and return the saved rows."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(into)
    log.info(
        "Ingested forecasts: %s", ingest.ingest_documents(warehouse, data.documents)
    )
    return warehouse.snapshots(FORECASTS).read().drop("other_fields")


def keep_unknown_fields(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Ingest both series, and return the saved fields that are not in the raw schemas."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(into)
    map_concurrently(
        spark,
        lambda s: ingest.ingest(warehouse, s, data.read(s.response_table)),
        ALL_SERIES,
    )
    return ingest.read_unknown_fields(warehouse)


def feed_rejects(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Quarantine invalid or missing text responses, and return the rejection reasons."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(into)
    pulls = feeds.match_pulls(feeds.parse_lines(data.feeds))
    ingest.quarantine_feeds(warehouse, feeds.get_rejected_responses(pulls), data.feeds)
    quarantined = warehouse.quarantine(OBSERVATIONS).read()
    return quarantined.select(*feeds.RESPONSE_KEY, "reason", "line_no")


def newest_snapshot_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's latest record from the snapshot files, with its source file."""
    return _read_landed_snapshots(Dataset(spark, data_dir), OBSERVATIONS).winners()


def feeds_to_accuracy(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Run the full pipeline on the fetched responses, and return the accuracy mart."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(into)
    responses = {OBSERVATIONS: data.feeds, FORECASTS: data.documents}
    report = end_to_end.run_pipeline(warehouse, responses, data.stations)
    for test in report.tests.collect():
        level = logging.INFO if test.passed else logging.WARNING
        log.log(level, "%s.%s: %d failures", test.model, test.test_name, test.failures)
    return report.models[marts.ACCURACY_MART]


def upsert_observations(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Store the current observations, upsert the landed snapshots, and return the table."""
    data = Dataset(spark, data_dir)
    table = data.warehouse(into).versioned("current_observations", "timestamp")
    current = stage(OBSERVATIONS, data.raw(OBSERVATIONS), table.time_column)
    table.initialise(current, rebalance=False)
    return upkeep.upsert(
        table,
        _read_landed_snapshots(data, OBSERVATIONS).current_rows(),
        OBSERVATIONS.key,
    )


def upsert_forecasts(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Store forecasts loaded within an hour of issue, upsert late ones, and return the table."""
    data = Dataset(spark, data_dir)
    raw = data.raw(FORECASTS)
    is_on_time = (
        col("_loaded_at") <= col("forecast_issued_at") + lit(HOUR)
    ).eqNullSafe(True)
    table = data.warehouse(into).versioned("current_forecasts", "forecast_issued_at")
    table.initialise(
        stage(FORECASTS, raw.filter(is_on_time), table.time_column), rebalance=False
    )
    return upkeep.upsert(
        table, stage(FORECASTS, raw.filter(~is_on_time)), FORECASTS.key
    )


def backfill_condition_days(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Store conditions by date, backfill dates affected by snapshots, and return daily stats."""
    data = StagedDataset(spark, data_dir)
    table = data.warehouse(into).versioned(
        marts.METRIC_CONDITIONS_MART, "timestamp", "day"
    )
    before = table.initialise(marts.build_metric_conditions(data.observations))
    affected_periods = upkeep.backfill_conditions(
        table, _read_landed_snapshots(data, OBSERVATIONS).current_rows()
    )

    is_after = col("state") == "after"
    states = union_tagged("state", {"before": before, "after": table.read()})
    return states.groupBy(
        table.period().alias("observed_date"),
        table.falls_in(affected_periods).alias("touched"),
    ).agg(
        count_if(~is_after).alias("rows_before"),
        count_if(is_after).alias("rows_after"),
        avg(when(is_after, col("wave_height_m"))).alias("mean_height_m"),
    )


def compact_raw_tables(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Write deduplicated `compacted_*` copies of the raw tables, and return monthly stats."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(into)

    def compact_series(series: Series) -> DataFrame:
        raw = data.read_as_stored(series.raw_table)
        name = f"compacted_{series.raw_table}"
        target = warehouse.versioned(name, series.partition_time, "month")
        states = union_tagged(
            "state", {"raw": raw, "kept": upkeep.compact(series, raw, target)}
        )
        is_compacted = col("state") == "kept"
        return states.groupBy(
            month_start(col(series.partition_time)).alias("data_month")
        ).agg(
            count_if(~is_compacted).alias("rows_before"),
            count_if(is_compacted).alias("rows_after"),
            F.min(when(is_compacted, col("_loaded_at"))).alias("oldest_kept_load"),
            F.sum(when(is_compacted, col(series.height))).alias("height_sum_m"),
        )

    return _run_per_source(spark, compact_series)


def observation_versions(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Write the correction history of every observation, and return it."""
    data = Dataset(spark, data_dir)
    table = data.warehouse(into).versioned("observation_versions", "timestamp")
    return table.replace(upkeep.build_observation_history(data.raw(OBSERVATIONS)))


def _read_landed_snapshots(data: Dataset, series: Series) -> Snapshots:
    return landed_snapshots(series, data.landed(series))


def _run_per_source(
    spark: SparkSession, job: Callable[[Series], DataFrame]
) -> DataFrame:
    results = map_concurrently(spark, job, ALL_SERIES)
    return union_tagged("source", {s.name: df for s, df in zip(ALL_SERIES, results)})
