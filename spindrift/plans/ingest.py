"""Ingest fetched responses into one stored snapshot per pull.

Invalid responses are quarantined without failing the run. Pulls that are already saved are skipped
before parsing, so reruns after an interruption or over old input create no duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, when

from spindrift import schemas
from spindrift.functions.values import all_of
from spindrift.operators.joins import with_join_hint, anti_join_known
from spindrift.operators.shape import union_all, union_tagged
from spindrift.plans.load import ledger
from spindrift.schemas import (
    FORECASTS,
    LONG,
    OBSERVATIONS,
    POINT_PULL_KEY,
    STATION_PULL_KEY,
    Series,
)
from spindrift.session import checkpoint, run_concurrently
from spindrift.sources import documents, feeds
from spindrift.sources.snapshots import Snapshots, pull_path, pulled_snapshots
from spindrift.storage.warehouse import Warehouse

_SAVED_PULL_SCHEMAS = {
    OBSERVATIONS: schemas.struct_type(
        station_id=schemas.STRING,
        pulled_at=schemas.UTC_TIME,
        met_rows=LONG,
        wave_rows=LONG,
        row_count=LONG,
    ),
    FORECASTS: schemas.struct_type(
        latitude=schemas.DOUBLE,
        longitude=schemas.DOUBLE,
        pulled_at=schemas.UTC_TIME,
        row_count=LONG,
    ),
}


@dataclass(frozen=True)
class IngestReport:
    """Result of an ingest run: the `saved` pulls with row counts, and the `rejected` responses."""

    saved: DataFrame
    rejected: DataFrame

    def totals(self) -> dict[str, int]:
        """Count saved pulls, lines read per text feed, saved rows and rejected responses."""
        count_cols = [name for name, dtype in self.saved.dtypes if dtype == "bigint"]
        sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols)
        saved_totals = self.saved.agg(F.count("*").alias("pulls"), *sums).first()
        return {**saved_totals.asDict(), "rejected": self.rejected.count()}

    def __str__(self) -> str:
        return ", ".join(f"{name}={count}" for name, count in self.totals().items())


def read_saved_pulls(warehouse: Warehouse, series: Series) -> DataFrame:
    """Return all ingested pulls, including empty ones, with each snapshot's `row_count`."""
    return warehouse.snapshots(series).receipts(_SAVED_PULL_SCHEMAS[series])


def read_pending_responses(warehouse: Warehouse, series: Series) -> DataFrame:
    """Read the response partitions that contain a pull not yet saved or rejected.

    The partitions are found from key columns only, to avoid scanning all historical bodies.
    """
    response_table = warehouse.responses(series)
    quarantine = warehouse.quarantine(series)
    processed = [read_saved_pulls(warehouse, series)]
    if quarantine.exists():
        processed.append(quarantine.read().filter(col("reason") != "absent"))
    pending = response_table.read().join(
        union_all(processed), list(series.pull), "left_anti"
    )
    return response_table.read(response_table.periods_of(pending))


def read_saved_snapshots(
    warehouse: Warehouse, series: Series, only_new: bool = False
) -> Snapshots:
    """Return ingested pulls as loader input, excluding already loaded ones if `only_new` is set."""
    table = warehouse.snapshots(series)
    pulls = read_saved_pulls(warehouse, series)
    if only_new:
        pulls_with_path = pulls.select("*", pull_path(series))
        pulls = pulls_with_path.join(
            ledger(warehouse, series), "file_path", "left_anti"
        )
    return pulled_snapshots(series, pulls, table.read(table.periods_of(pulls)))


def find_snapshot(
    warehouse: Warehouse, series: Series, stamp: str, **site: object
) -> DataFrame:
    """Look up a pull's rows by `stamp` and either `station_id` or `latitude` and `longitude`.

    Only the partition containing the pull's date is read.
    """
    table = warehouse.snapshots(series)
    partition_df = table.read(
        [table.period_holding(datetime.fromisoformat(stamp).date())]
    )
    filters = {"pull_stamp": stamp, **site}
    return partition_df.filter(
        all_of(col(name) == value for name, value in filters.items())
    )


def read_unknown_fields(warehouse: Warehouse) -> DataFrame:
    """Return saved fields that are not in the raw schemas, one row per snapshot row and field."""

    def explode_other_fields(series: Series) -> DataFrame:
        snapshots = warehouse.snapshots(series).read()
        return snapshots.select(*series.pull, "timestamp", inline("other_fields"))

    observation_fields = explode_other_fields(OBSERVATIONS).filter(
        ~col("field_name").isin(feeds.MEASURE_FIELDS)
    )
    combined = union_tagged(
        "source",
        {
            OBSERVATIONS.name: observation_fields,
            FORECASTS.name: explode_other_fields(FORECASTS),
        },
    )
    field_cols = schemas.OTHER_FIELDS_TYPE.elementType.names
    return combined.select(
        "source", "station_id", *POINT_PULL_KEY, "timestamp", *field_cols
    )


def ingest_feeds(
    warehouse: Warehouse, responses: DataFrame, quarantine_absent: bool = True
) -> IngestReport:
    """Save the merged weather and wave lines of each new pull whose two responses are valid.

    Disable `quarantine_absent` if a missing response may still arrive.
    """
    new_responses = anti_join_known(
        responses, read_saved_pulls(warehouse, OBSERVATIONS), STATION_PULL_KEY
    )
    snapshots = warehouse.snapshots(OBSERVATIONS)
    pulls = checkpoint(feeds.match_pulls(feeds.parse_lines(new_responses)))

    line_counts = feeds.get_line_counts(pulls).withColumnRenamed(
        "merged_rows", "row_count"
    )
    saved = line_counts.select(*_SAVED_PULL_SCHEMAS[OBSERVATIONS].names)
    rejected = feeds.get_rejected_responses(pulls)
    to_quarantine = (
        rejected if quarantine_absent else rejected.filter(col("reason") != "absent")
    )
    run_concurrently(
        warehouse.spark,
        lambda: snapshots.append(
            feeds.build_snapshot_rows(pulls), receipts=saved, rebalance=False
        ),
        lambda: quarantine_feeds(warehouse, to_quarantine, responses),
    )
    return IngestReport(saved, rejected)


def quarantine_feeds(
    warehouse: Warehouse, rejected: DataFrame, responses: DataFrame
) -> None:
    """Quarantine rejected responses with their body and rejection reason, skipping duplicates."""
    key = list(feeds.RESPONSE_KEY)
    rejected = checkpoint(rejected)
    matched = responses.join(
        with_join_hint(rejected, rejected.count()), key, "left_semi"
    )
    entries = rejected.join(matched.dropDuplicates(key).hint("merge"), key, "left")
    warehouse.quarantine(OBSERVATIONS).append_new(entries, [*key, "reason"])


def ingest_documents(warehouse: Warehouse, responses: DataFrame) -> IngestReport:
    """Append the hourly rows of each new, valid forecast response to the snapshot table."""
    new_responses = anti_join_known(
        responses, read_saved_pulls(warehouse, FORECASTS), POINT_PULL_KEY
    )

    def append_snapshots(pulls: DataFrame, hourly_rows: DataFrame) -> None:
        warehouse.snapshots(FORECASTS).append(
            hourly_rows, receipts=pulls, rebalance=False
        )

    return validate_and_store_documents(warehouse, new_responses, append_snapshots)


def validate_and_store_documents(
    warehouse: Warehouse,
    responses: DataFrame,
    store: Callable[[DataFrame, DataFrame], object],
) -> IngestReport:
    """Parse responses once, `store` valid pulls and their hourly rows, and quarantine the rest."""
    body_if_rejected = when(col("verdict") != "ok", col("body"))
    parsed = documents.with_other_variables(documents.parse_documents(responses))
    parsed = checkpoint(parsed.withColumn("body", body_if_rejected))
    valid = documents.get_valid_documents(parsed)
    rejected = documents.get_rejected_documents(parsed)
    run_concurrently(
        warehouse.spark,
        lambda: store(valid, documents.explode_forecast_hours(parsed)),
        lambda: warehouse.quarantine(FORECASTS).append_new(rejected, POINT_PULL_KEY),
    )
    return IngestReport(valid, rejected.select(*POINT_PULL_KEY, "reason"))


def ingest(warehouse: Warehouse, series: Series, responses: DataFrame) -> IngestReport:
    """Ingest observation or forecast responses, depending on `series`."""
    job = ingest_feeds if series is OBSERVATIONS else ingest_documents
    return job(warehouse, responses)
