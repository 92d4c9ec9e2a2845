"""End-to-end pipeline job: responses, snapshots, raw tables, models and tests."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spindrift.functions.time import DEFAULT_ZONE
from spindrift.plans.build import Models, run_tests, update_models
from spindrift.plans.ingest import IngestReport, ingest, read_saved_snapshots
from spindrift.plans.load import LoadReport, load
from spindrift.schemas import ALL_SERIES, Series
from spindrift.session import map_concurrently
from spindrift.storage.warehouse import Warehouse


@dataclass(frozen=True)
class RunReport:
    """Results from each stage of a pipeline run."""

    ingested: dict[Series, IngestReport]
    loaded: dict[Series, LoadReport]
    tests: DataFrame
    models: Models


def run_pipeline(
    warehouse: Warehouse,
    responses: Mapping[Series, DataFrame],
    stations: DataFrame | None,
    time_zone: str = DEFAULT_ZONE,
) -> RunReport:
    """Ingest and load the responses into the warehouse, then publish its models.

    Each stage incrementally processes the previous stage's stored output, so rerunning after an
    interruption at any point produces the same rows as an uninterrupted run.
    """

    def ingest_and_load(series: Series) -> tuple[IngestReport, LoadReport]:
        ingest_report = ingest(warehouse, series, responses[series])
        return ingest_report, load(
            warehouse, read_saved_snapshots(warehouse, series, only_new=True)
        )

    ingest_reports, load_reports = zip(
        *map_concurrently(warehouse.spark, ingest_and_load, ALL_SERIES)
    )
    models = update_models(warehouse, stations, time_zone)
    test_results_df = run_tests(warehouse, models)
    return RunReport(
        dict(zip(ALL_SERIES, ingest_reports)),
        dict(zip(ALL_SERIES, load_reports)),
        test_results_df,
        models,
    )
