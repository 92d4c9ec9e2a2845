"""Fetch, ingest, load, build, test and query buoy observations and wave forecasts."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spindrift.definitions import named_queries
from spindrift.functions.time import DEFAULT_ZONE
from spindrift.models.marts import SeveralSites
from spindrift.operators.shape import SchemaMismatch, conform_to_schema
from spindrift.plans import build, end_to_end, fetch, ingest, load, upkeep, views
from spindrift.schemas import (
    ALL_SERIES,
    FORECASTS,
    OBSERVATIONS,
    STATIONS_SCHEMA,
    Series,
)
from spindrift.session import build_session
from spindrift.sources import response_files, snapshots
from spindrift.sources.dataset import Dataset
from spindrift.sources.http import Client
from spindrift.storage.tables import DEFAULT_GRAIN
from spindrift.storage.warehouse import Warehouse
from spindrift.streaming import alerts, intake, live
from spindrift.streaming.job import StreamJob

Options = argparse.Namespace

STREAMS: dict[str, Callable[[Warehouse, Dataset], StreamJob]] = {
    "feeds": lambda into, data: intake.feed_ingest(
        into, data.stream(OBSERVATIONS.response_table)
    ),
    "documents": lambda into, data: intake.forecast_ingest(
        into, data.stream(FORECASTS.response_table)
    ),
    "snapshots": lambda into, data: intake.snapshot_load(
        into, OBSERVATIONS, data.stream(OBSERVATIONS.snapshot_table)
    ),
    "conditions": lambda into, data: live.current_conditions(
        into, data.stream(OBSERVATIONS.raw_table)
    ),
    "hourly-heights": lambda into, data: live.hourly_heights(
        into, data.stream(OBSERVATIONS.raw_table)
    ),
    "latest-forecast": lambda into, data: live.latest_forecast(
        into, data.stream(FORECASTS.raw_table)
    ),
    "accuracy": lambda into, data: live.forecast_accuracy(
        into,
        data.stream(FORECASTS.raw_table),
        data.stream(OBSERVATIONS.raw_table),
        data.stations,
    ),
    "alerts": lambda into, data: alerts.high_wave_alerts(
        into, data.stream(OBSERVATIONS.raw_table)
    ),
}
WATCHED_SERIES = {"landed-observations": OBSERVATIONS, "landed-forecasts": FORECASTS}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command; the exit status is 1 if a data test fails, and 2 if a table is unfit."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("spindrift").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        options.command(spark, options)
    except build.DataTestsFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    except (FileNotFoundError, SchemaMismatch, SeveralSites) as failure:
        print(failure, file=sys.stderr)
        return 2
    return 0


def _init(spark: SparkSession, options: Options) -> None:
    """Create the raw tables, store the station list, and take over existing raw rows."""
    warehouse = _open_warehouse(spark, options)
    if options.stations:
        is_csv = options.stations.endswith(".csv")
        listed = spark.read.load(
            options.stations, "csv" if is_csv else "parquet", header=True
        )
        print(
            f"stations: {warehouse.stations().replace(conform_to_schema(listed, STATIONS_SCHEMA)).count()}"
        )
    for series in ALL_SERIES:
        if options.adopt:
            load.adopt(warehouse, series, Dataset(spark, options.adopt).raw(series))
        print(f"{series.raw_table}: {load.raw_table(warehouse, series).read().count()}")


def _fetch(spark: SparkSession, options: Options) -> None:
    """Request both feeds and the forecast of every station, and store the responses."""
    warehouse = _open_warehouse(spark, options)
    stations = warehouse.stations().read()
    client = Client(timeout_seconds=options.timeout, tasks=options.tasks)
    requests = {
        OBSERVATIONS: fetch.build_feed_requests(stations, options.feed_url),
        FORECASTS: fetch.build_forecast_requests(stations, options.forecast_url),
    }
    for series in ALL_SERIES:
        stored = fetch.fetch(
            warehouse, series, requests[series], client, options.pulled_at
        )
        statuses = dict(stored.groupBy("http_status").count().collect())
        print(f"{series.name}: responses by status {statuses}")


def _ingest(spark: SparkSession, options: Options) -> None:
    """Parse responses into one stored snapshot per pull."""
    warehouse = _open_warehouse(spark, options)
    for series, responses in _load_responses(warehouse, options).items():
        print(f"{series.name}: {ingest.ingest(warehouse, series, responses)}")


def _load(spark: SparkSession, options: Options) -> None:
    """Append snapshots to the raw tables: the ingested ones, unless another source is given."""
    warehouse = _open_warehouse(spark, options)
    waiting = [_load_snapshots(warehouse, series, options) for series in ALL_SERIES]
    reports = load.load_all(warehouse, waiting, only_new=not options.reload)
    for series, report in reports.items():
        print(f"{series.name}: {report}")
        report.files.orderBy(report.files.status == "ok", "_loaded_at").show(
            truncate=False
        )
    load.summarise_load(spark, reports).show(vertical=True)


def _build(spark: SparkSession, options: Options) -> None:
    """Rebuild the staging models and marts from the raw tables."""
    warehouse = _open_warehouse(spark, options)
    raw = {series: warehouse.raw(series).read() for series in ALL_SERIES}
    build.build_models(warehouse, raw, _load_stations(warehouse, options), options.zone)
    build.summarise_models(spark).show(truncate=False)


def _test(spark: SparkSession, options: Options) -> None:
    """Run the data tests on the built staging models."""
    _report_test_results(build.run_tests(_open_warehouse(spark, options)))


def _run(spark: SparkSession, options: Options) -> None:
    """Ingest, load, build and test in one go; run it again to resume after a stop."""
    warehouse = _open_warehouse(spark, options)
    responses = _load_responses(warehouse, options)
    stations = _load_stations(warehouse, options)
    report = end_to_end.run_pipeline(warehouse, responses, stations, options.zone)
    for series in ALL_SERIES:
        print(
            f"{series.name}: ingested {report.ingested[series]}; loaded {report.loaded[series]}"
        )
    _report_test_results(report.tests)


def _compact(spark: SparkSession, options: Options) -> None:
    """Shrink the raw tables to their current rows, and list the folders that are now unused."""
    for series in ALL_SERIES:
        table = _open_warehouse(spark, options).raw(series)
        print(
            f"{series.name}: {upkeep.compact(series, table.read(), table).count()} rows kept"
        )
        print(*table.superseded(), sep="\n")


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job; it resumes from its saved progress."""
    warehouse = _open_warehouse(spark, options)
    source = options.source or options.warehouse
    if series := WATCHED_SERIES.get(options.job):
        job = intake.watch_folder(
            warehouse,
            series,
            source,
            _get_file_prefixes(series, options),
            options.point,
        )
    else:
        job = STREAMS[options.job](warehouse, Dataset(spark, source))
    job.start(options.every and timedelta(seconds=options.every)).awaitTermination()
    print(f"{job.table.path}: {job.table.read().count()} rows")


def _publish(spark: SparkSession, options: Options) -> None:
    """Define the models as views in the catalog, which show every later load by themselves."""
    script = views.publish_persistent_views(
        _open_warehouse(spark, options), options.database, options.zone
    )
    print(
        f"Views are in the database {options.database}, and their definitions in {script}"
    )


def _sql(spark: SparkSession, options: Options) -> None:
    """Run a Spark SQL statement over the raw tables and models."""
    warehouse = _open_warehouse(spark, options)
    load.publish_views(warehouse)
    build.publish_models(warehouse, options.since, options.until)
    _write_or_show(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a named query over a folder of input tables or a warehouse."""
    query = named_queries()[options.name]
    stores = "into" in inspect.signature(query).parameters
    _write_or_show(
        query(spark, options.folder, **({"into": options.into} if stores else {})),
        options,
    )


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse.open(spark, options.warehouse, options.grain)


def _get_file_prefixes(series: Series, options: Options) -> list[str]:
    return (series is FORECASTS and options.forecast_prefix) or [series.file_prefix]


def _load_stations(warehouse: Warehouse, options: Options) -> DataFrame | None:
    return (
        None
        if options.single_site
        else Dataset(warehouse.spark, warehouse.root).stations
    )


def _load_responses(warehouse: Warehouse, options: Options) -> dict[Series, DataFrame]:
    spark = warehouse.spark
    if options.files:
        return {
            OBSERVATIONS: response_files.read_feed_files(
                spark, options.files, options.pulled_at
            ),
            FORECASTS: response_files.read_document_files(
                spark, options.files, options.pulled_at
            ),
        }
    if options.tables:
        data = Dataset(spark, options.tables)
        return {series: data.read(series.response_table) for series in ALL_SERIES}
    return {
        series: ingest.read_pending_responses(warehouse, series)
        for series in ALL_SERIES
    }


def _load_snapshots(
    warehouse: Warehouse, series: Series, options: Options
) -> snapshots.Snapshots:
    prefixes = _get_file_prefixes(series, options)
    only_new = not options.reload
    if options.files:
        landed = load.landed_files(warehouse, series, options.files, prefixes, only_new)
    elif options.tables:
        landed = Dataset(warehouse.spark, options.tables).landed(series)
    else:
        return ingest.read_saved_snapshots(warehouse, series, only_new)
    return snapshots.landed_snapshots(series, landed, prefixes, options.point)


def _report_test_results(results: DataFrame) -> None:
    results.orderBy("model", "test_name").show(truncate=False)
    build.require_passed(results)


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spindrift", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master; by default that of spark-submit"
    )
    parser.set_defaults(grain=DEFAULT_GRAIN)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *groups: Callable, warehouse: bool = True) -> Callable:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(command=run)
        if warehouse:
            added.add_argument("warehouse", help="the warehouse's root folder")
        for add_group in groups:
            add_group(added)
        return added.add_argument

    option = command(_init)
    option(
        "--stations",
        help="the station list, as Parquet or as a .csv file with a header",
    )
    option(
        "--adopt",
        metavar="FOLDER",
        help="start new raw tables as copies of those there",
    )
    option(
        "--grain",
        choices=["day", "month"],
        default=DEFAULT_GRAIN,
        help="a partition's span",
    )

    option = command(_fetch, _pull_time_options)
    option("--feed-url", default=fetch.FEED_URL, help="with {station_id} and {feed}")
    option(
        "--forecast-url",
        default=fetch.FORECAST_URL,
        help="with {latitude} and {longitude}",
    )
    option(
        "--timeout",
        type=float,
        default=Client.timeout_seconds,
        help="seconds per request",
    )
    option(
        "--tasks", type=int, default=Client.tasks, help="how many tasks make requests"
    )

    command(_ingest, _source_options, _pull_time_options)

    option = command(_load, _source_options, _site_options)
    option(
        "--reload",
        action="store_true",
        help="also append files that were loaded before",
    )

    command(_build, _model_options)
    command(_test)
    command(_run, _source_options, _pull_time_options, _model_options)
    command(_compact)

    option = command(_publish)
    option("--database", default="spindrift", help="where in the catalog the views go")
    option("--zone", default=DEFAULT_ZONE, help="the time zone of the local columns")

    option = command(_stream, _site_options)
    option("job", choices=[*STREAMS, *WATCHED_SERIES])
    option(
        "--source",
        help="the folder of input tables or landed files; by default the warehouse",
    )
    option(
        "--every",
        type=float,
        help="seconds between batches; without it, drain and stop",
    )

    option = command(_sql, _output_options)
    option("statement")
    option(
        "--since",
        type=date.fromisoformat,
        help="open only the models' periods from this date",
    )
    option(
        "--until",
        type=date.fromisoformat,
        help="open only the models' periods to this date",
    )

    option = command(_query, _output_options, warehouse=False)
    option(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    option("folder", help="a folder of input tables, or a warehouse")
    option(
        "--into", help="a warehouse for what the query stores; by default a scratch one"
    )
    return parser


def _source_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group()
    source.add_argument(
        "--tables", metavar="FOLDER", help="read from a folder of input tables"
    )
    source.add_argument(
        "--files", metavar="FOLDER", help="read from a folder of single files"
    )


def _site_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--forecast-prefix",
        action="append",
        help="starts forecast file names; may be repeated",
    )
    parser.add_argument(
        "--point",
        nargs=2,
        type=float,
        default=snapshots.DEFAULT_POINT,
        metavar=("LATITUDE", "LONGITUDE"),
        help="the point of forecast files without coordinates",
    )


def _pull_time_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--pulled-at", type=datetime.fromisoformat, help="the pull time, in UTC"
    )


def _model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--zone", default=DEFAULT_ZONE, help="the time zone of the local columns"
    )
    parser.add_argument(
        "--single-site",
        action="store_true",
        help="pair by the hour alone, without stations",
    )


def _output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="a new folder for the result as Parquet")
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )
