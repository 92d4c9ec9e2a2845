"""Fetch observations and forecasts for every station and store the raw responses.

Repeating a request returns different data, so responses are stored before parsing, and each run
uses a single pull timestamp regardless of task retries. Failed requests are also stored as rows.
"""

from __future__ import annotations

from datetime import datetime
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, explode, lit, url_encode

from spindrift.functions.time import as_utc, run_id, time_literal, utc_now
from spindrift.operators.joins import anti_join_known
from spindrift.schemas import INPUT_TABLES, POINT_KEY, VARIABLES, Series
from spindrift.sources.feeds import FEEDS
from spindrift.sources.http import Client
from spindrift.storage.warehouse import Warehouse

# Public endpoints for buoy feeds and marine forecasts. Placeholders refer to request columns.
FEED_URL = "https://www.ndbc.noaa.gov/data/realtime2/{station_id}.{feed}"
FORECAST_URL = (
    "https://marine-api.open-meteo.com/v1/marine"
    "?latitude={latitude}&longitude={longitude}&timezone=UTC&hourly="
    + ",".join(VARIABLES)
)


def build_feed_requests(stations: DataFrame, url_template: str = FEED_URL) -> DataFrame:
    """Build one request per station and feed."""
    station_ids_df = stations.select("station_id").distinct()
    station_feeds_df = station_ids_df.withColumn("feed", explode(lit(list(FEEDS))))
    return station_feeds_df.withColumn("url", render_url(url_template))


def build_forecast_requests(
    stations: DataFrame, url_template: str = FORECAST_URL
) -> DataFrame:
    """Build one request per distinct point; co-located stations share a forecast."""
    return (
        stations.select(*POINT_KEY)
        .distinct()
        .withColumn("url", render_url(url_template))
    )


def render_url(template: str) -> Column:
    """Build a URL by replacing each `{column}` placeholder with the row's URL-encoded value."""
    parts = []
    for literal_text, column, _, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if column:
            parts.append(url_encode(col(column).cast("string")))
    return concat(*parts)


def fetch(
    warehouse: Warehouse,
    series: Series,
    requests: DataFrame,
    client: Client = Client(),
    pulled_at: datetime | None = None,
) -> DataFrame:
    """Send the requests, store the responses, and return those stored for this run.

    Rerunning with the same `pulled_at` sends only the requests that have no stored response yet.
    """
    table = warehouse.responses(series)
    table.create(INPUT_TABLES[series.response_table])
    pulled_at = as_utc(pulled_at) if pulled_at else utc_now().replace(microsecond=0)
    pulled_at_lit = time_literal(pulled_at)
    run_requests_df = requests.withColumns(
        {"pulled_at": pulled_at_lit, "run_id": run_id(pulled_at_lit)}
    )

    def read_run_responses() -> DataFrame:
        period_df = table.read([table.period_holding(pulled_at.date())])
        return period_df.filter(col("pulled_at") == pulled_at_lit)

    table.append(
        client.fetch(
            anti_join_known(
                run_requests_df, read_run_responses(), requests.drop("url").columns
            )
        )
    )
    return read_run_responses()
