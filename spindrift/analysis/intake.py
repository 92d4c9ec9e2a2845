"""Ingestion reports on fetch runs, response bodies and landed snapshots."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    isnull,
    last,
    least,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from spindrift.operators.ordered import (
    max_aggregate,
    with_running_aggregates,
    week_chunks,
)
from spindrift.operators.shape import union_tagged
from spindrift.schemas import (
    FORECASTS,
    OBSERVATIONS,
    POINT_PULL_KEY,
    STATION_PULL_KEY,
    VARIABLES,
)
from spindrift.sources import feeds
from spindrift.sources.snapshots import Snapshots

_PREVIEW_COLUMNS = ("timestamp", "wave_height_m", "avg_period_s", "wave_direction_deg")
_PREVIEW_SOURCES = {
    OBSERVATIONS: ("timestamp", "wvht", "apd", "mwd"),
    FORECASTS: ("valid_time", "wave_height", "wave_period", "wave_direction"),
}


def parse_weather_lines(responses: DataFrame) -> DataFrame:
    """Parse all lines of valid weather responses, including those with no matching wave line."""
    lines = feeds.parse_lines(responses.filter(col("feed") == feeds.WEATHER_FEED))
    return feeds.filter_valid_lines(lines, together=feeds.RESPONSE_KEY).select(
        *STATION_PULL_KEY, "line_no", "timestamp", *map(str.lower, feeds.WEATHER_FIELDS)
    )


def detect_header_changes(responses: DataFrame) -> DataFrame:
    """Detect schema drift between consecutive response headers for each station and feed."""
    names = col("names")
    previous = col("previous")
    headers = (
        responses.filter(col("http_status") == 200)
        .select(*feeds.RESPONSE_KEY, feeds.parse_header(col("body")).alias("names"))
        .filter(feeds.has_time_fields(names))
        .distinct()
    )
    with_previous = with_running_aggregates(
        headers,
        ["station_id", "feed"],
        ["pulled_at"],
        week_chunks("pulled_at"),
        before={"previous": max_aggregate(struct("pulled_at", "names"))},
    )

    def format_difference(left: Column, right: Column) -> Column:
        return array_join(sort_array(array_except(left, right)), ",")

    return with_previous.filter(names != previous["names"]).select(
        "station_id",
        "feed",
        "pulled_at",
        previous["pulled_at"].alias("previous_pulled_at"),
        format_difference(names, previous["names"]).alias("added"),
        format_difference(previous["names"], names).alias("removed"),
    )


def compare_wave_fields(responses: DataFrame) -> DataFrame:
    """Compare shared fields per station to show what preferring the wave feed changes or drops."""
    shared_columns = [name.lower() for name in feeds.SHARED_FIELDS]
    matches = feeds.explode_matched_lines(
        feeds.match_pulls(feeds.parse_lines(responses), shared_columns)
    )
    field_structs = [
        struct(
            lit(field).alias("field_name"),
            col("weather")[column].alias("in_weather"),
            col("wave")[column].alias("in_waves"),
        )
        for field, column in zip(feeds.SHARED_FIELDS, shared_columns)
    ]
    weather = col("in_weather")
    waves = col("in_waves")
    return (
        matches.select("station_id", inline(array(*field_structs)))
        .groupBy("station_id", "field_name")
        .agg(
            count("*").alias("matches"),
            count(weather - waves).alias("both_present"),
            count_if(weather != waves).alias("differing"),
            count_if(weather.isNotNull() & waves.isNull()).alias("weather_only"),
            count_if(weather.isNull() & waves.isNotNull()).alias("wave_only"),
            F.max(F.abs(weather - waves)).alias("max_difference"),
        )
    )


def join_nearest_weather(
    responses: DataFrame, tolerance: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Left-join each wave line to the nearest weather line within `tolerance` in the same pull.

    This handles stations whose feed timestamps never match exactly. Ties are broken by earliest
    timestamp, then by lowest line number.
    """
    timestamp = col("timestamp")
    is_weather = col("feed") == feeds.WEATHER_FEED
    reading = when(
        is_weather, struct(timestamp.alias("weather_at"), "wdir", "wspd", "wtmp")
    )

    def last_weather_reading(time_order: Column) -> Column:
        # On timestamp ties, sort weather lines first, in reverse so `last` picks the lowest line_no.
        order_by = [time_order, is_weather.desc(), desc("line_no")]
        window = Window.partitionBy(*STATION_PULL_KEY).orderBy(*order_by)
        return last(reading, True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    gap_before = timestamp - col("earlier.weather_at")
    gap_after = col("later.weather_at") - timestamp
    nearest = when(gap_before <= least(gap_after, lit(tolerance)), col("earlier")).when(
        gap_after <= lit(tolerance), col("later")
    )
    return (
        feeds.filter_valid_lines(feeds.parse_lines(responses))
        .withColumns(
            {
                "earlier": last_weather_reading(timestamp.asc()),
                "later": last_weather_reading(timestamp.desc()),
            }
        )
        .filter(~is_weather)
        .withColumn("partner", nearest)
        .select(*STATION_PULL_KEY, "line_no", "timestamp", "wvht", "swh", "partner.*")
    )


def audit_forecast_documents(parsed: DataFrame) -> DataFrame:
    """Report each parsed forecast response's validation status and, if valid, its completeness."""
    metrics = {
        "hour_count": F.size("hours").cast("long"),
        "first_hour": array_min("hours"),
        "last_hour": array_max("hours"),
        "absent_variables": sum(isnull(name).cast("long") for name in VARIABLES),
        "null_values": sum(
            coalesce(array_size(F.filter(name, isnull)), lit(0)).cast("long")
            for name in VARIABLES
        ),
    }
    is_valid = col("verdict") == "ok"
    return parsed.select(
        *POINT_PULL_KEY,
        "verdict",
        *(when(is_valid, metric).alias(name) for name, metric in metrics.items()),
    )


def summarise_fetch_runs(
    feed_responses: DataFrame, forecast_responses: DataFrame
) -> DataFrame:
    """Count responses per service, failures, redeliveries and body bytes for each fetch run."""

    def deduplicate_responses(df: DataFrame, keys: Iterable[str]) -> DataFrame:
        # Rows with the same key are duplicates, so group on body size to avoid shuffling bodies.
        size = coalesce(octet_length("body"), lit(0)).alias("size")
        return df.groupBy(*keys, "run_id", "http_status", size).agg(
            count("*").alias("copies")
        )

    responses = union_tagged(
        "service",
        {
            "feed": deduplicate_responses(feed_responses, feeds.RESPONSE_KEY),
            "forecast": deduplicate_responses(forecast_responses, POINT_PULL_KEY),
        },
    )
    return responses.groupBy("run_id").agg(
        count_if(col("service") == "feed").alias("feed_responses"),
        count_if(col("service") == "forecast").alias("forecast_responses"),
        count_if(~col("http_status").eqNullSafe(200)).alias("failed"),
        F.sum(col("copies") - 1).alias("redelivered"),
        F.sum("size").alias("body_bytes"),
        F.min("pulled_at").alias("first_pull"),
        F.max("pulled_at").alias("last_pull"),
    )


def compute_load_counts(snapshots: Iterable[Snapshots]) -> DataFrame:
    """Count loadable files and rows per file and per source, always including a grand total."""
    files = union_tagged(
        "source", {source.series.name: source.files for source in snapshots}
    )
    loadable = files.filter(col("status") == "ok")
    counts = [
        count("*").alias("files"),
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
    ]
    return union_tagged(
        "scope",
        {
            "file": loadable.select(
                "source", "file_path", lit(1).alias("files"), "row_count"
            ),
            "source": loadable.groupBy("source").agg(*counts),
            "total": loadable.agg(*counts),
        },
    )


def preview_snapshots(snapshots: Iterable[Snapshots], num_rows: int = 5) -> DataFrame:
    """Return the main wave columns for the first `num_rows` records of each loadable file."""

    def preview(source: Snapshots) -> DataFrame:
        first_rows = source.rows.filter(col("_row_no") <= num_rows)
        selected = first_rows.select(
            "file_path", "_row_no", *_PREVIEW_SOURCES[source.series]
        )
        return selected.toDF("file_path", "row_no", *_PREVIEW_COLUMNS)

    return union_tagged(
        "source", {source.series.name: preview(source) for source in snapshots}
    )
