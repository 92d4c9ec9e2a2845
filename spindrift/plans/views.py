"""Publish the models as catalog views that can be queried without this library.

The views are plain SQL over the raw tables' data files and commit markers, which Spark lists again
for every query. Committed loads are visible immediately, and uncommitted ones never are. Each query
recomputes staging for the rows it needs; `plans.build` materialises the same models for heavy use.
"""

from __future__ import annotations

from spindrift.functions.compass import COMPASS_POINTS, SECTOR_DEGREES
from spindrift.functions.time import DEFAULT_ZONE, utc_now
from spindrift.functions.units import FEET_PER_METRE
from spindrift.models import marts
from spindrift.operators.ranges import move_to_front
from spindrift.operators.shape import empty_dataframe
from spindrift.plans.load import raw_table
from spindrift.schemas import (
    ALL_SERIES,
    FORECASTS,
    OBSERVATIONS,
    STATIONS_SCHEMA,
    STATIONS_TABLE,
    Series,
)
from spindrift.storage.folders import Folder
from spindrift.storage.tables import Table
from spindrift.storage.warehouse import Warehouse

# Holds a zero-row Parquet file so that Spark can infer the schema of a table that is still empty.
_SCHEMA_FOLDER = "columns"


def publish_persistent_views(
    warehouse: Warehouse, database: str, zone: str = DEFAULT_ZONE
) -> str:
    """Create or replace views of the stations, the raw tables and all six models in `database`.

    The views last as long as the session's catalog. The DDL is also saved as a script in the
    warehouse, to run with `spark-sql -i` when using an in-memory catalog. Returns the script path.
    """
    warehouse.stations().create(STATIONS_SCHEMA)
    tables = {series.raw_table: raw_table(warehouse, series) for series in ALL_SERIES}
    tables[STATIONS_TABLE] = warehouse.stations()
    for table in tables.values():
        table.announce()
        if not table.folder.exists(f"{_SCHEMA_FOLDER}/_SUCCESS"):
            empty_df = empty_dataframe(warehouse.spark, table.schema())
            empty_df.write.parquet(f"{table.path}/{_SCHEMA_FOLDER}", "append")

    script_folder = Folder(warehouse.spark, warehouse.location("views"))
    quoted_db = f"`{database}`"
    views = {name: _committed_rows_sql(table) for name, table in tables.items()}
    views |= {
        series.staging_model: _staging_sql(series, quoted_db) for series in ALL_SERIES
    }
    views |= _marts_sql(quoted_db, zone)
    statements = [
        f"CREATE DATABASE IF NOT EXISTS {quoted_db} LOCATION {_quote_sql_string(script_folder.qualified())}",
        *(
            f"CREATE OR REPLACE VIEW {quoted_db}.{name} AS {query}"
            for name, query in views.items()
        ),
    ]
    for statement in statements:
        warehouse.spark.sql(statement)
    script_name = f"{utc_now():%Y%m%dT%H%M%S%fZ}.sql"
    script_folder.write_text(
        script_name, "".join(f"{statement};\n\n" for statement in statements)
    )
    return f"{script_folder.path}/{script_name}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _committed_rows_sql(table: Table) -> str:
    folder_glob = "write=*/period=*" if table.time_column else "write=*"
    commit_markers = f"text.`{Folder(table.spark, table.announcements).qualified()}`"
    # Evaluated for every row, so take a suffix of the path instead of matching a regex.
    path_suffix = (
        f"substring_index(_metadata.file_path, '/', -{folder_glob.count('/') + 2})"
    )
    return f"""
        SELECT {", ".join(table.schema().names)}
        FROM parquet.`{table.folder.qualified()}/{{{_SCHEMA_FOLDER},{folder_glob}}}/*.parquet`
        WHERE substring_index({path_suffix}, '/', 1) IN (
            SELECT value FROM {commit_markers}
            WHERE value >= (
                SELECT coalesce(max(value), '') FROM {commit_markers} WHERE value LIKE '%-whole'))"""


def _staging_sql(series: Series, quoted_db: str) -> str:
    # Spark sorts fastest when the first column has few ties, unlike station ID or latitude.
    key = move_to_front(series.event_time, series.key)
    return f"""
        SELECT {", ".join(series.key + series.values)}
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY {", ".join(key)}
                ORDER BY _loaded_at DESC, _row_no DESC) AS place
            FROM {quoted_db}.{series.raw_table})
        WHERE place = 1"""


def _marts_sql(quoted_db: str, zone: str) -> dict[str, str]:
    def time_sql(name: str) -> str:
        return f"{name}, convert_timezone('UTC', {_quote_sql_string(zone)}, {name}) AS {name}_local"

    def height_sql(name: str, source: str) -> str:
        return f"{source} AS {name}_m, round({source} * {FEET_PER_METRE}D * 10) / 10 AS {name}_ft"

    def direction_sql(name: str, source: str) -> str:
        conditions = (
            f"{source} < {(i + 0.5) * SECTOR_DEGREES}D"
            for i in range(len(COMPASS_POINTS))
        )
        cases = " ".join(
            f"WHEN {condition} THEN '{label}'"
            for condition, label in zip(conditions, COMPASS_POINTS)
        )
        label = f"CASE {cases} WHEN {source} IS NOT NULL THEN 'N' END"
        return f"{source} AS {name}_deg, {label} AS {name}_compass"

    def hour_floor_sql(time_col: str) -> str:
        return f"(CAST(CAST({time_col} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({time_col})))"

    aliased_cols = ", ".join(
        f"{measure} AS {name}" for measure, name in marts.CONDITION_COLUMN_MAP.items()
    )
    return {
        marts.METRIC_CONDITIONS_MART: f"""
            SELECT station_id, timestamp, {aliased_cols} FROM {quoted_db}.{OBSERVATIONS.staging_model}""",
        marts.CONDITIONS_MART: f"""
            SELECT station_id, {time_sql("timestamp")}, {height_sql("wave_height", "wave_height_m")},
                {height_sql("swell_height", "swell_height_m")}, swell_period_s,
                swell_direction_compass, avg_period_s,
                {height_sql("wind_wave_height", "wind_wave_height_m")}, wind_wave_period_s,
                wind_wave_direction_compass, steepness,
                {direction_sql("wave_direction", "wave_direction_deg")}, wind_speed_ms,
                {direction_sql("wind_direction", "wind_direction_deg")}, water_temp_c,
                round((water_temp_c * 9 / 5 + 32) * 10) / 10 AS water_temp_f
            FROM {quoted_db}.{marts.METRIC_CONDITIONS_MART}""",
        marts.FORECAST_MART: f"""
            SELECT latitude, longitude, {time_sql("forecast_issued_at")}, {time_sql("valid_time")},
                ({hour_floor_sql("valid_time")} - {hour_floor_sql("forecast_issued_at")})
                    DIV INTERVAL '1' HOUR AS lead_time_hours,
                {height_sql("wave_height", "wave_height")},
                {height_sql("swell_height", "swell_wave_height")},
                swell_wave_period AS swell_period_s, wave_period AS avg_period_s,
                {direction_sql("wave_direction", "wave_direction")},
                {direction_sql("swell_direction", "swell_wave_direction")},
                {height_sql("wind_wave_height", "wind_wave_height")},
                wind_wave_period AS wind_wave_period_s,
                {direction_sql("wind_wave_direction", "wind_wave_direction")}
            FROM {quoted_db}.{FORECASTS.staging_model}""",
        # With `=`, Spark would add null filters to the raw scans, and a query of this view and
        # another would stage each raw table twice. Null join keys are still excluded.
        marts.ACCURACY_MART: f"""
            SELECT /*+ MERGE(f) */ o.station_id, o.timestamp AS observed_at,
                f.valid_time, f.forecast_issued_at, f.lead_time_hours,
                f.wave_height_m AS forecast_wave_height_m,
                o.wave_height_m AS observed_wave_height_m,
                o.wave_height_m - f.wave_height_m AS wave_height_error_m,
                abs(o.wave_height_m - f.wave_height_m) AS wave_height_abs_error_m,
                f.swell_height_m AS forecast_swell_height_m,
                o.swell_height_m AS observed_swell_height_m,
                o.swell_height_m - f.swell_height_m AS swell_height_error_m
            FROM {quoted_db}.{marts.METRIC_CONDITIONS_MART} o
            JOIN {quoted_db}.{STATIONS_TABLE} s ON s.station_id <=> o.station_id
            JOIN {quoted_db}.{marts.FORECAST_MART} f
                ON f.valid_time <=> {hour_floor_sql("o.timestamp")}
                AND f.latitude <=> s.latitude AND f.longitude <=> s.longitude
            WHERE s.station_id IS NOT NULL AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL
                AND (f.valid_time IS NOT NULL OR o.timestamp IS NOT NULL)""",
    }
