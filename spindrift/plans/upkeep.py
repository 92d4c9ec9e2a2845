"""Table maintenance: apply late data and corrections incrementally, without a full rebuild.

Each job reads and rewrites only the affected partitions and commits them in one atomic write.
An interrupted job therefore leaves either the old or the new table, and reruns are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from spindrift.models import marts
from spindrift.models.staging import stage, drop_null_keys
from spindrift.operators.checks import fingerprint, row_hash
from spindrift.operators.joins import join_null_safe, prefilter_by_keys
from spindrift.operators.latest import keep_latest, merge_changes, upsert_rows
from spindrift.operators.ordered import with_running_aggregates, total, week_chunks
from spindrift.operators.runs import Runs
from spindrift.schemas import (
    LOAD_ORDER,
    MEASURES,
    OBSERVATIONS,
    PAIR_KEY,
    POINT_KEY,
    Series,
)
from spindrift.session import checkpoint, map_concurrently
from spindrift.storage.tables import Period, Table, VersionedTable


class CompactionMismatchError(Exception):
    """Raised when a compacted table and its source produce different staged rows."""


def upsert(table: VersionedTable, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert `changes` into `table` by `key`, and return the updated table.

    The table must be partitioned by a time column in `key`. The result has an `outcome` column,
    absent from later reads, with each row's merge result: `inserted`, `updated`, `unchanged` or
    `untouched`.
    """
    changes = checkpoint(changes)
    affected_periods = table.periods_of(changes)
    existing = table.read(affected_periods)
    value_cols = [name for name in changes.columns if name not in key]
    merged = merge_changes(existing, changes, key, value_cols, table.time_column)
    rewritten = table.replace_with_remark(
        merged.select(*existing.columns, "outcome"), "outcome"
    )
    unaffected = table.read(table.partitions().keys() - affected_periods)
    return rewritten.unionByName(unaffected, allowMissingColumns=True).fillna(
        {"outcome": "untouched"}
    )


def backfill_conditions(table: VersionedTable, observations: DataFrame) -> list[Period]:
    """Upsert corrected or new observations into a stored metric conditions table.

    Returns the periods that were rewritten; other stations' rows in them are preserved.
    """
    changes = checkpoint(
        marts.build_metric_conditions(drop_null_keys(OBSERVATIONS, observations))
    )
    affected_periods = table.periods_of(changes)
    merged = upsert_rows(
        table.read(affected_periods), changes, OBSERVATIONS.key, "timestamp"
    )
    table.replace_periods(merged, rebalance=False)
    return affected_periods


def refresh_accuracy(
    table: VersionedTable,
    forecast_mart: DataFrame | Table,
    observations: DataFrame,
    stations: DataFrame,
) -> DataFrame:
    """Apply corrected or late observations to a stored accuracy mart, and return the changes.

    The result has one row per `inserted` or `updated` pair, with its old and new errors.
    If `forecast_mart` is a table, only partitions containing an observation's hour are read.
    """
    observed = checkpoint(
        marts.build_metric_conditions(observations).select(
            *marts.OBSERVED_HEIGHT_COLUMNS
        )
    )
    timestamps = observed.select(col("timestamp").alias(table.time_column))
    periods = table.periods_of(timestamps)
    if isinstance(forecast_mart, Table):
        forecast_mart = forecast_mart.read(forecast_mart.periods_of(timestamps))
    forecasts = forecast_mart.filter(table.falls_in(periods))
    existing_pairs = table.read(periods)

    # Snapshots overlap, so most observations match what is stored and can skip the forecast join.
    to_refresh = checkpoint(
        _find_observations_to_refresh(observed, forecasts, existing_pairs, stations)
    )
    keys = to_refresh.select("station_id", col("observed_at").alias("timestamp"))
    pending = observed.join(keys.hint("merge"), keys.columns, "left_semi")
    valid_date = col("valid_time").cast("date")
    new_pairs = marts.build_accuracy(
        prefilter_by_keys(forecasts, to_refresh, [*POINT_KEY, valid_date]),
        pending,
        stations,
    )

    readings = struct("observed_wave_height_m", "observed_swell_height_m")
    old_pairs = prefilter_by_keys(
        existing_pairs, to_refresh, ["station_id", valid_date]
    ).select(
        *PAIR_KEY,
        readings.alias("old_readings"),
        col("wave_height_error_m").alias("old_wave_error_m"),
        col("swell_height_error_m").alias("old_swell_error_m"),
    )
    joined = join_null_safe(new_pairs, old_pairs.hint("merge"), PAIR_KEY, "left")
    changed = checkpoint(joined.filter(~readings.eqNullSafe(col("old_readings"))))

    affected_periods = table.periods_of(changed)
    if affected_periods:
        merged = upsert_rows(
            table.read(affected_periods), changed, PAIR_KEY, "observed_at"
        )
        table.replace_periods(merged, rebalance=False)
    return changed.select(
        *PAIR_KEY,
        when(col("old_readings").isNull(), "inserted")
        .otherwise("updated")
        .alias("outcome"),
        "old_wave_error_m",
        col("wave_height_error_m").alias("new_wave_error_m"),
        "old_swell_error_m",
        col("swell_height_error_m").alias("new_swell_error_m"),
    )


def _find_observations_to_refresh(
    observed: DataFrame,
    forecasts: DataFrame,
    existing_pairs: DataFrame,
    stations: DataFrame,
) -> DataFrame:
    """Find observations whose readings or expected forecast issues differ from `existing_pairs`.

    Each row includes the forecast point and valid time. Issues are compared by count and checksum.
    """
    checksum = bit_xor(xxhash64("forecast_issued_at"))
    issue_aggs = count("*").alias("issues"), checksum.alias("checksum")
    expected = marts.join_by_hour(
        forecasts.groupBy(*POINT_KEY, "valid_time").agg(*issue_aggs), observed, stations
    )
    readings = (col(f"observed_{name}").alias(name) for name in marts.HEIGHT_COLUMNS)
    actual = existing_pairs.groupBy("station_id", "observed_at", *readings).agg(
        *issue_aggs
    )
    mismatched = join_null_safe(
        expected, actual.hint("merge"), actual.columns, "left_anti"
    )
    return mismatched.select("station_id", "observed_at", *POINT_KEY, "valid_time")


def compact(series: Series, raw: DataFrame, target: Table) -> DataFrame:
    """Overwrite `target` with the latest row per key in `raw`, and return those rows.

    The target may be the table that `raw` was read from. The write is committed only after it has
    been read back and verified to produce the same staged rows as `raw`.
    """

    def compute_staged_fingerprint(df: DataFrame) -> str:
        # Staging keeps or drops whole rows, so only a hash of the values has to be shuffled.
        hashed = df.withColumn("_values", row_hash(series.values))
        return fingerprint(stage(replace(series, values=("_values",)), hashed))

    def verify(written: DataFrame) -> None:
        before, after = map_concurrently(
            raw.sparkSession, compute_staged_fingerprint, (raw, written)
        )
        if before != after:
            raise CompactionMismatchError(
                f"{target.path} would stage to {after} instead of {before}"
            )

    latest = keep_latest(raw, series.key, LOAD_ORDER, target.time_column)
    return target.replace(
        latest, rebalance=target.time_column not in series.key, check=verify
    )


def build_observation_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each observation, with validity ranges based on load time.

    Consecutive loads with identical measures form one version; reverting to earlier values
    starts a new one. The latest version of an observation matches its staged row.
    """
    key = OBSERVATIONS.key
    loads = keep_latest(
        drop_null_keys(OBSERVATIONS, raw), [*key, "_loaded_at"], ["_row_no"]
    )
    unchanged_runs = Runs(
        key, "_loaded_at", lambda a, b: a["measures"] == b["measures"], ["measures"]
    )
    versions = checkpoint(
        unchanged_runs.summarise(loads.withColumn("measures", struct(*MEASURES)))
    )
    numbered = with_running_aggregates(
        versions,
        key,
        ["run_start"],
        week_chunks("run_start"),
        before={"earlier": total(lit(1))},
    )
    return numbered.select(
        *key,
        (coalesce("earlier", lit(0)) + 1).alias("version_no"),
        col("run_start").alias("known_from"),
        col("next_run_start").alias("known_until"),
        col("run_length").alias("loads"),
        "measures.*",
    )
