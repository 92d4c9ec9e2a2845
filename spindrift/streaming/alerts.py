"""Sessionize high-wave observations into alerts for each station.

A trigger is an observation for which any load reported high waves; a later correction does not
retract an alert. An alert is a session of triggers, so a late-arriving trigger can extend an alert
or merge two.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sequence

from spindrift.models.staging import drop_null_keys
from spindrift.operators.joins import materialize_with_join_hint
from spindrift.operators.ordered import max_aggregate
from spindrift.operators.runs import Runs
from spindrift.schemas import OBSERVATIONS
from spindrift.session import checkpoint
from spindrift.sources.arrivals import StreamSource
from spindrift.storage.warehouse import Warehouse
from spindrift.streaming.job import StreamJob, find_newer_rows


def sessionize_triggers(triggers_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Group deduplicated triggers into alerts, starting a new one when a gap exceeds `max_gap`."""

    def is_within_gap(previous: Column, current: Column) -> Column:
        return current["timestamp"] - previous["timestamp"] <= lit(max_gap)

    sessions = Runs(["station_id"], "timestamp", is_within_gap)
    return sessions.summarise(
        triggers_df, {"peak_m": max_aggregate(col("wvht"))}
    ).select(
        "station_id",
        col("run_start").alias("started_at"),
        col("run_end").alias("ended_at"),
        col("run_length").alias("trigger_count"),
        "peak_m",
    )


def high_wave_alerts(
    warehouse: Warehouse,
    raw: StreamSource,
    threshold_m: float = 2.5,
    max_gap: timedelta = timedelta(hours=3),
) -> StreamJob:
    """Build a job that maintains open and closed alerts from a stream of raw observations.

    For each station, only alerts within `max_gap` of the new triggers' time range are recomputed,
    and only the partitions in which those alerts end are rewritten.
    """

    def filter_high_waves(df: DataFrame) -> DataFrame:
        valid_df = drop_null_keys(OBSERVATIONS, df).select(*OBSERVATIONS.key, "wvht")
        return valid_df.filter(col("wvht") >= threshold_m)

    source = raw.transform(filter_high_waves)
    triggers = warehouse.versioned("high_wave_triggers", "timestamp")
    triggers.create(source.schema)
    alerts = warehouse.versioned("high_wave_alerts", "ended_at")
    alerts.create(sessionize_triggers(triggers.read([]), max_gap).schema)

    def get_time_ranges(df: DataFrame) -> DataFrame:
        bounds = F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
        return materialize_with_join_hint(df.groupBy("station_id").agg(*bounds))

    def process_batch(batch_df: DataFrame) -> None:
        changes = find_newer_rows(triggers, batch_df, OBSERVATIONS.key, ["wvht"])
        if not changes.periods:
            return
        changed_keys_df = changes.rows.select(*OBSERVATIONS.key)
        gap = lit(max_gap)
        lookback_start = min(changes.periods) - timedelta(days=max_gap.days + 1)
        candidates_df = alerts.read(alerts.periods_from(lookback_start)).join(
            get_time_ranges(changed_keys_df), "station_id"
        )
        candidates_df = candidates_df.filter(col("ended_at") + gap >= col("first"))
        stale_df = materialize_with_join_hint(
            candidates_df.filter(col("started_at") - gap <= col("last"))
        )

        stale_bounds_df = stale_df.select(
            "station_id", explode(array("started_at", "ended_at"))
        )
        ranges_df = get_time_ranges(changed_keys_df.union(stale_bounds_df))
        days = explode(sequence(col("first").cast("date"), col("last").cast("date")))
        triggers_df = changes.applied(
            triggers.periods_of(ranges_df.select(days.alias("timestamp")))
        )
        in_range_df = triggers_df.join(ranges_df, "station_id").filter(
            "timestamp BETWEEN `first` AND `last`"
        )
        recomputed_df = checkpoint(
            sessionize_triggers(in_range_df.drop("first", "last"), max_gap)
        )

        periods = alerts.periods_of(
            recomputed_df.select("ended_at").union(stale_df.select("ended_at"))
        )
        unchanged_df = alerts.read(periods).join(
            stale_df, ["station_id", "started_at"], "left_anti"
        )
        alerts.replace_periods(
            unchanged_df.unionByName(recomputed_df), also_clear=periods
        )
        changes.commit()

    return StreamJob("high_wave_alerts", source, process_batch, alerts)
