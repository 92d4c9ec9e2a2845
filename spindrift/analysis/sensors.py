"""Station health checks: outages, completeness, data quality flags and load latency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from spindrift.functions.time import HOUR, MINUTE, elapsed, month_start
from spindrift.functions.values import all_present
from spindrift.operators.ordered import (
    NO_AGGREGATES,
    PartialAggregates,
    max_aggregate,
    min_aggregate,
    with_running_aggregates,
    week_chunks,
)
from spindrift.operators.quantiles import exact_quantiles
from spindrift.operators.runs import Runs
from spindrift.operators.shape import union_tagged
from spindrift.schemas import MEASURES, OBSERVATIONS
from spindrift.session import checkpoint


def detect_outages(
    observation_keys: DataFrame, gap_threshold: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Return gaps longer than `gap_threshold`, with the station's most common reporting interval.

    Only complete keys are needed, so the input may be raw rows with duplicates.
    """
    timestamp = col("timestamp")
    gap_minutes = col("gap_minutes")
    distinct_keys = checkpoint(observation_keys.select(*OBSERVATIONS.key).distinct())
    gaps = _add_station_running_aggregates(
        distinct_keys, before={"last_before": max_aggregate(timestamp)}
    ).select(
        "station_id",
        "last_before",
        timestamp.alias("first_after"),
        elapsed(col("last_before"), timestamp, MINUTE).alias("gap_minutes"),
    )
    # Keep one row per outage and group shorter gaps by length, so one pass yields both results.
    outage = when(
        gap_minutes > gap_threshold / MINUTE, struct("last_before", "first_after")
    )
    gap_counts = checkpoint(
        gaps.filter(all_present("last_before"))
        .groupBy("station_id", gap_minutes, outage.alias("outage"))
        .count()
    )
    modal_intervals = (
        gap_counts.groupBy("station_id", gap_minutes)
        .agg(F.sum("count").alias("count"))
        .groupBy("station_id")
        .agg(
            min_by(gap_minutes, struct(-col("count"), gap_minutes)).alias(
                "usual_step_minutes"
            )
        )
    )
    outages = gap_counts.filter(all_present("outage")).select(
        "station_id", "outage.*", gap_minutes
    )
    return outages.join(modal_intervals, "station_id")


def compute_completeness(observations: DataFrame) -> DataFrame:
    """Compute the count, rate and latest time of non-null staged values per station, month and measure."""
    timestamp = col("timestamp")

    def build_completeness_metrics(measure: str) -> Column:
        return struct(
            lit(measure).alias("measure_name"),
            count(measure).alias("filled"),
            F.max(when(isnotnull(measure), timestamp)).alias("last_filled_at"),
        )

    monthly_counts = observations.groupBy(
        "station_id", month_start(timestamp).alias("observed_month")
    ).agg(
        count("*").alias("observations"),
        inline(array(*map(build_completeness_metrics, MEASURES))),
    )
    return monthly_counts.select(
        "station_id",
        "observed_month",
        "measure_name",
        "observations",
        "filled",
        (col("filled") / col("observations")).alias("filled_share"),
        "last_filled_at",
    )


def compute_quality_flags(
    observations: DataFrame,
    spike_window: timedelta = timedelta(hours=2),
    min_stuck_readings: int = 6,
) -> DataFrame:
    """Return one row per staged observation and applicable quality `flag`.

    `bad_bearing`: a direction outside 0 to 360. `spike`: a height more than twice that of both
    adjacent readings, each within `spike_window`. `stuck`: one of at least `min_stuck_readings`
    consecutive readings with the same height, period and direction. Observations with a null
    height are skipped when finding adjacent readings.
    """
    key_cols = OBSERVATIONS.key
    wave_cols = ["wvht", "apd", "mwd"]
    # All three checks filter these rows differently, so checkpoint to run staging only once.
    checkpointed = checkpoint(observations.select(*key_cols, *wave_cols, "wdir"))
    readings = checkpointed.filter(all_present("wvht"))

    reading = struct("timestamp", "wvht")
    with_neighbours = _add_station_running_aggregates(
        readings,
        before={"previous": max_aggregate(reading)},
        after={"next": min_aggregate(reading)},
    )

    def is_spike_relative_to(neighbour_col: str) -> Column:
        neighbour = col(neighbour_col)
        is_within_window = F.abs(neighbour["timestamp"] - col("timestamp")) <= lit(
            spike_window
        )
        return is_within_window & (col("wvht") > 2 * neighbour["wvht"])

    constant_runs = Runs(
        ["station_id"], "timestamp", lambda a, b: a["waves"] == b["waves"], ["waves"]
    )
    has_valid_bearings = col("mwd").between(0, 360) & col("wdir").between(0, 360)
    rows_by_flag = {
        "bad_bearing": checkpointed.filter(~has_valid_bearings),
        "spike": with_neighbours.filter(
            is_spike_relative_to("previous") & is_spike_relative_to("next")
        ),
        "stuck": constant_runs.members(
            readings.withColumn("waves", struct(*wave_cols)), min_stuck_readings
        ),
    }
    return union_tagged("flag", rows_by_flag).select(*key_cols, "flag")


def compute_load_latency(raw_observations: DataFrame) -> DataFrame:
    """Compute first-load latency and the number of out-of-order arrivals per station.

    The input is raw rows with complete keys.
    """
    arrival = col("arrival")
    arrivals = checkpoint(
        raw_observations.groupBy(*OBSERVATIONS.key)
        .agg(F.min("_loaded_at").alias("arrival"))
        .withColumn("delay", elapsed(col("timestamp"), arrival, HOUR))
    )
    station_stats = (
        _add_station_running_aggregates(
            arrivals, after={"first_later_arrival": min_aggregate(arrival)}
        )
        .groupBy("station_id")
        .agg(
            count("*").alias("observations"),
            F.max("delay").alias("max_delay_hours"),
            count_if(col("first_later_arrival") < arrival).alias("out_of_order"),
        )
    )
    medians = exact_quantiles(
        arrivals, ["station_id"], "delay", {"median_delay_hours": 0.5}
    )
    return station_stats.join(medians, "station_id").select(
        "station_id",
        "observations",
        "median_delay_hours",
        "max_delay_hours",
        "out_of_order",
    )


def _add_station_running_aggregates(
    df: DataFrame,
    before: PartialAggregates = NO_AGGREGATES,
    after: PartialAggregates = NO_AGGREGATES,
) -> DataFrame:
    chunks = week_chunks("timestamp")
    return with_running_aggregates(
        df, ["station_id"], ["timestamp"], chunks, before=before, after=after
    )
