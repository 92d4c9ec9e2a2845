"""Tests that large inputs are shuffled once and sorted only in tasks of bounded size."""

import re
import threading

import pytest
from pyspark.sql.functions import col, greatest, lit, nullif, spark_partition_id

from spindrift.analysis import intake
from spindrift.operators import joins, ranges
from spindrift.operators.latest import keep_latest
from spindrift.plans import upkeep, views
from spindrift.schemas import OBSERVATIONS
from spindrift.storage.tables import Table
from tests import rows as made
from tests.plans import explain
from tests.rows import at, feed, make_input_df, make_observation_row, values

# Serialize `explain` calls: jobs write from multiple threads, and it captures output from all of them.
_EXPLAIN_LOCK = threading.Lock()


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the task size limits so sample tables span multiple tasks, as large tables would."""
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(ranges, "TEXT_BYTES_PER_TASK", 100_000)


@pytest.fixture
def written(monkeypatch):
    """Record the shuffle types used by each write, keyed by table name."""
    shuffles_by_table = {}
    original_write = Table._write

    def record_write(table, folder, rows, rebalance=True):
        with _EXPLAIN_LOCK:
            shuffle_types = find_shuffles(explain(rows)) + ["rebalance"] * rebalance
        shuffles_by_table.setdefault(table.path.split("/")[-1], []).append(
            shuffle_types
        )
        original_write(table, folder, rows, rebalance)

    monkeypatch.setattr(Table, "_write", record_write)
    return shuffles_by_table


def find_shuffles(plan):
    return re.findall(r"Exchange (hash|range)partitioning", plan)


def has_sort_before_shuffle(plan):
    """Return whether the plan sorts the output of any scan before shuffling it."""
    return any(
        re.search(r"(?s)Sort \[.*Scan ", stage) for stage in plan.split("Exchange")
    )


def get_max_partition_rows(df):
    return max(values(df.groupBy(spark_partition_id()).count(), "count"))


@pytest.mark.parametrize("size", [5_000, 40_000])
def test_partition_size_stays_bounded_as_table_grows(spark, small_tasks, size):
    assert (
        get_max_partition_rows(
            ranges.apply_range_partitioned(spark.range(size), ["id"], lambda df: df)
        )
        < 1500
    )


def test_only_skewed_keys_are_deduplicated_map_side(spark, small_tasks):
    skewed_df = spark.range(6000).select(greatest("id", lit(3999)).alias("time"), "id")
    latest_df = keep_latest(skewed_df, ["time"], ["id"], "time")
    [map_side_stage] = [
        stage for stage in explain(latest_df).split("Exchange") if "1, Partial" in stage
    ]
    assert re.search("BroadcastHashJoin .* LeftSemi", map_side_stage)
    assert values(latest_df, "id") == list(range(3999, 6000))


def test_range_partitioned_join_matches_standard_join(spark):
    keys = [
        (time, place)
        for time in (1, 2, None)
        for place in (0.0, -0.0, float("nan"), None)
    ]
    rows = [(*key, i) for i, key in enumerate(keys * 2)]
    left_df = spark.createDataFrame(
        [*rows, (3, 1.0, 0)], "time long, place double, a long"
    )
    right_df = spark.createDataFrame(
        [*rows, (1, 0.0, None)], "time long, place double, b long"
    )
    join_keys = ["time", "place"]
    actual_df = ranges.join_range_partitioned(left_df, right_df, join_keys)
    expected_df = left_df.join(right_df, join_keys)
    assert actual_df.columns == expected_df.columns
    assert values(actual_df, "time", "a", "b") == values(expected_df, "time", "a", "b")


@pytest.mark.parametrize(("words", "at_most"), [(1, 5000), (1000, 150)])
def test_bitmap_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, at_most
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", words)
    df = spark.range(5000).select(nullif("id", lit(0)).alias("key"))
    candidate_keys = values(
        joins.prefilter_by_keys(df, df.filter("nvl(key, 0) < 100"), ["key"]), "key"
    )
    assert (
        candidate_keys[:100] == [None, *range(1, 100)]
        and len(candidate_keys) <= at_most
    )


def test_feed_sort_partitions_are_sized_by_text_bytes(spark, small_tasks):
    bodies = {"txt": made.WEATHER_BODY, "spec": made.WAVE_BODY}
    rows = [
        feed(*feed_args, station_id=str(n))
        for n in range(1500)
        for feed_args in bodies.items()
    ]
    merged_df = intake.join_nearest_weather(make_input_df(spark, "buoy_feeds", rows))
    assert find_shuffles(explain(merged_df)) == ["range"]
    assert merged_df.count() == 4500 and get_max_partition_rows(merged_df) < 700


def test_compaction_detects_swapped_column_values(spark, warehouse, monkeypatch):
    raw_df = make_input_df(
        spark, OBSERVATIONS.raw_table, [make_observation_row("2024-01-02", wvht=1.0)]
    )
    swapped_df = raw_df.withColumns({"wvht": col("swh"), "swh": col("wvht")})
    monkeypatch.setattr(upkeep, "keep_latest", lambda *_: swapped_df)
    with pytest.raises(upkeep.CompactionMismatchError):
        upkeep.compact(OBSERVATIONS, raw_df, warehouse.raw(OBSERVATIONS))
