"""Tests for the generic operators, checked against brute-force reference results."""

import itertools
import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spindrift.operators import joins, ordered
from spindrift.operators.components import connected_components
from spindrift.operators.latest import keep_latest, merge_changes
from spindrift.operators.nearby import join_within_radius
from spindrift.operators.quantiles import exact_quantiles
from spindrift.operators.runs import Runs
from spindrift.operators.shape import SchemaMismatch, conform_to_schema, validate_schema
from spindrift.schemas import DOUBLE, STRING, UTC_TIME, struct_type
from tests.plans import explain
from tests.rows import at, values


@pytest.fixture(scope="module")
def series():
    """Return (key, time, value) rows with a skewed key, multi-week gaps and a single-row key."""
    rng = random.Random(3)
    rows = [("lone", at("2024-01-01"), 1)]
    for key, count in {"busy": 400, "quiet": 25}.items():
        timestamp, value = at("2023-12-25"), 0
        for _ in range(count):
            timestamp += timedelta(hours=rng.choice([6, 6, 6, 12, 24, 24, 500]))
            value = rng.choice([None, 0, 1, 2]) if rng.random() < 0.15 else value
            rows.append((key, timestamp, value))
    return rows


def make_time_series_df(spark, rows):
    return spark.createDataFrame(rows, "key string, time timestamp_ntz, value long")


def aggregate_non_null(agg_func, rows):
    non_null_values = [value for _, _, value in rows if value is not None]
    return agg_func(non_null_values) if non_null_values else None


def test_running_aggregates_span_chunk_boundaries(spark, series):
    value = col("value")
    actual = ordered.with_running_aggregates(
        make_time_series_df(spark, series),
        ["key"],
        ["time"],
        ordered.week_chunks("time"),
        before={
            "sum": ordered.total(value),
            "previous": ordered.max_aggregate(col("time")),
        },
        after={"least": ordered.min_aggregate(value)},
        overall={"all": ordered.total(value)},
    ).collect()

    assert len(actual) == len(series)
    for row in actual:
        key_rows = [other for other in series if other[0] == row.key]
        preceding_rows = [other for other in key_rows if other[1] < row.time]
        assert row.sum == aggregate_non_null(sum, preceding_rows)
        assert row.previous == (preceding_rows[-1][1] if preceding_rows else None)
        assert row.least == aggregate_non_null(
            min, [other for other in key_rows if other[1] > row.time]
        )
        assert row.all == aggregate_non_null(sum, key_rows)


@pytest.mark.parametrize("closed", ["left", "right", "both"])
def test_rolling_aggregates_handle_duplicate_timestamps(spark, series, closed):
    duration = timedelta(hours=24)
    rows = series + series[::7]
    aggregates = {
        "sum": ordered.total(col("value")),
        "top": ordered.max_aggregate(col("value")),
    }
    actual = ordered.with_rolling_aggregates(
        make_time_series_df(spark, rows), ["key"], "time", duration, aggregates, closed
    ).collect()

    assert len(actual) == len(rows)
    for row in actual:
        excluded_bound = {"left": row.time, "right": row.time - duration, "both": None}[
            closed
        ]
        window_rows = [
            other
            for other in rows
            if other[0] == row.key and row.time - duration <= other[1] <= row.time
            if other[1] != excluded_bound
        ]
        assert (row.sum, row.top) == (
            aggregate_non_null(sum, window_rows),
            aggregate_non_null(max, window_rows),
        )


def group_equal_value_runs(series):
    return [
        list(run) for _, run in itertools.groupby(series, lambda row: (row[0], row[2]))
    ]


EQUAL_VALUE_RUNS = Runs(
    ["key"], "time", lambda a, b: a["value"].eqNullSafe(b["value"]), ["value"]
)


def test_runs_are_merged_across_chunks(spark, series):
    runs = group_equal_value_runs(series)
    assert max(run[-1][1] - run[0][1] for run in runs) > timedelta(weeks=4)
    expected = set()
    for run, next_run in itertools.zip_longest(runs, runs[1:]):
        key, start, value = run[0]
        next_start = next_run[0][1] if next_run and next_run[0][0] == key else None
        expected.add(
            (
                key,
                start,
                run[-1][1],
                len(run),
                next_start,
                aggregate_non_null(sum, run),
                value,
            )
        )

    actual_df = EQUAL_VALUE_RUNS.summarise(
        make_time_series_df(spark, series), {"sum": ordered.total(col("value"))}
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


def test_run_members_are_filtered_by_min_run_length(spark, series):
    expected = [
        row for run in group_equal_value_runs(series) if len(run) >= 9 for row in run
    ]
    assert values(
        EQUAL_VALUE_RUNS.members(make_time_series_df(spark, series), 9)
    ) == sorted(expected)


def test_row_index_is_contiguous_across_partitions(spark, uncoalesced):
    df = spark.range(1000).select((col("id") * 7919 % 1000).alias("value"))
    indexed_df, count = ordered.with_row_index(df, ["value"], "position")
    assert indexed_df.rdd.getNumPartitions() > 1
    assert (count, values(indexed_df)) == (1000, [(i, i) for i in range(1000)])


def test_quantiles_are_exact(spark):
    rng = random.Random(5)
    groups = {
        "spread": [rng.gauss(0, 50) for _ in range(500)],
        "repeats": [rng.choice([0.0, 1.1, 1.1, 1.1001, 1e9]) for _ in range(64)],
        "lone": [-2.5],
    }
    rows = [(key, value) for key in groups for value in [*groups[key], None]]
    probabilities = {"least": 0.0, "median": 0.5, "p99": 0.99, "greatest": 1.0}
    actual_df = exact_quantiles(
        spark.createDataFrame(rows, ["key", "value"]), ["key"], "value", probabilities
    )
    assert {key: quantiles for key, *quantiles in actual_df.collect()} == {
        key: pytest.approx(
            np.quantile(groups[key], list(probabilities.values())).tolist(), rel=1e-12
        )
        for key in groups
    }


def test_radius_join_matches_across_poles_and_antimeridian(spark):
    rng = random.Random(9)
    points = [(rng.uniform(87, 90), rng.uniform(-180, 180)) for _ in range(60)]
    points += [
        (rng.uniform(-2, 2), (rng.uniform(358, 362) % 360) - 180) for _ in range(60)
    ]

    def great_circle_km(a, b):
        (lat_a, lon_a), (lat_b, lon_b) = np.radians([a, b])
        cosine_term = np.cos(lat_a) * np.cos(lat_b) * np.cos(lon_a - lon_b)
        return 6371 * math.acos(min(np.sin(lat_a) * np.sin(lat_b) + cosine_term, 1))

    points_df = spark.createDataFrame([(i, *point) for i, point in enumerate(points)])
    join_inputs = (points_df.toDF(name, "latitude", "longitude") for name in "ab")
    all_pairs = itertools.product(range(len(points)), repeat=2)
    expected = [
        (a, b) for a, b in all_pairs if great_circle_km(points[a], points[b]) <= 150
    ]
    assert values(join_within_radius(*join_inputs, 150), "a", "b") == expected


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    edges = (
        [(i, i + 1) for i in range(299)]
        + [(300, i) for i in range(300, 400)]
        + [(5, 4)]
    )
    nodes_df = spark.range(403).toDF("node")
    labelled_df = connected_components(
        nodes_df, spark.createDataFrame(edges, ["a", "b"])
    )
    components_df = labelled_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    singletons = [(node, node, 1) for node in (400, 401, 402)]
    assert values(components_df.drop("component")) == [
        (0, 299, 300),
        (300, 399, 100),
        *singletons,
    ]


def test_keep_latest_returns_entire_latest_row_per_key(spark):
    rows = [
        ("a", 1, 5),
        ("a", 2, None),
        ("a", 2, None),
        (None, 1, 6),
        (None, 3, 7),
        ("A", 0, 8),
    ]
    latest_df = keep_latest(
        spark.createDataFrame(rows, ["key", "load", "value"]), ["key"], ["load"]
    )
    assert values(latest_df, "key", "value") == [(None, 7), ("A", 8), ("a", None)]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_merge_outcomes(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    target_df = spark.createDataFrame(
        [(None, None), (1, 1), (2, 2)], "key long, value long"
    )
    changes_df = spark.createDataFrame(
        [(None, None), (1, None), (3, None)], target_df.schema
    )
    assert values(merge_changes(target_df, changes_df, ["key"], ["value"])) == [
        (None, None, "unchanged"),
        (1, None, "updated"),
        (2, 2, "untouched"),
        (3, None, "inserted"),
    ]


def test_anti_join_excludes_existing_keys(spark):
    assert values(
        joins.anti_join_known(spark.range(3, 7), spark.range(5), ["id"]), "id"
    ) == [5, 6]


@pytest.mark.parametrize(
    ("size", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_count_threshold(spark, monkeypatch, size, join):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    joined_df = spark.range(100).join(
        joins.materialize_with_join_hint(spark.range(size)), "id"
    )
    assert join in explain(joined_df)
    assert joined_df.count() == size


def test_conform_to_schema_renames_adds_and_drops_columns(spark):
    df = spark.sql(
        "SELECT 1 AS extra, double('NaN') AS SwH, 270 AS MWD,"
        " TIMESTAMP '2024-01-02 11:00:00Z' AS timestamp"
    )
    schema = struct_type(timestamp=UTC_TIME, mwd=DOUBLE, swh=DOUBLE, swd=STRING)
    conformed_df = conform_to_schema(df, schema)
    validate_schema(conformed_df, schema, "conformed")
    assert values(conformed_df) == [(at("2024-01-02 11:00"), 270.0, None, None)]
    with pytest.raises(
        SchemaMismatch, match="timestamp is timestamp, not timestamp_ntz.*absent"
    ):
        validate_schema(df, schema, "unconformed")
