"""Tests for the query plan properties that determine scalability on a large cluster."""

import re

import pytest
from pyspark.sql.functions import col, lit

from spindrift.analysis import conditions
from spindrift.functions.time import MINUTE, time_literal
from spindrift.models import queries as models
from spindrift.schemas import OBSERVATIONS
from spindrift.sources import documents, feeds
from spindrift.sources.dataset import Dataset
from spindrift.sources.snapshots import landed_snapshots
from tests.plans import explain
from tests.rows import at


def test_staging_partially_deduplicates_before_single_shuffle(spark, mixed_dir):
    plan = explain(models.stage_forecasts(spark, mixed_dir))
    _, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* 1, Partial", before_shuffle)


def test_predicate_pushdown_applies_to_keys_but_not_values(spark, mixed_dir):
    mart_df = models.conditions_mart(spark, mixed_dir)
    filtered_df = mart_df.filter("station_id = 'TWIN1' AND wave_height_m > 2").select(
        "wave_height_ft"
    )
    plan = explain(filtered_df, "formatted")
    [pushed_filters], [read_schema] = re.findall(
        "PushedFilters: (.*)", plan
    ), re.findall("ReadSchema: (.*)", plan)
    assert (
        "EqualTo(station_id,TWIN1)" in pushed_filters and "wvht" not in pushed_filters
    )
    assert (
        re.findall(r"(\w+):", read_schema)
        == "station_id timestamp wvht _loaded_at _row_no".split()
    )


def test_feeds_are_deduplicated_validated_and_merged_in_one_shuffle(spark, mixed_dir):
    lines_df = feeds.parse_lines(Dataset(spark, mixed_dir).feeds)
    for result_df in (
        feeds.build_snapshot_rows(feeds.match_pulls(lines_df)),
        feeds.filter_valid_lines(lines_df),
    ):
        assert explain(result_df).count("Exchange") == 1


def test_listing_landed_files_prunes_measure_columns(spark, mixed_dir):
    landed_df = Dataset(spark, mixed_dir).landed(OBSERVATIONS)
    plan = explain(landed_snapshots(OBSERVATIONS, landed_df).files, "formatted")
    assert "records:array<struct<timestamp:timestamp>>" in plan


def test_document_json_is_parsed_once(spark, mixed_dir):
    parsed_df = documents.parse_documents(Dataset(spark, mixed_dir).documents)
    assert explain(documents.explode_forecast_hours(parsed_df)).count("from_json") == 1


@pytest.mark.parametrize("report", [conditions.rolling_day, conditions.hourly_gap_fill])
def test_single_station_history_does_not_skew_partitions(spark, uncoalesced, report):
    history_df = spark.range(50_000).select(
        lit("busy").alias("station_id"),
        (time_literal(at("2020-01-01")) + col("id") * lit(30 * MINUTE)).alias(
            "timestamp"
        ),
        lit(1.0).alias("wvht"),
    )
    partition_sizes = (
        report(history_df)
        .rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)])
        .collect()
    )
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
