"""Tests for ML models: row selection, skill on held-out data and absence of data leakage."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, lit

from spindrift.learning import heights, nowcast, queries, regimes, steepness
from spindrift.schemas import OBSERVATIONS
from tests.compare import to_pandas
from tests.rows import make_input_df, make_observation_row, values

SPLIT_CUTOFFS_SQL = """
    SELECT station_id,
        make_timestamp((epoch_us(min(timestamp)) + 3 * epoch_us(max(timestamp)) + 3) // 4) AS cut
    FROM raw_buoy_observations GROUP BY station_id
"""
HELD_OUT_PAIRS_SQL = f"""-- uses: current_rows, pairs
    SELECT station_id, observed_at, forecast_issued_at
    FROM scored_pairs JOIN ({SPLIT_CUTOFFS_SQL}) USING (station_id) WHERE observed_at >= cut
"""


def test_nowcast_features_use_past_data_across_blocks(spark):
    heights_by_hour = np.random.default_rng(2).uniform(1, 3, 1500)
    start = np.datetime64("2024-01-01T00:26")
    rows = [
        make_observation_row(str(start + np.timedelta64(hour, "h")), wvht=height)
        for hour, height in enumerate(heights_by_hour)
    ]
    examples_df = nowcast.build_examples(
        make_input_df(spark, OBSERVATIONS.raw_table, rows)
    )
    actual = values(examples_df, "hour_start", "inputs")
    assert len(actual) == len(rows)
    for hour, (_, features) in list(enumerate(actual))[72:]:
        means = [
            heights_by_hour[hour - a : hour - b + 1].mean()
            for a, b in nowcast.LOOKBACKS
        ]
        assert features == pytest.approx(means - heights_by_hour[hour])


def test_saved_height_model_handles_unseen_stations_and_lead_times(spark, warehouse):
    raw_height = 1 + col("id") % 100 / 50
    training_df = spark.range(1000).select(
        lit("known").alias("station_id"),
        lit(0).alias("lead_day"),
        raw_height.alias("raw_m"),
        (2 * raw_height).alias("observed_m"),
    )
    inference_df = spark.createDataFrame(
        [("known", 0, 1.0), ("unknown", 9, 2.0)], training_df.columns[:3]
    )
    for df, expected in ((training_df.limit(0), [1, 2]), (training_df, [2, 4])):
        heights.HeightModel(warehouse).learn_correction(df)
        corrected_df = heights.HeightModel(warehouse).correct(inference_df)
        assert values(corrected_df, "corrected_m") == pytest.approx(expected)


def test_saved_classifier_handles_single_class(spark, tmp_path):
    rows = [
        make_observation_row(
            "2024-01-01",
            steepness="STEEP",
            **dict.fromkeys(steepness.FEATURE_COLUMNS, value),
        )
        for value in (0.0, -99.0, 2.0)
    ]
    labelled_df = steepness.prepare_examples(
        make_input_df(spark, OBSERVATIONS.raw_table, rows)
    )
    steepness.learn(labelled_df).save(str(tmp_path / "model"))
    model = LogisticRegressionModel.load(str(tmp_path / "model"))
    assert (
        values(steepness.predict(model, labelled_df), "predicted_label")
        == ["STEEP"] * 3
    )


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_few_distinct_sea_states_each_get_a_regime(spark, distinct):
    swell_heights = [1.0] * 500 + [1.0 + 0.1 * step**3 for step in range(distinct)]
    rows = [
        make_observation_row("2024-01-01", swh=height, swp=9.0, wwh=0.1, wwp=4.0)
        for height in swell_heights
    ]
    regimes_df = regimes.assign_regimes(
        make_input_df(spark, OBSERVATIONS.raw_table, rows)
    )
    assert values(regimes_df.select("swh", "regime").distinct(), "regime") == list(
        range(distinct)
    )
