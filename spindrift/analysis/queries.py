"""Entry points that run each report on a directory of input tables with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindrift.analysis import (
    as_of,
    conditions,
    intake,
    issues,
    network,
    outlook,
    place_blind,
    sensors,
    sketches,
    verification,
)
from spindrift.models.staged_dataset import StagedDataset
from spindrift.models.staging import publish_view, stage
from spindrift.schemas import ALL_SERIES, FORECASTS, OBSERVATIONS
from spindrift.sources import documents, feeds
from spindrift.sources.dataset import Dataset
from spindrift.sources.snapshots import Snapshots, landed_snapshots


def parse_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the usable weather responses, including lines the merge drops."""
    return intake.parse_weather_lines(Dataset(spark, data_dir).feeds)


def feed_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each feed and the rows left after merging, per usable pull."""
    lines = feeds.parse_lines(Dataset(spark, data_dir).feeds)
    return feeds.get_line_counts(feeds.match_pulls(lines))


def feed_header_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pulls where a station's feed added, dropped or reordered fields."""
    return intake.detect_header_changes(Dataset(spark, data_dir).feeds)


def feed_wave_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the wave fields shared by the two feeds."""
    return intake.compare_wave_fields(Dataset(spark, data_dir).feeds)


def merge_feeds_nearest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each wave line to the nearest weather line within 30 minutes."""
    return intake.join_nearest_weather(Dataset(spark, data_dir).feeds)


def forecast_document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status, hours and missing values of each forecast response."""
    return intake.audit_forecast_documents(
        documents.parse_documents(Dataset(spark, data_dir).documents)
    )


def fetch_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the responses, failures and data volume of each fetch run."""
    data = Dataset(spark, data_dir)
    return intake.summarise_fetch_runs(data.feeds, data.documents)


def snapshot_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a load would ingest per file, per source and in total."""
    return intake.compute_load_counts(_get_landed_snapshots(Dataset(spark, data_dir)))


def snapshot_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of every landed snapshot."""
    return intake.preview_snapshots(_get_landed_snapshots(Dataset(spark, data_dir)))


def hour_only_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly error with forecasts and observations matched regardless of location."""
    data = Dataset(spark, data_dir)
    observations, forecasts = (stage(series, data.raw(series)) for series in ALL_SERIES)
    return place_blind.compute_hour_only_accuracy(forecasts, observations)


def error_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wave and swell height errors by lead time."""
    return verification.error_by_lead_time(StagedDataset(spark, data_dir).pairs)


def station_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wave height bias, MAE, RMSE, scatter index and correlation per station."""
    return verification.build_station_scorecard(
        StagedDataset(spark, data_dir).scored_pairs
    )


def accuracy_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wave height error for every combination of coast, month and lead day."""
    data = StagedDataset(spark, data_dir)
    return verification.build_accuracy_cube(data.scored_pairs, data.stations)


def errors_of_all_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of all nine forecast variables per lead day."""
    return verification.compute_errors_by_variable(StagedDataset(spark, data_dir).pairs)


def swell_compass_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of forecast versus observed swell direction."""
    return verification.compute_swell_direction_confusion(
        StagedDataset(spark, data_dir).pairs
    )


def high_wave_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, misses and false alarms per lead day at thresholds of 1.5, 2 and 3 metres."""
    return verification.compute_high_wave_hit_rates(
        StagedDataset(spark, data_dir).scored_pairs
    )


def skill_against_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast skill by lead time against a persistence (last observation) baseline."""
    data = StagedDataset(spark, data_dir)
    return as_of.compute_persistence_skill(
        data.scored_pairs, data.observations, _get_station_issues(data)
    )


def worst_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's ten largest wave height errors."""
    return verification.get_largest_errors(StagedDataset(spark, data_dir).scored_pairs)


def verification_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count verified, pending and unverifiable forecasts per point."""
    data = StagedDataset(spark, data_dir)
    return verification.compute_verification_coverage(
        data.keyed(FORECASTS), data.keyed(OBSERVATIONS), data.stations
    )


def daily_peak_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecast issue's peak wave height and timing errors for each later day."""
    data = StagedDataset(spark, data_dir)
    return verification.compute_daily_peak_errors(
        data.forecasts, data.observations, data.stations
    )


def interpolated_forecast_at_observations(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Pair each observed height with the forecast then in effect, interpolated to that minute."""
    data = StagedDataset(spark, data_dir)
    return as_of.interpolate_forecast_at_observations(
        data.forecasts, data.observations, _get_station_issues(data)
    )


def trailing_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each forecast height by its station's trailing three-day mean error."""
    data = StagedDataset(spark, data_dir)
    return as_of.apply_trailing_bias_correction(
        data.forecasts, data.scored_pairs, _get_station_issues(data)
    )


def latest_forecast_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest available forecast for each point and hour."""
    return issues.get_latest_per_hour(StagedDataset(spark, data_dir).forecasts_by_hour)


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the changes in each hour's forecast height between consecutive issues."""
    return issues.compute_revisions(StagedDataset(spark, data_dir).forecasts_by_hour)


def lagged_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consensus and spread of each hour's height over the last three days of issues."""
    return issues.compute_lagged_ensemble(
        StagedDataset(spark, data_dir).forecasts_by_hour
    )


def unchanged_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pulls that duplicate the previous forecast."""
    return issues.flag_unchanged_reissues(
        StagedDataset(spark, data_dir).forecasts_by_hour
    )


def long_swell_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find upcoming long-period swell windows suitable for surfing in each forecast issue."""
    return issues.find_long_swell_windows(StagedDataset(spark, data_dir).forecasts)


def station_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each station's outlook by local day, with the past error of comparable forecasts."""
    data = StagedDataset(spark, data_dir)
    daily_outlook = outlook.build_daily_outlook(
        data.keyed(FORECASTS), data.pairs, data.stations
    )
    return publish_view("station_outlook", daily_outlook)


def conditions_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observation count and time span of every listed or reporting station."""
    data = Dataset(spark, data_dir)
    return conditions.compute_station_coverage(data.raw(OBSERVATIONS), data.stations)


def hourly_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conditions per station and hour."""
    return conditions.aggregate_hourly(StagedDataset(spark, data_dir).observations)


def daily_local_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conditions per station and local calendar day."""
    data = StagedDataset(spark, data_dir)
    return conditions.aggregate_by_local_day(data.observations, data.stations)


def latest_conditions_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed station's last known conditions and their staleness."""
    data = StagedDataset(spark, data_dir)
    return conditions.get_latest_conditions(data.observations, data.stations)


def rolling_wave_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add trailing 24-hour wave statistics to each observation."""
    return conditions.rolling_day(StagedDataset(spark, data_dir).observations)


def high_wave_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect events of at least three hours with waves of two metres or more."""
    return conditions.detect_high_wave_events(
        StagedDataset(spark, data_dir).observations
    )


def wave_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency distribution of wave height and direction per station."""
    return conditions.compute_wave_rose(StagedDataset(spark, data_dir).observations)


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wave climatology per station and calendar month."""
    return conditions.compute_monthly_climatology(
        StagedDataset(spark, data_dir).observations
    )


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample wave height to whole hours, filling gaps of up to six hours."""
    return conditions.hourly_gap_fill(StagedDataset(spark, data_dir).observations)


def extreme_wave_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's one-month and one-year wave height return levels."""
    return conditions.estimate_return_levels(
        StagedDataset(spark, data_dir).observations
    )


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station outages longer than two hours."""
    return sensors.detect_outages(StagedDataset(spark, data_dir).keyed(OBSERVATIONS))


def sensor_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's non-null rate per station and month."""
    return sensors.compute_completeness(StagedDataset(spark, data_dir).observations)


def sensor_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag out-of-range bearings, height spikes and stuck sensors."""
    return sensors.compute_quality_flags(StagedDataset(spark, data_dir).observations)


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure observation load latency into the raw table and count out-of-order arrivals."""
    return sensors.compute_load_latency(
        StagedDataset(spark, data_dir).keyed(OBSERVATIONS)
    )


def nearest_station_per_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station within 25 km of each forecast point."""
    data = Dataset(spark, data_dir)
    return network.find_nearest_stations(data.raw(FORECASTS), data.stations)


def neighbour_height_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's hourly wave height with stations within 150 km."""
    data = StagedDataset(spark, data_dir)
    return network.check_heights_against_neighbours(data.observations, data.stations)


def swell_lag_between_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the swell lag in hours between stations within 150 km of each other."""
    data = StagedDataset(spark, data_dir)
    return network.estimate_swell_lags(data.observations, data.stations)


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster high-wave hours across stations and time into storm systems."""
    data = StagedDataset(spark, data_dir)
    return network.detect_storm_systems(data.observations, data.stations)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of wave height error per lead hour."""
    return sketches.estimate_error_quantiles(
        StagedDataset(spark, data_dir).scored_pairs
    )


def approx_distinct_forecast_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duplicate rate of the raw forecast table."""
    return sketches.estimate_forecast_duplicate_rate(
        StagedDataset(spark, data_dir).keyed(FORECASTS)
    )


def approx_height_percentiles_by_coast(
    spark: SparkSession, data_dir: str, into: str | None = None
) -> DataFrame:
    """Store a sketch per station and month, then estimate height percentiles from the sketches."""
    data = StagedDataset(spark, data_dir)
    table = data.warehouse(into).small("height_summaries")
    stored_sketches = table.replace(
        sketches.build_height_sketches(data.observations, data.stations)
    )
    return sketches.estimate_height_percentiles(stored_sketches)


def _get_landed_snapshots(data: Dataset) -> list[Snapshots]:
    return [landed_snapshots(series, data.landed(series)) for series in ALL_SERIES]


def _get_station_issues(data: StagedDataset) -> DataFrame:
    return as_of.get_station_issues(data.keyed(FORECASTS), data.stations)
