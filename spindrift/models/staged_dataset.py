"""Staged records and forecast-observation pairs used as inputs to analyses and ML models."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spindrift.functions.errors import error
from spindrift.functions.time import lead_day
from spindrift.functions.values import all_present
from spindrift.models.marts import lead_time, join_by_hour
from spindrift.models.staging import stage, drop_null_keys
from spindrift.operators.latest import contenders
from spindrift.operators.ranges import apply_range_partitioned, required_task_count
from spindrift.schemas import FORECASTS, LOAD_ORDER, OBSERVATIONS, POINT_KEY, Series
from spindrift.sources.dataset import Dataset


def join_forecasts_to_observations(
    forecasts: DataFrame,
    observations: DataFrame,
    stations: DataFrame,
    tasks: int | None = None,
) -> DataFrame:
    """Join staged forecasts to observations by point and hour.

    Each row has all variables and measures, `lead_time_hours`, `lead_day` and the wave `error_m`.
    `tasks` is passed to `join_by_hour`.
    """
    return join_by_hour(forecasts, observations, stations, tasks=tasks).withColumns(
        {
            "lead_time_hours": lead_time(),
            "lead_day": lead_day(lead_time()),
            "error_m": error(col("wvht"), col("wave_height")),
        }
    )


def filter_issued_ahead(forecasts: DataFrame) -> DataFrame:
    """Keep rows with a positive lead time; a run also includes the earlier hours of its day."""
    return forecasts.filter(col("forecast_issued_at") < col("valid_time"))


def filter_scorable(pairs: DataFrame) -> DataFrame:
    """Keep pairs with a positive lead time and both forecast and observed wave heights."""
    return filter_issued_ahead(pairs).filter(all_present("wvht", "wave_height"))


class StagedDataset(Dataset):
    """A staged view of a directory of input tables, excluding rows with a null key column."""

    def keyed(self, series: Series) -> DataFrame:
        """Return raw rows with non-null keys, for key-only queries that need no staging."""
        return drop_null_keys(series, self.raw(series))

    @cached_property
    def observations(self) -> DataFrame:
        """The latest observation record per key."""
        return stage(OBSERVATIONS, self.keyed(OBSERVATIONS))

    @cached_property
    def forecasts(self) -> DataFrame:
        """The latest forecast record per key."""
        return stage(FORECASTS, self.keyed(FORECASTS))

    @cached_property
    def forecasts_by_hour(self) -> DataFrame:
        """Staged forecasts with each hour's runs co-located, for comparison without a shuffle."""

        def stage_forecasts(df: DataFrame, *extra_keys: str) -> DataFrame:
            return stage(
                replace(FORECASTS, key=(*extra_keys, *FORECASTS.key)), df, lazy=True
            )

        raw = self.keyed(FORECASTS)
        partition_keys = [FORECASTS.event_time, *POINT_KEY]
        prefilter = partial(contenders, key=FORECASTS.key, order=LOAD_ORDER)
        return apply_range_partitioned(
            raw,
            partition_keys,
            stage_forecasts,
            anywhere=True,
            thin=prefilter,
            divisible=True,
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """All forecast-observation pairs from `join_forecasts_to_observations`."""
        tasks = required_task_count(self.raw(FORECASTS), self.raw(OBSERVATIONS))
        return join_forecasts_to_observations(
            self.forecasts, self.observations, self.stations, tasks
        )

    @cached_property
    def scored_pairs(self) -> DataFrame:
        """The pairs that pass `filter_scorable`."""
        return filter_scorable(self.pairs)
