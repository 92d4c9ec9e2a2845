"""Tests that table writes are atomic and scratch space follows the cluster configuration."""

import shutil
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from spindrift.operators.shape import SchemaMismatch
from spindrift.session import (
    checkpoint,
    run_concurrently,
    scratch_folder,
    shared_folder,
)
from spindrift.sources.dataset import Dataset
from spindrift.storage.folders import Folder
from spindrift.storage.warehouse import Warehouse
from tests.rows import at, values

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def rows(spark):
    """Return a DataFrame factory whose keyword arguments map values to days in January 2024."""

    def make_df(**day_by_value):
        records = [
            (value, day and at(f"2024-01-{day:02d} 23:30"))
            for value, day in day_by_value.items()
        ]
        return spark.createDataFrame(records, "value string, time timestamp_ntz")

    return make_df


def test_append_resolves_columns_by_name(warehouse, rows):
    table = warehouse.appended("log", "time")
    table.append(rows(a=1, timeless=None))
    table.append(rows(b=1, c=2).select("time", "value"))
    assert values(table.read(), "value") == ["a", "b", "c", "timeless"]
    assert values(table.read([SECOND, None]), "value") == ["c", "timeless"]
    with pytest.raises(SchemaMismatch):
        table.append(rows(d=1).drop("value"))


def test_uncommitted_append_exposes_no_rows_or_receipts(
    warehouse, rows, stop_before_commit
):
    table = warehouse.appended("log", "time")
    table.append(rows(a=1), receipts=rows(first=1))
    with stop_before_commit("log"):
        table.append(rows(b=1), receipts=rows(second=1))
    table.append(rows(), receipts=rows(third=1))
    assert values(table.read(), "value") == ["a"]
    assert values(table.receipts(rows().schema), "value") == ["first", "third"]


def test_replace_periods_overwrites_only_given_partitions(warehouse, rows):
    table = warehouse.versioned("state", "time")
    original_df = table.replace(rows(a=1, b=2, c=3))
    unchanged_files = table.read([FIRST]).inputFiles()
    table.replace_periods(rows(new=2), also_clear=[date(2024, 1, 3)])

    assert values(table.read(), "value") == ["a", "new"]
    assert table.read([FIRST]).inputFiles() == unchanged_files
    assert values(original_df, "value") == ["a", "b", "c"]
    assert [path[-10:] for path in table.superseded()] == ["2024-01-02", "2024-01-03"]


def test_replace_is_not_committed_when_validation_fails(warehouse, rows):
    table = warehouse.versioned("state", "time")
    table.replace(rows(a=1, b=2))
    with pytest.raises(ValueError):
        table.replace(rows(bad=1), check=Mock(side_effect=ValueError))
    assert values(table.read(), "value") == ["a", "b"]

    assert table.replace(rows()).count() == 0
    assert f"{table.path}/{table.writes()[0]}" in table.superseded()


def test_superseded_paths_are_safe_to_delete(spark, warehouse, rows, tmp_path):
    log_table = warehouse.appended("log", "time")
    state_table = warehouse.versioned("state", "time")
    log_table.append(rows(a=1, b=2), receipts=rows(first=1))
    log_table.replace(rows(b=2))
    log_table.append(rows(), receipts=rows(second=1))
    log_table.append(rows(c=2))
    for version_df in (rows(a=1, b=2), rows(c=1), rows(d=1)):
        state_table.replace_periods(version_df)

    superseded_paths = log_table.superseded() + state_table.superseded()
    assert len(superseded_paths) == 3

    def ignore_superseded(folder, names):
        return [name for name in names if f"{folder}/{name}" in superseded_paths]

    shutil.copytree(warehouse.root, tmp_path / "lean", ignore=ignore_superseded)
    vacuumed_warehouse = Warehouse(spark, str(tmp_path / "lean"))
    log_table = vacuumed_warehouse.appended("log", "time")
    state_table = vacuumed_warehouse.versioned("state", "time")
    assert values(log_table.read(), "value") == ["b", "c"]
    assert values(log_table.receipts(rows().schema), "value") == ["first", "second"]
    assert values(state_table.read(), "value") == ["b", "d"]


def test_reopened_table_preserves_partition_grain(spark, tmp_path, rows):
    root = str(tmp_path / "with space é")
    Warehouse(spark, root, "month").versioned("state", "time").replace(rows(a=2, b=20))
    reopened_table = Warehouse(spark, root, "day").versioned("state", "time")
    assert reopened_table.periods_of(rows(c=9)) == [FIRST]
    assert values(reopened_table.read([FIRST]), "value") == ["a", "b"]


def test_partition_grain_defaults_to_day_unless_specified_or_stored(
    spark, tmp_path, rows
):
    dataset = Dataset(spark, str(tmp_path))
    assert dataset.warehouse().grain == "day"
    dataset.warehouse(tmp_path, "month").appended(
        "raw_buoy_observations", "time"
    ).create(rows().schema)
    assert dataset.warehouse(tmp_path).grain == "month"


def test_single_day_read_scans_one_partition(warehouse, rows):
    table = warehouse.versioned("state", "time")
    table.replace(rows(a=1, b=2, c=3, timeless=None))
    single_day_df = table.between(SECOND, SECOND)
    assert [Path(file).parent.name for file in single_day_df.inputFiles()] == [
        "period=2024-01-02"
    ]
    assert values(single_day_df, "value") == ["b"] and values(
        table.between(SECOND), "value"
    ) == ["b", "c"]


def test_read_does_not_list_partition_folders(warehouse, rows, monkeypatch):
    table = warehouse.versioned("state", "time")
    patterns = []
    original_matching = Folder.matching
    for value in "abc":
        table.replace_periods(rows(**{value: 1}))
    monkeypatch.setattr(
        Folder,
        "matching",
        lambda folder, pattern: patterns.append(pattern)
        or original_matching(folder, pattern),
    )
    assert values(table.read(), "value") == ["c"] and patterns == ["write=*"]


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.stations().read()


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert checkpoint(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints
    assert Path(scratch_folder(spark, "trial")).parent == checkpoint_dir


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_concurrent_jobs_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(4).count())
        )
    assert results == [4]
