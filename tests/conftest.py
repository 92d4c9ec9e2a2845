"""Shared pytest fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from spindrift.session import build_session
from spindrift.storage.folders import Folder
from spindrift.storage.warehouse import Warehouse
from tests import odd_rows
from tests.rows import HOME_STATION, append_input_tables

pytest.register_assert_rewrite("tests.compare", "tests.plans")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "3",
        # Deliberately not UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.driver.memory": "2g",
        # Tests run many tiny jobs, so planning and compilation dominate the runtime.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Use four threads and retry each failed task once.
    return build_session("local[4, 2]", spark_conf)


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    """Return the path of a sample dataset covering about two dozen stations over several weeks."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def mixed_dir(samples, tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables plus the edge-case rows."""
    folder = tmp_path_factory.mktemp("mixed")
    tables = odd_rows.tables()
    append_input_tables(folder, **tables)
    for name in tables:
        sample_path = samples / "sf0.001" / f"{name}.parquet"
        (folder / f"{name}.parquet" / "sample.parquet").write_bytes(
            sample_path.read_bytes()
        )
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def uncoalesced(spark) -> Iterator[None]:
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a context manager that injects a failure between a table's data write and commit.

    The enclosed block must raise the injected error.
    """

    @contextmanager
    def inject_commit_failure(table_name: str) -> Iterator[None]:
        original_write_text = Folder.write_text

        def fail_on_commit(folder: Folder, name: str, text: str) -> None:
            write_dir, file_name = name.split("/")
            is_target = folder.path.endswith(f"/{table_name}") and folder.exists(
                f"{write_dir}/_SUCCESS"
            )
            if is_target and file_name == "_COMMITTED":
                raise InterruptedError("stopped by the test")
            original_write_text(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "write_text", fail_on_commit)
            yield

    return inject_commit_failure
