"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from pickwise.session import build_session
from pickwise.sources.schemas import INPUT_TABLES
from tests.support.builders import append_rows
from tests.support.season import write_season


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one far from UTC.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="class")
def plain_shuffles(spark):
    """Disable automatic broadcast joins and partition coalescing, which small test data would trigger."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def shared_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def season(spark, tmp_path_factory) -> str:
    return write_season(tmp_path_factory.mktemp("season"))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        append_rows(folder, table, [])
    return str(folder)
