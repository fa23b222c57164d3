"""Shared Spark session and data directory fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tillwatch import runtime

pytest.register_assert_rewrite("tests.compare")

# Thresholds low enough for a few hundred rows to exercise the code paths for large and skewed tables.
STRESS_CONFIG = {
    runtime.BROADCAST_BYTES: "0",
    runtime.HOT_KEY_ROWS: "5",
    runtime.PERCENTILE_VALUES: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run executor-loss tests last, because a local session never recovers an executor marked as lost."""
    items.sort(key=lambda item: item.get_closest_marker("loses_executor") is not None)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session in a time zone with daylight saving, which must not affect any result."""
    executor_dir = str(tmp_path_factory.mktemp("executor"))
    # A value inherited from the host environment would override `spark.local.dir`.
    os.environ["SPARK_LOCAL_DIRS"] = executor_dir
    session = runtime.build_session(
        "tillwatch tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.local.dir": executor_dir,
            runtime.CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Create a session with `STRESS_CONFIG` applied."""
    session = spark.newSession()
    for key, value in STRESS_CONFIG.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "strained"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the default and stress sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset with 10,000 training rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables and return their directory."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with edge cases and a learnable signal, and return their directory."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("learnable"), made_up.make_learnable_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty tables and return their directory."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
