from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from askframe.plans.workspace import Workspace
from askframe.runtime import BROADCAST_BYTES_SETTING, TASK_BYTES_SETTING
from askframe.session import session_builder
from tests import awkward_tables, doubles
from tests.helpers import session_settings

cloudpickle.register_pickle_by_value(doubles)

# Force small test tables to use the query plans meant for tables too large to broadcast.
LARGE_SCALE_SETTINGS = {
    BROADCAST_BYTES_SETTING: 0,
    TASK_BYTES_SETTING: 6000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        # A time zone with a half-hour offset exposes code that treats local time as UTC.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Run a test once with broadcast plans and once with shuffle plans, both with small Arrow batches."""
    small_batch_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}
    settings = small_batch_settings | (
        LARGE_SCALE_SETTINGS if request.param == "shuffled" else {}
    )
    with session_settings(spark, settings):
        yield request.param


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.rows()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "tables"))
