"""Shared Spark session and data fixtures. TEST_DATA_DIR points to the sample fleet datasets."""

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from milepost.core.scratch import CHECKPOINT_DIR_KEY
from milepost.session import session_builder
from tests import made_up_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        session_builder("milepost tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def strained_spark(spark) -> SparkSession:
    """A non-UTC session with auto-broadcast and AQE coalescing off, to mimic large-scale plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_fleet(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_fleet(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_fleet(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory) -> str:
    return made_up_fleet.write(
        tmp_path_factory.mktemp("awkward"), **made_up_fleet.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory) -> str:
    return made_up_fleet.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def database() -> str:
    return f"test_{uuid.uuid4().hex}"
