"""Shared pytest fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimlake.session import build_session
from claimlake.settings import Settings
from claimlake.site import Site
from claimlake.sources.inputs import SOURCES
from tests.building import write_input_rows
from tests.rough_inputs import write_corrupted_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession in an unusual time zone to catch time-zone-dependent results."""
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # Test queries are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_tasks(spark: SparkSession) -> SparkSession:
    """Return a session with partition coalescing and auto-broadcast off, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing one set of input tables per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> Path:
    return data_root / "sf0.001"


@pytest.fixture(scope="session")
def rough_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    corrupted_dir = tmp_path_factory.mktemp("rough")
    write_corrupted_inputs(data_root / "sf0.01", corrupted_dir)
    return corrupted_dir


@pytest.fixture
def settings(tmp_path: Path) -> Settings:
    """Return settings with an isolated lake, so a test can rerun jobs and inspect the output."""
    return Settings(lake_dir=str(tmp_path / "lake"))


@pytest.fixture
def site(spark: SparkSession, tmp_path: Path, settings: Settings) -> Site:
    """Return a site with all inputs created empty, to populate with ``write_input_rows``."""
    site = Site(spark, str(tmp_path / "inputs"), settings)
    for source in SOURCES:
        write_input_rows(site, source, [])
    return site
