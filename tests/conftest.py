"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from supplyweave.session import build_session
from supplyweave.sources.lakehouse import Lakehouse
from tests.support.landing import LandingFolder
from tests.support.messy import write_messy_landing

# The tests run thousands of tiny jobs, so startup overhead matters more than peak throughput.
_JVM_OPTIONS = (
    "-Xms3g",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:TieredStopAtLevel=1",
)
_FAST_STARTUP_CONF = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
    "spark.broadcast.compress": "false",
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession with a time zone far from UTC, since results must not depend on the time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            **_FAST_STARTUP_CONF,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated_dir() -> str:
    """A landing folder with six months of generated messages."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """A small landing folder with many nulls, ties, duplicates and unknown ids."""
    return write_messy_landing(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def landing(tmp_path) -> LandingFolder:
    """A landing folder whose tables start out empty."""
    return LandingFolder(tmp_path / "landing")


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    """An empty lakehouse."""
    return Lakehouse(spark, str(tmp_path / "lake"))
