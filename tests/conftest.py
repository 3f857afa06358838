"""Shared fixtures, including a Spark session configured to expose bugs that small datasets would hide."""

import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import EdgeCaseShop, RecordProducer, write_dataset
from timebraid.operators.slicing import SAMPLE_EVERY_SETTING
from timebraid.sources.folder import Folder
from timebraid.sources.topics import FolderTopics
from timebraid.streaming.job import Deployment


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # The suite runs thousands of jobs that are too short to benefit from the optimizing JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Hundreds of tiny state stores would otherwise each preallocate tens of megabytes on disk.
        .config("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
        # Dates and hours must be computed in UTC regardless of the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        # Sample every row so that a few dozen rows are enough to trigger hot-key slicing.
        .config(SAMPLE_EVERY_SETTING, "1")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The smallest of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample datasets")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(spark, tmp_path_factory) -> str:
    """Write a dataset with timestamp ties, duplicates, nulls, edge-case strings and late or malformed records."""
    return write_dataset(
        tmp_path_factory.mktemp("rough"), EdgeCaseShop(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Write a dataset of empty tables."""
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def home(spark, tmp_path) -> Folder:
    """Return an empty folder with a space in its name, to check that paths are not treated as URIs."""
    return Folder(spark, str(tmp_path / "job home"))


@pytest.fixture
def deployment(home) -> Deployment:
    return Deployment(FolderTopics(home / "topics"), home / "state", state_partitions=2)


@pytest.fixture
def send(deployment) -> RecordProducer:
    return RecordProducer(deployment)


@pytest.fixture
def scannable(spark, deployment, tmp_path) -> Deployment:
    """Return the deployment with no spaces in its state path, as required by Spark's state data source."""
    return replace(deployment, state=Folder(spark, str(tmp_path / "state")))
