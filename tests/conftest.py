import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.support import FakeTopic, write_tables

# The tests run thousands of tiny jobs, for which the JVM's optimising compiler never pays off.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
# Hadoop spawns a process for every local file it creates, so minimize launch cost and file count.
_FAST_PROCESS_LAUNCH_OPTIONS = (
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)
_RAW_LOCAL_FILE_SYSTEM = "org.apache.hadoop.fs.RawLocalFileSystem"


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(shared_dir):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.checkpoint.dir", str(shared_dir))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # A half-hour offset with daylight saving time exposes code that assumes a UTC session.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{_FAST_JIT_OPTIONS} {_FAST_PROCESS_LAUNCH_OPTIONS}",
        )
        .config("spark.hadoop.fs.file.impl", _RAW_LOCAL_FILE_SYSTEM)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


def _sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def mailbox(tmp_path) -> FakeTopic:
    return FakeTopic(tmp_path / "topic")
