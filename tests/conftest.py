"""Fixtures for the shared Spark session, scratch lakehouses and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tarnhouse import Lakehouse
from tarnhouse.runtime import SHARED_FOLDER_SETTING, session_settings
from tests.awkward_shop import write_edge_case_dataset
from tests.support import LARGE_DATA_CONF

# Tests run many short jobs, for which the optimising JIT compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        # Use a time zone with DST to catch jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Europe/Paris")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lakehouse(spark):
    return Lakehouse.scratch(spark)


@pytest.fixture
def scratch_count(spark):
    """Return a function that counts the folders the test has left on shared storage so far."""
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_paths = set(shared_dir.glob("*"))
    return lambda: len(set(shared_dir.glob("*")) - existing_paths)


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def data_root():
    """Return the directory with the shop dataset at scale factors sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(params=["sample", "awkward"])
def shop_dir(request):
    """Provide sample data with default settings, then edge cases treated as large, skewed data."""
    if request.param == "sample":
        return f"{request.getfixturevalue('data_root')}/sf0.01"
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")
