import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.datasets import make_edge_case_tables, write_dataset
from tillbook.sources.namespace import scratch_namespace

# The suite's many short queries gain nothing from the optimizing JIT, but need a large code cache.
_JAVA_OPTIONS = "-Duser.language=tr -Duser.country=TR -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def checkpoint_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("checkpoints")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, checkpoint_dir):
    """Create a session with a non-UTC time zone and Turkish locale, which must not affect results.

    Failed tasks are retried once to mimic a cluster.
    """
    session = (
        SparkSession.builder.master("local[4, 2]")
        .appName("tillbook-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(checkpoint_dir))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _JAVA_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def namespace(spark):
    return scratch_namespace(spark)


def _dataset_path(name):
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(data_dir) / name)


@pytest.fixture(scope="session")
def small_data():
    return _dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return _dataset_path("sf0.1")


@pytest.fixture(scope="session")
def odd_data():
    """Return the path of the dataset with nulls and duplicate rows and keys; skip if absent."""
    if not Path(_dataset_path("odd")).is_dir():
        pytest.skip("TEST_DATA_DIR has no dataset named odd")
    return _dataset_path("odd")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
