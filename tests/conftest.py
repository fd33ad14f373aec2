"""Shared Spark session and dataset fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from gustline import Warehouse
from gustline.toolkit.session import RECOMMENDED_SETTINGS
from gustline.toolkit.skew import MAX_KEY_ROWS_SETTING
from tests.fleets import generate_edge_case_fleet, write_dataset

MAX_CONCURRENT_QUERIES = 4
HAS_SAMPLE = "TEST_DATA_DIR" in os.environ


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """Return a session with a low hot-key threshold and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(MAX_KEY_ROWS_SETTING, "200")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), generate_edge_case_fleet())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample():
    if not HAS_SAMPLE:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data sets")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="module")
def running(request, spark):
    """Submit the module's selected queries concurrently, as one small job leaves most cores idle."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    cases = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["fleet"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (query, fleet): pool.submit(run_query, query, request.getfixturevalue(fleet))
        for query, fleet in cases
        if HAS_SAMPLE or fleet != "sample"
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def data_dir(request, fleet):
    """Return the directory of the dataset named by the test's ``fleet`` parameter."""
    return request.getfixturevalue(fleet)


@pytest.fixture
def result(running, query, fleet):
    """Return the result of the test's ``query`` on its ``fleet`` dataset as an Arrow table."""
    return running[query, fleet].result()
