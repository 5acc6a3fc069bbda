"""Shared fixtures for the Spark session and test data directories."""

import os
import time

import pytest

from tallybridge.plans.hot_keys import MIN_SLICE_ROWS_SETTING
from tallybridge.session import build_session
from tests.made_up import generate_edge_case_tables
from tests.support import setting, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_slices(spark):
    """Simulate full-scale data by lowering the hot key threshold and disabling auto-broadcast."""
    with (
        setting(spark, MIN_SLICE_ROWS_SETTING, "2"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.fixture(params=["whole", "sliced"])
def any_slicing(request):
    """Run a test both with and without hot key slicing."""
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tangled"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "tangled_dir"])
def data_dir(request):
    """Run a test once on realistic tables and once on small edge-case tables."""
    return request.getfixturevalue(request.param)
