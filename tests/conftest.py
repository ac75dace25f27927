"""Shared fixtures: the Spark session, the provided test dataset and small edge-case tables."""

import os
from pathlib import Path

import pytest

from tastemill.scratch import CHECKPOINT_SETTING
from tastemill.session import build_session
from tastemill.sources.store import Store
from tastemill.sources.tables import Tables
from tastemill.vectors.tiles import BLOCK_BYTES_SETTING
from tests import odd_tables
from tests.compare import with_settings


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="the folder in TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Allow one retry per task so that tests can inject failures.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_folder(request) -> str:
    """Return the test dataset directory for the selected ``--scale``."""
    scale = request.config.getoption("--scale", default="sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Return a temporary directory containing the edge-case tables from :mod:`tests.odd_tables`."""
    folder = tmp_path_factory.mktemp("odd")
    odd_tables.write(folder)
    return str(folder)


@pytest.fixture
def odd(spark, odd_folder) -> Tables:
    return Tables(spark, odd_folder)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small data: many blocks, split hot keys, no broadcasts."""
    settings = {
        BLOCK_BYTES_SETTING: "2048",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with with_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: with the default settings and with :func:`as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
