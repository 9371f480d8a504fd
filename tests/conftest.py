"""Shared pytest fixtures."""

import os

import pytest

from skyledger import build_session
from skyledger.plans.workspace import Workspace
from skyledger.session import override_conf
from skyledger.storage import unique_name
from tests import awkward_data
from tests.support import HOT_KEY_SETTINGS, NO_BROADCAST_SETTINGS, sample_dir


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        # A fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
    }
    session = build_session(local_cores=4, settings=spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_plan(request, spark):
    """Run a test twice: with default settings, and with nearly every key treated as a hot key."""
    with override_conf(spark, HOT_KEY_SETTINGS if request.param == "hot keys" else {}):
        yield


@pytest.fixture
def without_broadcasts(spark):
    with override_conf(spark, NO_BROADCAST_SETTINGS):
        yield


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace.at(spark, str(tmp_path / "work space"), unique_name("test") + "_")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small input tables covering edge cases."""
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    awkward_data.write_tables(output_dir)
    return output_dir


@pytest.fixture(params=["sample data", "awkward data"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward data" else sample_dir("sf0.01")
