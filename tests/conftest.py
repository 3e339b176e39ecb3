"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from dialtone.operators.skew import MIN_SLICE_SETTING
from dialtone.session import CHECKPOINT_SETTING, build_session
from tests.awkward import write_empty_dataset
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "dialtone-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # This zone's DST gap on 8 March 2026 exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def like_a_cluster(spark):
    """Force large-scale code paths on small inputs: split skewed groups and use shuffle joins."""
    overrides = {MIN_SLICE_SETTING: "3", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_empty_dataset(tmp_path_factory.mktemp("empty"))
