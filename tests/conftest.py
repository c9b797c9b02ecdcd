from __future__ import annotations

import os
from pathlib import Path

import pytest

from reelpulse.operators.blocks import SINGLE_BLOCK_SETTING
from reelpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Create a non-UTC Spark session with small-table optimisations disabled, so tests exercise large-table plans."""
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        SINGLE_BLOCK_SETTING: "0",
    }
    session = build_session("reelpulse tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
