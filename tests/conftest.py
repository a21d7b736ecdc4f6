"""Shared test setup: one Spark session, one set of tables with edge-case rows, and at most one run per job."""

import inspect
import os
from pathlib import Path

import pytest
from loreloom.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder in TEST_DATA_DIR that the odd rows are added to",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # The edge-case rows include timestamps in this zone's spring DST gap; results must not depend on the zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session
