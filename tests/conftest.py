from __future__ import annotations

import os
from pathlib import Path

import pytest

from pointrail.plans.joins import SMALL_ROWS_SETTING
from pointrail.plans.slicing import SLICE_ROWS_SETTING
from pointrail.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A half-hour offset with daylight saving exposes any session time zone dependence.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Jobs must also handle the empty micro-batches that Spark runs by default.
            "spark.sql.streaming.noDataMicroBatches.enabled": "true",
            # On a local disk this manager commits without starting a process for each file.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing"
                ".FileSystemBasedCheckpointFileManager"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Input tables with about 25,000 positions."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    """Input tables with about 2,500 positions."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    """Input tables with about 250,000 positions, enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture
def as_if_huge(spark):
    """Force large-table plans on small inputs: sliced groups, no broadcast, many Arrow batches."""
    overrides = {
        SLICE_ROWS_SETTING: 5,
        SMALL_ROWS_SETTING: 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 333,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["plain", "as_if_huge"])
def any_plan(request):
    """Run a test with both the default and the large-table plans."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["given", "awkward"])
def tables(request) -> str:
    """Provide standard data with default plans, then edge-case data with large-table plans."""
    if request.param == "given":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("awkward_dir")
