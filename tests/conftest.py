"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from exposurelink.operators import joins, vector_search
from exposurelink.session import build_session
from exposurelink.sources.store import Store
from tests import awkward
from tests.helpers import settings, write_datasets

# Retry failed tasks, as a cluster would.
MAX_TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        f"local[*,{MAX_TASK_ATTEMPTS}]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark):
    return Store.scratch(spark)


@pytest.fixture
def hot_keys(spark, monkeypatch):
    """Force skew handling on small inputs: salt keys with more than 20 rows and disable broadcast joins."""
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_PART", 20)
    monkeypatch.setattr(joins, "ROWS_PER_TILE_SIDE", 20)
    monkeypatch.setattr(vector_search, "VECTORS_PER_TILE_SIDE", 20)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "UNSALTED_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, spark):
    return write_datasets(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, spark):
    return write_datasets(tmp_path_factory.mktemp("empty"))
