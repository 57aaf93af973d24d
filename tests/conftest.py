"""Shared SparkSession and dataset fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from reelsync.session import build_session
from reelsync.workspace import session_settings
from tests.support import small_catalog
from tests.support.data import TableFolder
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.settings import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample():
    return TableFolder(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return TableFolder.create(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return TableFolder.create(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small(tmp_path):
    """A per-test copy of the five-film catalog that is safe to modify."""
    return TableFolder.create(tmp_path / "data", **small_catalog.TABLES)


@pytest.fixture
def work_dir(tmp_path):
    return str(tmp_path / "work")


@pytest.fixture(params=["sample", "odd"])
def data(request):
    """The sample catalog with the default config, then the edge cases with the large-data config."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
