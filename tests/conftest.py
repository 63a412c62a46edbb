"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample datasets."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import awkward_shop
from tests.support import write_extracts
from tillwright.session import create_local_session, settings_changed
from tillwright.warehouse.store import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(
        8,
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample dataset of about 20,000 order lines with typical data quality issues."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Dataset ten times the size of ``sample_dir``, for models that need more data."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Dataset of a few hundred rows dominated by edge-case values and key collisions."""
    return awkward_shop.write(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Dataset in which every extract is empty."""
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Yield a lookup of ``query(spark, data_dir)`` results for a module parametrized by ``query`` and ``data_dir``.

    Small queries mostly wait on Spark, so the queries for all selected tests are submitted up front to a thread pool.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    runs = [
        (case["query"], request.getfixturevalue(case["data_dir"])) for case in cases
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        (query, input_dir): pool.submit(query, spark, input_dir)
        for query, input_dir in runs
    }
    yield lambda query, input_dir: futures[query, input_dir].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as they are for large tables on a cluster."""
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
