"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from contextlib import contextmanager, nullcontext
from pathlib import Path

import pytest

from shiftlens.operators.joins import BROADCAST_LIMIT
from shiftlens.session import build_local_session
from tests.support.odd_data import write_edge_case_tables
from tests.support.rows import write_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_local_session(
        8,
        {
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "2",
            # Results must not depend on the time zone, so test with a non-UTC zone that has DST.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The provided sample tables, large enough to measure model accuracy."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Small tables with edge-case values, duplicates and heavy skew on one outlet and seller."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@contextmanager
def broadcasts_off(spark):
    """Disable broadcast joins so that every join is planned as if both sides were large."""
    previous_threshold = spark.conf.get(BROADCAST_LIMIT)
    spark.conf.set(BROADCAST_LIMIT, "-1")
    yield
    spark.conf.set(BROADCAST_LIMIT, previous_threshold)


@pytest.fixture
def no_broadcast(spark):
    with broadcasts_off(spark):
        yield


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, spark):
    """Parametrize over the data directories, disabling broadcast joins for the edge-case data."""
    with broadcasts_off(spark) if request.param == "odd" else nullcontext():
        yield request.getfixturevalue(f"{request.param}_dir")
