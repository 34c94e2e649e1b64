"""Shared pytest fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os

import pytest

from netclock.session import (
    BROADCAST_ROWS_CONF,
    SKEW_THRESHOLD_ROWS_CONF,
    DENSE_UNKNOWNS_CONF,
    SLICE_ROWS_CONF,
    build_session,
)
from tests.awkward import write_edge_case_tables, write_empty_tables

# The tests run thousands of tiny jobs, for which the JVM's optimizing compiler and many small files only add overhead.
_SMALL_JOB_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.driver.memory": "4g",
    "spark.default.parallelism": "2",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **_SMALL_JOB_CONF,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session with tiny size thresholds to force the large-data code paths, in a time zone with daylight saving."""
    session = spark.newSession()
    for name, value in {
        SLICE_ROWS_CONF: 5,
        BROADCAST_ROWS_CONF: 0,
        SKEW_THRESHOLD_ROWS_CONF: 6,
        DENSE_UNKNOWNS_CONF: 4,
    }.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    return session


@pytest.fixture(scope="session", params=["spark", "strained"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
