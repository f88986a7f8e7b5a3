"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from meterwise.operators.joins import BROADCAST_SETTING
from tests import made_up

# The tests run thousands of tiny Spark jobs, so favour fast JIT compilation and small buffers.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared Spark session. Uses a time zone with daylight saving to verify that results don't depend on the zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.broadcast.blockSize", "256k")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The provided dataset with 2,000 trips."""
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """The provided dataset with 20,000 trips."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """A few hundred synthetic trips, including many invalid records, duplicates and boundary values."""
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A dataset in which every table is empty."""
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def uniform_dir(tmp_path_factory) -> str:
    """A zero-variance dataset of 30 trips that differ only by key."""
    trips = [made_up.make_trip(f"same-{i:02}", fare_amount=20.0) for i in range(30)]
    feed = [made_up.make_feed_record(i, row) for i, row in enumerate(trips)]
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("uniform"),
        trips=trips,
        scoring_trips=trips,
        trip_feed=feed,
    )


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test twice: with the default settings and with broadcast joins disabled."""
    settings = {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    if request.param == "shuffle":
        for name, value in settings.items():
            spark.conf.set(name, value)
    yield request.param
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, so that groups span multiple partitions even in small shuffles."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
