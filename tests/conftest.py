"""Shared SparkSession and dataset fixtures."""

import pytest

from payloom import build_session
from tests import awkward
from tests.support import LARGE_INPUT_SETTINGS, append_feed_file, settings, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.driver.memory": "4g",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            # An unusual UTC offset with daylight saving time exposes time-zone-dependent results.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def as_if_large(spark):
    """Force the code paths for large, skewed data."""
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    """Run the test on the default code paths and again on those for large, skewed data."""
    with settings(spark, LARGE_INPUT_SETTINGS if request.param == "large" else {}):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of edge-case feeds, each split across three files."""
    feed_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.feeds().items():
        for part in range(3):
            append_feed_file(feed_dir, name, rows[part::3])
    return str(feed_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty feeds."""
    return write_feeds(tmp_path_factory.mktemp("empty"))
