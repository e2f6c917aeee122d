import datetime as dt
import json
import os
import tempfile

import pytest

from ledgerline.session import local_session

UTC = dt.timezone.utc


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="ledgerline-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="ledgerline-test-")


def envelopes(spark, files):
    """A file listing from (path, content) pairs; content is str, bytes or a dict dumped as JSON."""
    rows = []
    for i, (path, content) in enumerate(files):
        if isinstance(content, dict):
            content = json.dumps(content)
        if isinstance(content, str):
            content = content.encode("utf-8")
        rows.append((path, dt.datetime(2024, 1, 1, 0, 0, i, tzinfo=UTC), len(content), bytearray(content)))
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def messages(spark, rows):
    """Broker-layout messages from (topic, partition, offset, key, value, seconds) tuples."""
    out = []
    for topic, partition, offset, key, value, sec in rows:
        k = bytearray(key.encode()) if isinstance(key, str) else key
        v = bytearray(value.encode()) if isinstance(value, str) else value
        out.append((k, v, topic, partition, offset, dt.datetime(2024, 2, 1, tzinfo=UTC) + dt.timedelta(seconds=sec), 0))
    return spark.createDataFrame(out, "key binary, value binary, topic string, partition int, offset bigint, "
                                      "timestamp timestamp, timestampType int")
