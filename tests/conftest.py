"""Shared fixture: one local session with a scratch checkpoint folder."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from tallystar.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", "tallystar-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    # Use the checkpoint folder the cluster names; only a session without one gets a
    # fresh scratch folder.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()
