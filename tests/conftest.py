"""Shared fixture: one local Spark session."""

from __future__ import annotations

import os
import tempfile

import pytest

from rowsentry.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rowsentry-test-")
    session = build_session("rowsentry-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g",
                                   "spark.checkpoint.dir": os.path.join(scratch, "shared")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
