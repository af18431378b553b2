"""Shared Spark session and input-table locations for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest

from salesloom.session import build_session

@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8)
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
