from __future__ import annotations

import os
import tempfile

import pytest

from railyard.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="railyard-tests-")
    checkpoints = os.path.join(scratch, "checkpoints")
    session = build_session(
        master="local[4]",
        shuffle_partitions=4,
        extra={
            "spark.checkpoint.dir": checkpoints,
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="railyard-case-")
