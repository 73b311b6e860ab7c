"""Shared fixtures: one local Spark session and access to the snapshot folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` snapshots comes from the
environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from rosterforge.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def snapshot(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rosterforge-tests-")
    session = build_session("local[4]", "rosterforge-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="rosterforge-run-")
