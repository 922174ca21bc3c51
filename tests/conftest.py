"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from rentlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rentlens-test-")
    session = build_session("local[4]", "rentlens-tests",
                            **{"spark.sql.shuffle.partitions": "8",
                               "spark.checkpoint.dir": f"{scratch}/ckpt",
                               "spark.rentlens.lake.dir": f"{scratch}/lake"})
    session.sparkContext.setCheckpointDir(f"{scratch}/ckpt")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
