"""Shared fixtures: one local session and the sample table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from starloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starloom-tests-")
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints"})
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sf_small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture()
def tmp_root(tmp_path):
    return str(tmp_path)
