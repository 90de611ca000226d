"""Shared fixtures: one local Spark session and the test data folders.

The data folders come from ``TEST_DATA_DIR``, which holds ``sf0.001``,
``sf0.01`` and ``sf0.1`` (and the small ``odd`` copy beside them)."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path


@pytest.fixture(scope="session")
def spark():
    from newslens.session import build_session
    work = tempfile.mkdtemp(prefix="newslens-tests-")
    session = build_session("newslens-tests", master="local[4]", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": os.path.join(work, "checkpoints")})
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="newslens-run-")
