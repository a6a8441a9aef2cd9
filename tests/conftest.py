"""Shared fixtures: one local Spark session, the table folders, a DuckDB comparison helper."""

from __future__ import annotations

import os
import tempfile

import pytest

from runnel.session import ensure_checkpoint_dir, local_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", shuffle_partitions=8, app="runnel-tests", checkpoint_dir=tempfile.mkdtemp(prefix="runnel-tests-"))
    ensure_checkpoint_dir(session)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(_data_root(), "odd")


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="runnel-test-")
