"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os

import pytest

from specmart.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", 4, app_name="specmart-tests")
    # Tests run locally, so a temporary folder stands in for shared storage.
    folder = str(tmp_path_factory.mktemp("checkpoints"))
    session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path
