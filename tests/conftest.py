"""Shared fixtures: one local Spark session and the landed test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; tests that read landed tables are skipped when it is not set.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from kinoscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="kinoscope-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(_data_root() / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(_data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    root = _data_root()
    odd = root / "odd"
    if not odd.exists():
        odd = root.parent / "odd"
    if not odd.exists():
        pytest.skip("no odd-rows folder next to the test data")
    return str(odd)


def rows(df, *cols):
    """Rows of ``df`` (optionally a column subset) as sorted tuples."""
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=repr)
