"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from batchguard.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", 8, app_name="batchguard-tests",
                          extra={"spark.ui.showConsoleProgress": "false"})
    # Each test run writes its zones under a folder of its own.
    session.conf.set("batchguard.zones", tempfile.mkdtemp(prefix="batchguard-test-zones-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)
