"""Fixtures for the corpus operators."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
