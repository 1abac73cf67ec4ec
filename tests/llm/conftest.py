"""Fixture for the smallest sample dataset, used for operators with a slow reference implementation."""

from __future__ import annotations

import os

import pytest

from tests.support import Tables


@pytest.fixture(scope="session")
def small_sample() -> Tables:
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
