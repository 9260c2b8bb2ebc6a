"""Helpers of the text-preparation tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
