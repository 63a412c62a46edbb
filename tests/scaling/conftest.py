"""Fixtures for the scaling tests."""

from __future__ import annotations

import pytest

from tillwright.session import settings_changed


@pytest.fixture
def large_tables(spark, no_broadcast):
    """Disable automatic broadcast joins to simulate large tables, and disable AQE so shuffles can be measured."""
    with settings_changed(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield
