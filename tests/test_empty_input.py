"""Tests that every named query handles empty input tables."""

from __future__ import annotations

import pytest

from tillwright.cli import discover_queries

# These queries report on tables, rules or columns, so they return rows even for empty input.
FIXED_ROW_COUNTS = {
    "full_refresh": 10,
    "gated_refresh_status": 8,
    "refresh_findings": 11,
    "warehouse_schema_checks": 102,
    "reopened_warehouse": 10,
    "bronze_checks": 5,
    "dim_customer_checks": 22,
    "dim_product_checks": 4,
    "fact_order_checks": 10,
    "aggregate_profit_checks": 4,
    "profit_reconciliation": 1,
    "quarantine_summary": 3,
    "raw_column_profile": 28,
}


@pytest.mark.parametrize("data_dir", ["empty_dir"], indirect=True)
@pytest.mark.parametrize("query", discover_queries().values())
def test_query_handles_empty_input(result_of, data_dir, query):
    assert len(result_of(query, data_dir).collect()) == FIXED_ROW_COUNTS.get(
        query.__name__, 0
    )
