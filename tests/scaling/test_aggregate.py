"""Scaling tests for data quality checks on the profit aggregate."""

from __future__ import annotations

from tests.support import create_df, count_shuffled_rows, values
from tillwright.quality import suites
from tillwright.warehouse.tables import AGGREGATE_PROFIT, FACT_ORDER


def test_grain_check_shuffles_only_candidate_duplicates(spark, warehouse, large_tables):
    groups = [
        {"year": 2022, "customer_id": f"C-{i}", "total_profit": 0.0}
        for i in range(2000)
    ]
    hash_collisions = [{"category": "Yard"}, {"sub_category": "Yard"}]
    aggregate_df = create_df(
        spark,
        AGGREGATE_PROFIT.schema,
        *groups,
        *hash_collisions,
        groups[0],
        groups[0],
        {},
        {},
    )
    findings_df = suites.check_aggregate(
        warehouse.replace(AGGREGATE_PROFIT, aggregate_df),
        create_df(spark, FACT_ORDER.schema),
    )
    assert count_shuffled_rows(findings_df) < 200
    assert dict(values(findings_df, "rule", "observed")) == {
        "has_rows": 2006,
        "duplicate_grain": 3,
        "has_negative_totals": 0,
        "total_mismatch": 0,
    }
