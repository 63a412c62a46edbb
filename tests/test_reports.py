"""Tests for report sort order, physical plans and approximation error bounds."""

from __future__ import annotations
from collections import Counter

import pytest

from tests.support import (
    sort_rows,
    get_physical_plan,
    read_extract_rows,
    run_sql,
    values,
)
from tillwright.reports import queries


@pytest.fixture
def fact(data_dir) -> list[dict]:
    return run_sql(data_dir, "fact_order").to_pylist()


@pytest.mark.parametrize(
    "report", [queries.profit_by_year, queries.profit_by_year_category]
)
def test_yearly_reports_sort_ascending_with_nulls_first(spark, awkward_dir, report):
    keys = [tuple(row)[:-1] for row in report(spark, awkward_dir).collect()]
    assert keys[0][0] is None and keys == sort_rows(keys)


@pytest.mark.parametrize(
    "report", [queries.profit_by_customer, queries.profit_by_customer_year]
)
def test_customer_reports_sort_descending_with_nulls_last(spark, awkward_dir, report):
    totals = [(row.total_profit,) for row in report(spark, awkward_dir).collect()]
    assert totals == sort_rows(totals)[::-1]


def test_report_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(queries.profit_by_year(spark, sample_dir))
    assert (
        "ReadSchema: struct<order_date:string,profit:double>" in plan
        and "Join" not in plan
    )


def test_single_year_report_prunes_partitions(spark, awkward_dir):
    plan = get_physical_plan(queries.single_year_profit_report(spark, awkward_dir))
    assert "= 2023)" in plan.partition("PartitionFilters: [")[2].partition("]")[0]


@pytest.mark.parametrize(
    "report", [queries.top_customers_by_year_category, queries.stratified_audit_sample]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, report):
    plan_nodes = get_physical_plan(report(spark, sample_dir)).splitlines()
    assert any("WindowGroupLimit" in node and "Partial" in node for node in plan_nodes)


def test_approx_dominant_keys_finds_all_frequent_keys_and_excludes_rare_keys(
    spark, data_dir
):
    lines = read_extract_rows(data_dir, "raw_orders")
    counts = Counter(
        (key, row[key])
        for row in lines
        for key in ("customer_id", "product_id")
        if row[key] is not None
    )
    estimates = {
        row[:2]: row[2] for row in values(queries.approx_dominant_keys(spark, data_dir))
    }
    assert (
        estimates.keys()
        >= {key for key, count in counts.items() if count >= 0.01 * len(lines)}
        != set()
    )
    for key, estimate in estimates.items():
        assert counts[key] >= 0.005 * len(lines) >= abs(estimate - counts[key])
