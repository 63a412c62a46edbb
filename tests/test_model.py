"""Tests for the star schema: transformations on hand-written rows, and physical plans."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support import customer, create_df, line, get_physical_plan, product, values
from tillwright.model import customers, orders, products
from tillwright.model.aggregate import aggregate_profit, reconcile
from tillwright.model.shop import Shop
from tillwright.sources.schemas import CUSTOMER_SCHEMA, ORDER_SCHEMA, PRODUCT_SCHEMA
from tillwright.warehouse.tables import BRONZE_CUSTOMERS


def build_fact(spark, *lines):
    dim_product = create_df(
        spark,
        PRODUCT_SCHEMA,
        product(),
        product(product_id="P-2", category=None),
        product(product_id=None),
    )
    dim_customer = create_df(
        spark, CUSTOMER_SCHEMA, customer(), customer(customer_id=None)
    )
    return orders.fact(
        create_df(spark, ORDER_SCHEMA, *lines), dim_customer, dim_product
    )


def test_deduplicates_customers_by_normalised_id_without_mixing_rows(spark):
    rows = [
        customer(customer_id=" c-1 ", city="Ayr"),
        customer(email="z@example.com", phone="-4021"),
    ]
    raw_df = BRONZE_CUSTOMERS.conform(create_df(spark, CUSTOMER_SCHEMA, *rows))
    assert values(
        customers.dimension(raw_df), "customer_id", "email", "phone", "city"
    ) == [("C-1", "z@example.com", None, None)]
    assert values(customers.quarantine(raw_df)) == []


def test_blank_name_check_runs_before_cleaning(spark):
    names = [None, "   ", "12345"]
    raw_df = create_df(
        spark,
        CUSTOMER_SCHEMA,
        *(customer(customer_name=name, phone="#ERROR!") for name in names),
    )
    assert values(customers.quarantine(raw_df), "customer_name", "phone") == [
        (None, "#ERROR!"),
        ("", "#ERROR!"),
    ]
    assert values(customers.dimension(raw_df), "customer_name", "phone") == [("", None)]


@pytest.mark.parametrize(
    ("prices", "by_value", "as_text"),
    [
        (["9.5", "100.2"], "9.5", "100.2"),
        ([None, "", "$1", "2"], "2", None),
        (["9.50", "9.5"], "9.5", "9.5"),
        (
            ["-1.00000000000000001", "-1.00000000000000002"],
            "-1.00000000000000002",
            "-1.00000000000000001",
        ),
    ],
)
def test_keeps_cheapest_listing_and_quarantines_all_duplicates(
    spark, prices, by_value, as_text
):
    raw_df = create_df(
        spark, PRODUCT_SCHEMA, *(product(price_per_product=price) for price in prices)
    )
    assert values(products.dimension(raw_df), "price_per_product") == [(by_value,)]
    assert values(products.dimension(raw_df, "text"), "price_per_product") == [
        (as_text,)
    ]
    assert products.quarantine(raw_df).count() == len(prices)


def test_null_product_ids_are_not_treated_as_duplicates(spark):
    raw_df = create_df(
        spark, PRODUCT_SCHEMA, product(product_id=None), product(product_id=None)
    )
    assert (
        products.dimension(raw_df).count(),
        products.quarantine(raw_df).count(),
    ) == (2, 0)


def test_unmatched_lines_are_quarantined_and_retained_in_fact(spark):
    unmatched_keys = [
        {"customer_id": "c-1"},
        {"customer_id": None},
        {"product_id": "P-2"},
        {"product_id": None},
    ]
    matched_line = line(
        row_id=9, order_date="31/12/2021", ship_date="pending", profit=1.005
    )
    fact_df = build_fact(
        spark,
        matched_line,
        *(line(row_id=i, **keys) for i, keys in enumerate(unmatched_keys)),
    )
    assert values(orders.quarantine(fact_df), "row_id") == [(0,), (1,), (2,), (3,)]
    *unmatched_rows, matched_row = values(
        fact_df,
        "row_id",
        "order_date",
        "ship_date",
        "year",
        "profit_rounded",
        "country",
        "category",
    )
    assert len(unmatched_rows) == 4 and matched_row == (
        9,
        date(2021, 12, 31),
        None,
        2021,
        1.01,
        "Norland",
        "Yard",
    )


def test_reconciliation_tolerates_per_group_rounding(spark):
    fact_df = build_fact(
        spark, *(line(customer_id=customer_id, profit=0.004) for customer_id in "ABC")
    )
    aggregate_df = aggregate_profit(fact_df)
    assert values(reconcile(fact_df, aggregate_df)) == [
        (0.01, 0.0, 0.0, 3, -0.01, False, True)
    ]
    assert values(reconcile(fact_df, aggregate_df, Decimal(0)), "reconciled") == [
        (False,)
    ]


def test_fact_plan_broadcasts_small_dimensions_and_has_no_python_udfs(
    spark, sample_dir
):
    plan = get_physical_plan(Shop(spark, sample_dir).fact)
    assert (
        plan.count("BroadcastHashJoin") == 2
        and "Python" not in plan
        and "SortMergeJoin" not in plan
    )


def test_fact_plan_respects_broadcast_threshold(spark, sample_dir, no_broadcast):
    assert "Broadcast" not in get_physical_plan(Shop(spark, sample_dir).fact)
