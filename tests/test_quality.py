"""Tests with a failing case for every data quality rule. The malformed names and phone numbers are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support import customer, create_df, line, product
from tillwright.quality import suites
from tillwright.quality.rules import (
    collect_findings,
    failed_rules,
    check_schema,
    require_schema,
)
from tillwright.sources.schemas import CUSTOMER_SCHEMA, ORDER_SCHEMA, PRODUCT_SCHEMA
from tillwright.warehouse.tables import (
    AGGREGATE_SCHEMA,
    BRONZE_ORDERS,
    FACT_ORDER,
    FACT_SCHEMA,
)

DAY = date(2022, 3, 5)
FACT_LINE = line(order_date=DAY, ship_date=DAY, profit=-1.005) | {
    "year": 2022,
    "profit_rounded": -1.01,
    "customer_name": "Ann Lee",
    "category": "Yard",
}


def get_failed_rules(findings) -> dict[str, bool]:
    """Map the name of each failed rule to whether it is blocking."""
    return {
        finding.rule: finding.blocking
        for finding in collect_findings(findings)
        if not finding.passed
    }


def test_bronze_rules_accept_source_column_names(spark):
    orders_df = BRONZE_ORDERS.conform(
        create_df(spark, ORDER_SCHEMA, line(customer_id=None, product_id=""))
    )
    assert get_failed_rules(suites.check_bronze("orders", orders_df)) == {
        "null_customer_id": True
    }
    assert get_failed_rules(
        suites.check_bronze("products", create_df(spark, PRODUCT_SCHEMA))
    ) == {"has_rows": True}


@pytest.mark.parametrize(
    ("fault", "rules"),
    [
        ({}, []),
        ({"customer_id": None}, ["duplicate_id"]),
        ({"customer_id": "c-1"}, ["id_not_upper"]),
        ({"customer_name": None}, ["blank_name"]),
        ({"customer_name": "Ann 2"}, ["name_digit", "name_symbol"]),
        ({"customer_name": "Ann-"}, ["name_edge_hyphen"]),
        ({"customer_name": "Ann \tLee"}, ["name_space_run"]),
        ({"customer_name": "Ann "}, ["name_untrimmed"]),
        ({"phone": "#ERROR!"}, ["phone_error"]),
        ({"phone": "-12"}, ["phone_negative"]),
    ],
)
def test_customer_rules(spark, fault, rules):
    customers_df = create_df(
        spark, CUSTOMER_SCHEMA, customer(customer_id=None), customer(**fault)
    )
    assert get_failed_rules(suites.check_customers(customers_df)) == dict.fromkeys(
        rules, True
    )


def test_product_rules(spark):
    product_df = create_df(spark, PRODUCT_SCHEMA, product())
    empty_df = create_df(spark, PRODUCT_SCHEMA)
    assert get_failed_rules(suites.check_products(product_df, product_df)) == {}
    assert get_failed_rules(
        suites.check_products(product_df.union(product_df), empty_df)
    ) == {"duplicate_id": True, "has_quarantined_rows": False}
    assert get_failed_rules(suites.check_products(empty_df, product_df)) == {
        "has_rows": True,
        "quarantined_id_missing": True,
    }


@pytest.mark.parametrize(
    ("fault", "rules"),
    [
        ({}, {}),
        ({"order_id": None}, {"null_order_id": True}),
        ({"order_date": None}, {"null_order_date": True}),
        ({"ship_date": None}, {"null_ship_date": True}),
        ({"ship_date": date(2022, 3, 4)}, {"ship_before_order": True}),
        ({"year": 2021}, {"year_mismatch": True}),
        ({"profit_rounded": -1.0}, {"rounding_mismatch": True}),
        ({"profit": None}, {"has_losses": False}),
        (
            {"customer_name": None, "category": None},
            {"has_names": True, "has_categories": True},
        ),
    ],
)
def test_fact_rules(spark, fault, rules):
    assert (
        get_failed_rules(
            suites.check_fact(create_df(spark, FACT_SCHEMA, FACT_LINE | fault))
        )
        == rules
    )


def test_aggregate_rules(spark):
    fact_df = create_df(spark, FACT_SCHEMA, FACT_LINE)
    valid_df = create_df(spark, AGGREGATE_SCHEMA, {"total_profit": -1.01})
    duplicate_grain_df = create_df(
        spark, AGGREGATE_SCHEMA, {"total_profit": 1.0}, {"customer_name": "Ann Lee"}
    )
    assert get_failed_rules(suites.check_aggregate(valid_df, fact_df)) == {}
    assert get_failed_rules(suites.check_aggregate(duplicate_grain_df, fact_df)) == {
        "duplicate_grain": True,
        "has_negative_totals": False,
        "total_mismatch": True,
    }


def test_schema_rules_allow_extra_columns(spark):
    fact_df = create_df(spark, FACT_SCHEMA).withColumn("note", lit(1))
    assert require_schema(fact_df, FACT_ORDER) is fact_df
    invalid_df = fact_df.withColumn("ship_date", lit("")).withColumnRenamed(
        "country", "Home Country"
    )
    assert failed_rules(check_schema(invalid_df, FACT_ORDER)) == [
        "missing_column",
        "not_snake_case",
        "wrong_type",
    ]
    with pytest.raises(ValueError, match="gold.fact_order"):
        require_schema(invalid_df, FACT_ORDER)
