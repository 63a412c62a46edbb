"""Data quality rule suites per table. Rules that describe typical data rather than valid data only warn."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, trim, upper, year

from tillwright.functions.money import round_money
from tillwright.functions.text import (
    INVALID_NAME_CHAR_PATTERN,
    NEGATIVE_PHONE_PATTERN,
    PHONE_ERROR,
    is_blank,
)
from tillwright.model.aggregate import GRAIN, reconcile
from tillwright.model.orders import is_loss
from tillwright.operators import sieve
from tillwright.operators.columns import snake_case_columns
from tillwright.operators.keys import should_prefilter
from tillwright.quality.rules import (
    Rule,
    evaluate_rules,
    evaluate_referential_integrity,
    expect_canonical,
    expect_derived,
    expect_rows,
    expect_any,
    expect_unique,
    expect_none,
)

# Row-level violation predicates for order lines with parsed dates. Shared by quality gates,
# violation reports and feed monitors to keep them consistent.
KEY_VIOLATIONS = {
    "null_order_id": "order_id IS NULL",
    "null_customer_id": "customer_id IS NULL",
    "null_product_id": "product_id IS NULL",
}
DATE_VIOLATIONS = {
    "null_order_date": "order_date IS NULL",
    "null_ship_date": "ship_date IS NULL",
    "ship_before_order": "ship_date < order_date",
}
LINE_VIOLATIONS = KEY_VIOLATIONS | DATE_VIOLATIONS


def has_any_violation(violations: dict[str, str]) -> Column:
    """Return a condition that is true when an order line matches any of the violation predicates."""
    return reduce(or_, map(expr, violations.values()))


def _expect_no_violations(*names: str) -> list[Rule]:
    return [expect_none(name, expr(LINE_VIOLATIONS[name])) for name in names]


def check_bronze(source: str, df: DataFrame) -> DataFrame:
    """Check that the source is non-empty and, for orders, that customer and product ids are not null."""
    rules = [expect_rows()]
    if source == "orders":
        rules += _expect_no_violations("null_customer_id", "null_product_id")
    return evaluate_rules(snake_case_columns(df), rules)


def check_customers(customers_df: DataFrame) -> DataFrame:
    """Check that ids are unique and uppercase, names are clean, and phone numbers are not corrupt."""
    name = col("customer_name")
    phone = col("phone")
    rules = [
        expect_rows(),
        expect_unique("duplicate_id", "customer_id"),
        expect_none("blank_name", is_blank(name)),
        expect_none("name_digit", name.rlike(r"\d")),
        expect_none("name_symbol", name.rlike(INVALID_NAME_CHAR_PATTERN)),
        expect_none("name_edge_hyphen", name.startswith("-") | name.endswith("-")),
        expect_none("name_space_run", name.rlike(r"\s{2}")),
        expect_canonical("name_untrimmed", "customer_name", trim),
        expect_canonical("id_not_upper", "customer_id", upper),
        expect_none("phone_error", phone == PHONE_ERROR),
        expect_none("phone_negative", phone.rlike(NEGATIVE_PHONE_PATTERN)),
    ]
    return evaluate_rules(customers_df, rules)


def check_products(dim_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Check that ids are unique and that deduplication retained a row for every duplicate id."""
    return (
        evaluate_rules(
            dim_df, [expect_rows(), expect_unique("duplicate_id", "product_id")]
        )
        .unionByName(
            evaluate_rules(
                quarantine_df, [expect_rows("has_quarantined_rows", blocking=False)]
            )
        )
        .unionByName(
            evaluate_referential_integrity(
                "quarantined_id_missing", quarantine_df, dim_df, "product_id"
            )
        )
    )


def check_fact(fact_df: DataFrame) -> DataFrame:
    """Check for non-null order ids, valid dates, consistent derived columns and matches in both dimension joins."""
    rules = [
        expect_rows(),
        *_expect_no_violations("null_order_id", *DATE_VIOLATIONS),
        expect_derived("year_mismatch", "year", year("order_date")),
        expect_derived(
            "rounding_mismatch", "profit_rounded", round_money(col("profit"))
        ),
        expect_any("has_losses", is_loss(), blocking=False),
        expect_any("has_names", col("customer_name").isNotNull()),
        expect_any("has_categories", col("category").isNotNull()),
    ]
    return evaluate_rules(fact_df, rules)


def check_aggregate(aggregate_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Check that the grain is unique and the grand total matches the fact table within rounding tolerance."""
    non_empty_rule = expect_rows()
    unique_rule = expect_unique("duplicate_grain", *GRAIN)
    negative_totals_rule = expect_any(
        "has_negative_totals", col("total_profit") < 0, blocking=False
    )
    if should_prefilter(aggregate_df):
        duplicate_findings_df = evaluate_rules(
            sieve.find_duplicate_candidates(aggregate_df, GRAIN), [unique_rule]
        )
        findings_df = evaluate_rules(
            aggregate_df, [non_empty_rule, negative_totals_rule]
        ).unionByName(duplicate_findings_df)
    else:
        findings_df = evaluate_rules(
            aggregate_df, [non_empty_rule, unique_rule, negative_totals_rule]
        )
    reconciliation_df = evaluate_rules(
        reconcile(fact_df, aggregate_df),
        [expect_none("total_mismatch", ~col("reconciled"))],
    )
    return findings_df.unionByName(reconciliation_df)
