"""Order line audits: rule violations, duplicates, unmatched keys and their profit impact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillwright.functions.money import exact, round_money, total
from tillwright.functions.text import normalize_key
from tillwright.model.orders import parse_order_lines
from tillwright.operators.columns import snake_case_columns
from tillwright.operators.keys import rows_with_duplicate_key
from tillwright.quality.suites import LINE_VIOLATIONS
from tillwright.sources import schemas

# The quarantine tables, and the reason reported for each.
QUARANTINE_REASONS = {
    "dim_customer_quarantine": "Null or empty customer name",
    "dim_product_quarantine": "Duplicate product ID",
    "fact_order_quarantine": "No matching customer or product",
}


def quarantine_counts(
    customers_df: DataFrame, products_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Return the row count and quarantine reason for each of the three quarantine tables."""
    count_dfs = [
        df.agg(
            lit(name).alias("quarantine_table"),
            lit(reason).alias("reason"),
            count("*").alias("row_count"),
        )
        for df, (name, reason) in zip(
            (customers_df, products_df, lines_df),
            QUARANTINE_REASONS.items(),
            strict=True,
        )
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def find_violations(raw_orders_df: DataFrame) -> DataFrame:
    """Return one row per order line and violated blocking rule, with the raw source values."""
    raw_values = struct(
        "row_id", "order_id", "customer_id", "product_id", "order_date", "ship_date"
    )
    lines_df = parse_order_lines(
        snake_case_columns(raw_orders_df).withColumn("delivered", raw_values)
    )
    violated_rules = array(
        *(when(expr(predicate), rule) for rule, predicate in LINE_VIOLATIONS.items())
    )
    return lines_df.select(explode(violated_rules).alias("rule"), "delivered.*").filter(
        col("rule").isNotNull()
    )


def find_duplicate_lines(raw_orders_df: DataFrame) -> DataFrame:
    """Return each duplicate ``row_id`` and the profit that its exact duplicates add to the reports."""
    duplicates_df = rows_with_duplicate_key(snake_case_columns(raw_orders_df), "row_id")
    variants_df = duplicates_df.groupBy(*schemas.ORDER_SCHEMA.fieldNames()).count()
    surplus_profit = F.sum(exact("profit") * (col("count") - 1))
    per_id_df = variants_df.groupBy("row_id").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_rows"),
        round_money(zeroifnull(surplus_profit)).alias("surplus_profit"),
    )
    return per_id_df.filter(col("row_count") > 1)


def unmatched_customers(
    lines_df: DataFrame, dim_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Classify each unmatched customer id by cause: null_key, spelling, nameless or unknown."""
    dim_ids_df = _normalized_ids(dim_df, "customer_id", "in_dimension")
    quarantined_ids_df = _normalized_ids(quarantine_df, "customer_id", "in_quarantine")
    unmatched_df = _totals_by_key(lines_df, "customer_id").join(
        dim_df, "customer_id", "left_anti"
    )
    cause = (
        when(col("customer_id").isNull(), "null_key")
        .when(col("in_dimension"), "spelling")
        .when(col("in_quarantine"), "nameless")
        .otherwise("unknown")
    )
    flagged_df = unmatched_df.join(dim_ids_df, "folded", "left").join(
        quarantined_ids_df, "folded", "left"
    )
    return _cause_report(flagged_df.withColumn("cause", cause), "customer")


def unmatched_products(lines_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Classify each product id with a failed category lookup by cause: null_key, no_category, spelling or unknown."""
    categories_df = dim_df.select(
        "product_id", "category", lit(True).alias("is_listed")
    )
    unmatched_df = (
        _totals_by_key(lines_df, "product_id")
        .join(categories_df, "product_id", "left")
        .filter("category IS NULL")
    )
    cause = (
        when(col("product_id").isNull(), "null_key")
        .when(col("is_listed"), "no_category")
        .when(col("in_dimension"), "spelling")
        .otherwise("unknown")
    )
    flagged_df = unmatched_df.join(
        _normalized_ids(dim_df, "product_id", "in_dimension"), "folded", "left"
    )
    return _cause_report(flagged_df.withColumn("cause", cause), "product")


def _totals_by_key(lines_df: DataFrame, key: str) -> DataFrame:
    """Aggregate line count and profit per key. Matching needs only the key, so pre-aggregating avoids join skew."""
    per_id_df = lines_df.groupBy(key).agg(
        count("*").alias("line_count"), total("profit").alias("total_profit")
    )
    return per_id_df.withColumn("folded", normalize_key(col(key)))


def _normalized_ids(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    return df.select(
        normalize_key(col(key)).alias("folded"), lit(True).alias(flag_col)
    ).distinct()


def _cause_report(classified_df: DataFrame, dim_name: str) -> DataFrame:
    key_value = col(f"{dim_name}_id").alias("key_value")
    return classified_df.select(
        lit(dim_name).alias("side"), key_value, "cause", "line_count", "total_profit"
    )
