"""Data quality checks and audits for the extracts in a data directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwright import scratch
from tillwright.model import customers, orders, products
from tillwright.model.aggregate import aggregate_profit, reconcile
from tillwright.model.shop import Shop
from tillwright.quality import dimension_audits, line_audits, suites
from tillwright.quality.profile import profile_columns
from tillwright.quality.rules import require_schema
from tillwright.warehouse.tables import (
    AGGREGATE_PROFIT,
    BRONZE_TABLES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_ORDER,
)


def bronze_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw tables are non-empty and that every order line has a customer id and a product id."""
    shop = Shop(spark, data_dir)
    findings_dfs = [
        suites.check_bronze(source, shop.extract(f"raw_{source}")).select(
            lit(source).alias("table_name"), "*"
        )
        for source in BRONZE_TABLES
    ]
    return reduce(DataFrame.unionByName, findings_dfs)


def dim_customer_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the customer rules before cleaning (non-blocking) and after cleaning (blocking)."""
    shop = Shop(spark, data_dir)
    raw_findings_df = suites.check_customers(shop.raw_customers).withColumn(
        "blocking", lit(False)
    )
    dim_findings_df = suites.check_customers(
        require_schema(shop.dim_customer, DIM_CUSTOMER)
    )
    return raw_findings_df.selectExpr("'raw' AS stage", "*").unionByName(
        dim_findings_df.selectExpr("'dimension' AS stage", "*")
    )


def dim_product_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the product dimension is non-empty, has unique ids and contains every quarantined id."""
    shop = Shop(spark, data_dir)
    dim_df = require_schema(shop.dim_product, DIM_PRODUCT)
    return suites.check_products(dim_df, products.quarantine(shop.raw_products))


def fact_order_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fact table's keys, dates, derived columns and dimension joins, and that losses are preserved."""
    return suites.check_fact(require_schema(Shop(spark, data_dir).fact, FACT_ORDER))


def aggregate_profit_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the aggregate is non-empty, has a unique grain, preserves losses and reconciles with the fact."""
    shop = Shop(spark, data_dir)
    aggregate_df = scratch.checkpoint(
        require_schema(aggregate_profit(shop.fact), AGGREGATE_PROFIT)
    )
    return suites.check_aggregate(aggregate_df, shop.lines)


def profit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact and aggregate grand totals, and report the drift caused by early rounding."""
    shop = Shop(spark, data_dir)
    return reconcile(shop.lines, aggregate_profit(shop.fact))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and quarantine reason for each quarantine table."""
    shop = Shop(spark, data_dir)
    return line_audits.quarantine_counts(
        customers.quarantine(shop.raw_customers),
        products.quarantine(shop.raw_products),
        orders.quarantine(shop.fact),
    )


def order_line_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the blocking rule violations per order line, to help troubleshoot a failed quality gate."""
    return line_audits.find_violations(Shop(spark, data_dir).raw_orders)


def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate line ids, and the profit that exact duplicates add to the reports."""
    return line_audits.find_duplicate_lines(Shop(spark, data_dir).raw_orders)


def unmatched_key_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why quarantined lines matched no customer or product, with the affected profit per id."""
    shop = Shop(spark, data_dir)
    quarantine_df = customers.quarantine(shop.raw_customers)
    customer_causes_df = line_audits.unmatched_customers(
        shop.raw_orders, shop.dim_customer, quarantine_df
    )
    return customer_causes_df.unionByName(
        line_audits.unmatched_products(shop.raw_orders, shop.dim_product)
    )


def customer_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the before and after values of each customer field changed by cleaning."""
    return dimension_audits.cleaning_changes(Shop(spark, data_dir).raw_customers)


def customer_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer ids, and the conflicting attributes that deduplication resolves."""
    return dimension_audits.customer_conflicts(Shop(spark, data_dir).raw_customers)


def product_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the states, categories and prices of each duplicate product id."""
    return dimension_audits.price_conflicts(Shop(spark, data_dir).raw_products)


def unused_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers and products that no order line references."""
    shop = Shop(spark, data_dir)
    return dimension_audits.find_unreferenced_rows(
        shop.raw_orders, shop.dim_customer, shop.dim_product
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three raw tables for nulls, blanks, padding and distinct values."""
    shop = Shop(spark, data_dir)
    return profile_columns(
        {
            name: shop.extract(name)
            for name in ("raw_orders", "raw_customers", "raw_products")
        }
    )
