"""Reports built directly from the extracts in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.model.orders import with_customers
from tillwright.model.products import select_listings
from tillwright.model.shop import Shop
from tillwright.plans.bootstrap import STAR_SCHEMA_TABLES, create_temporary_warehouse
from tillwright.reports import customers, estimates, orders, products, profit
from tillwright.warehouse.tables import FACT_ORDER


def profit_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total profit per order year."""
    return profit.by_year(Shop(spark, data_dir).lines)


def profit_by_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total profit per order year and product category."""
    return profit.by_year_category(Shop(spark, data_dir).product_profits("year"))


def profit_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by total profit."""
    return profit.by_customer(Shop(spark, data_dir).customer_profits())


def profit_by_customer_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customer-year pairs by total profit."""
    return profit.by_customer_year(Shop(spark, data_dir).customer_profits("year"))


def single_year_profit_report(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Write the fact table, then report one year by month and category using partition pruning."""
    return profit.one_year(
        create_temporary_warehouse(Shop(spark, data_dir), *STAR_SCHEMA_TABLES).read(
            FACT_ORDER
        ),
        year,
    )


def profit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report profit by year, category and sub-category, with subtotals and a grand total."""
    return profit.with_subtotals(Shop(spark, data_dir).product_lines)


def profit_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer and order counts, revenue, profit and margin per year, country, region and segment."""
    shop = Shop(spark, data_dir)
    return profit.by_market(
        with_customers(shop.lines, shop.dim_customer, "region", "segment")
    )


def monthly_profit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly profit per category, with year-to-date and prior-year values."""
    return profit.monthly_trend(Shop(spark, data_dir).product_lines)


def top_customers_by_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most profitable customers per year and category."""
    return customers.top_per_year_category(Shop(spark, data_dir).fact)


def customer_profit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of total profit contributed by the top customers."""
    return customers.profit_concentration(Shop(spark, data_dir).customer_profits())


def customer_profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the year-over-year profit change by new, retained, returning and lapsed customers."""
    return customers.yearly_bridge(Shop(spark, data_dir).customer_profits("year"))


def customer_cohort_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and profit for customer cohorts defined by first purchase month."""
    return customers.cohorts(Shop(spark, data_dir).customer_lines)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, order frequency and profit (RFM)."""
    return customers.rfm_scores(Shop(spark, data_dir).customer_lines)


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products with negative total profit."""
    shop = Shop(spark, data_dir)
    return products.find_unprofitable_products(shop.raw_orders, shop.dim_product)


def profit_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the discount level at which each sub-category becomes unprofitable."""
    return products.by_discount(Shop(spark, data_dir).product_lines)


def list_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's selling price with its list price in the customer's state."""
    shop = Shop(spark, data_dir)
    return products.list_price_variance(
        shop.raw_orders, shop.dim_customer, select_listings(shop.raw_products)
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines by order, also showing orders whose lines have conflicting customers."""
    return orders.totals_by_order(Shop(spark, data_dir).lines)


def ship_delay_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the days from order to shipment per year and ship mode."""
    return orders.ship_delays(Shop(spark, data_dir).lines)


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and order counts per year and category, with subtotals."""
    return estimates.customer_reach(Shop(spark, data_dir).product_lines)


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of line profit per year and sub-category."""
    return estimates.profit_quantiles(Shop(spark, data_dir).product_lines)


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers and products that appear on at least 1% of order lines."""
    return estimates.find_heavy_hitters(
        Shop(spark, data_dir).raw_orders, ["customer_id", "product_id"]
    )


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 50 fact rows per year and category for manual review."""
    return estimates.audit_sample(Shop(spark, data_dir).product_lines)
