"""Queries that run the incremental jobs on a data folder's feeds in a temporary warehouse built from its extracts."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillwright.incremental import combined, customers, order_lines, products, repairs
from tillwright.incremental.fact_merge import merge_orders
from tillwright.incremental.loads import split_into_loads, split_feeds_into_loads
from tillwright.incremental.restatement import restate_profit
from tillwright.model.aggregate import GRAIN, mark_changed
from tillwright.model.orders import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES
from tillwright.model.products import dimension as product_dimension
from tillwright.model.shop import Shop
from tillwright.operators.columns import snake_case_columns
from tillwright.plans.bootstrap import STAR_SCHEMA_TABLES, create_temporary_warehouse
from tillwright.reports.profit import coverage_by
from tillwright.warehouse import tables
from tillwright.warehouse.store import Warehouse


def fact_order_merge(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Merge the order feed into the fact table in batches and return the updated table."""
    shop = Shop(spark, data_dir)
    warehouse = create_temporary_warehouse(
        shop, *STAR_SCHEMA_TABLES, tables.FACT_ORDER_QUARANTINE
    )
    for batch in split_into_loads(shop.extract("order_updates"), num_batches):
        merge_orders(warehouse, batch)
    return warehouse.read(tables.FACT_ORDER)


def aggregate_profit_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the profit aggregate incrementally from the order feed and flag the totals that changed."""
    shop = Shop(spark, data_dir)
    warehouse = create_temporary_warehouse(
        shop, *STAR_SCHEMA_TABLES, tables.FACT_ORDER_QUARANTINE, tables.AGGREGATE_PROFIT
    )
    previous_aggregate = warehouse.read(tables.AGGREGATE_PROFIT)
    change_set = merge_orders(warehouse, shop.extract("order_updates"))
    return mark_changed(
        warehouse.read(tables.AGGREGATE_PROFIT), previous_aggregate, change_set.touched
    )


def incremental_refresh(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Update the warehouse incrementally from all three feeds and summarize each aggregate group."""
    shop = Shop(spark, data_dir)
    warehouse = create_temporary_warehouse(
        shop, *set(tables.CORE_TABLES) - {tables.BRONZE_ORDERS, tables.BRONZE_CUSTOMERS}
    )
    feeds = [
        shop.extract(f"{name}_updates") for name in ("order", "customer", "product")
    ]
    for batch in split_feeds_into_loads(feeds, num_batches):
        combined.apply_load(warehouse, *batch)
    combined.record_reconciliation(warehouse)

    dfs = (
        warehouse.read(tables.FACT_ORDER).select(
            *GRAIN, "customer_name", "country", lit(1).alias("line")
        ),
        warehouse.read(tables.FACT_ORDER_QUARANTINE).select(
            *GRAIN, "customer_name", lit(1).alias("quarantined")
        ),
        warehouse.read(tables.AGGREGATE_PROFIT),
    )
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return unioned.groupBy(*GRAIN, "customer_name").agg(
        F.max("country").alias("country"),
        count("line").alias("line_count"),
        count("quarantined").alias("quarantined_lines"),
        F.max("total_profit").alias("total_profit"),
    )


def order_line_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed into ``bronze.orders`` and return each line with its upsert action."""
    shop = Shop(spark, data_dir)
    warehouse = create_temporary_warehouse(shop, tables.BRONZE_ORDERS)
    result = order_lines.upsert_order_lines(warehouse, shop.extract("order_updates"))
    return result.with_actions(
        snake_case_columns(
            warehouse.read(tables.BRONZE_ORDERS.plus(tables.VERSION_SCHEMA))
        )
    )


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer feed into the dimension and return each customer with its upsert action."""
    shop = Shop(spark, data_dir)
    warehouse = create_temporary_warehouse(
        shop, tables.DIM_CUSTOMER, tables.DIM_CUSTOMER_QUARANTINE
    )
    result = customers.upsert_customers(warehouse, shop.extract("customer_updates"))
    return result.with_actions(warehouse.read(customers.DIMENSION))


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the listing feed to the product dimension, reselecting each product's cheapest listing."""
    shop = Shop(spark, data_dir)
    product_tables = (tables.DIM_PRODUCT, tables.DIM_PRODUCT_QUARANTINE)
    warehouse = create_temporary_warehouse(
        shop, tables.BRONZE_PRODUCTS, *product_tables
    )
    products.upsert_products(warehouse, shop.extract("product_updates"))
    return products.with_listing_counts(*map(warehouse.read, product_tables))


def fact_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quarantined order lines against the updated dimensions and flag the resolved ones."""
    shop = Shop(spark, data_dir)
    warehouse = create_temporary_warehouse(
        shop, *STAR_SCHEMA_TABLES, tables.FACT_ORDER_QUARANTINE
    )
    replayed = repairs.replay_quarantine(
        warehouse, _get_updated_customers(warehouse, shop), _get_updated_products(shop)
    )
    line_columns = ("row_id", "order_id", "customer_id", "product_id", "year", "profit")
    return replayed.select(
        *line_columns, *CUSTOMER_ATTRIBUTES, *PRODUCT_ATTRIBUTES, "resolved"
    )


def fact_year_backfill(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Backfill one year of the fact table from the updated dimensions and summarize all years."""
    shop = Shop(spark, data_dir)
    warehouse = create_temporary_warehouse(shop, *STAR_SCHEMA_TABLES)
    repairs.backfill_year(
        warehouse,
        year,
        _get_updated_customers(warehouse, shop),
        _get_updated_products(shop),
    )
    return coverage_by(warehouse.read(tables.FACT_ORDER), "year", "category")


def profit_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how reported profit changes after order corrections and then after product updates."""
    shop = Shop(spark, data_dir)
    updates = shop.extract("order_updates")
    return restate_profit(
        shop.raw_orders, updates, shop.dim_product, _get_updated_products(shop)
    )


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every customer attribute that the feed overwrites, since the dimension keeps no history."""
    shop = Shop(spark, data_dir)
    return customers.build_change_log(
        shop.dim_customer, shop.extract("customer_updates")
    )


def gated_daily_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the order feed by day and publish a day only if all its lines are valid."""
    return order_lines.publish_daily_loads(
        Warehouse.temporary(spark), Shop(spark, data_dir).extract("order_updates")
    )


def _get_updated_customers(warehouse: Warehouse, shop: Shop) -> DataFrame:
    return customers.apply_updates(
        warehouse.read(tables.DIM_CUSTOMER), shop.extract("customer_updates")
    ).rows


def _get_updated_products(shop: Shop) -> DataFrame:
    return product_dimension(
        products.apply_listing_updates(
            shop.raw_products, shop.extract("product_updates")
        )
    )
