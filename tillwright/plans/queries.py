"""Run the full refresh or an individual task from a data folder into a temporary warehouse.

A standalone task records its data quality findings but publishes even if rules fail, so that tables
built from dirty data can be inspected.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tillwright.model import orders, products
from tillwright.model.shop import Shop
from tillwright.operators.columns import snake_case_columns
from tillwright.plans import tasks
from tillwright.plans.bootstrap import (
    DIMENSIONS,
    STAR_SCHEMA_TABLES,
    create_temporary_warehouse,
)
from tillwright.plans.refresh import refresh
from tillwright.plans.runs import Run, read_findings
from tillwright.session import create_literal_df
from tillwright.sources import landing
from tillwright.sources.archive import restore_landing_folder
from tillwright.warehouse import tables
from tillwright.warehouse.inventory import compute_control_totals, describe_columns
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import Table


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all ten tables and the reports from the uploaded files, and return each table's control totals."""
    warehouse = Warehouse.temporary(spark)
    result = refresh(
        warehouse, restore_landing_folder(spark, data_dir, *landing.SOURCES)
    )
    return compute_control_totals(warehouse, result.published)


def refresh_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the uploaded files, and return every evaluated rule with its observed value."""
    warehouse = Warehouse.temporary(spark)
    refresh(warehouse, restore_landing_folder(spark, data_dir, *landing.SOURCES))
    return read_findings(warehouse).drop("run")


def gated_refresh_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh on the raw extracts and report which tasks passed, failed their quality gate or were skipped."""
    shop = Shop(spark, data_dir)
    result = refresh(
        Warehouse.temporary(spark),
        {name: shop.extract(f"raw_{name}") for name in tables.BRONZE_TABLES},
    )
    rows = [
        (outcome.task, outcome.status, ",".join(outcome.failed_rules) or None)
        for outcome in result.outcomes
    ]
    return create_literal_df(
        spark, rows, "task string, status string, failed_rules string"
    )


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a refresh in the fact task, resume it, and return the aggregate."""

    def interrupt_before_fact(table: Table) -> None:
        if table == tables.FACT_ORDER_QUARANTINE:
            raise InterruptedError("stopped for the rehearsal")

    warehouse = Warehouse.temporary(spark)
    landing_dir = restore_landing_folder(spark, data_dir, *landing.SOURCES)
    with suppress(InterruptedError):
        refresh(warehouse, landing_dir, on_publish=interrupt_before_fact)
    refresh(warehouse, landing_dir)
    return warehouse.read_or_empty(tables.AGGREGATE_PROFIT)


def bronze_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded JSON order documents into ``bronze.orders``."""
    return _ingest(spark, data_dir, landing.ORDERS)


def bronze_customers_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded customer workbooks, every cell as text, into ``bronze.customers``."""
    return _ingest(spark, data_dir, landing.CUSTOMERS)


def bronze_products_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded product CSV files, every field as text, into ``bronze.products``."""
    return _ingest(spark, data_dir, landing.PRODUCTS)


def silver_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw customers into ``silver.dim_customer``, quarantining rows without a name."""
    warehouse = Warehouse.temporary(spark)
    build = tasks.build_customer_dimension(
        warehouse, Shop(spark, data_dir).raw_customers
    )
    return _publish_single_task(warehouse, "silver_dim_customer", build)


def silver_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce raw listings to the cheapest per id in ``silver.dim_product``, keeping repeated ids for audit."""
    warehouse = Warehouse.temporary(spark)
    build = tasks.build_product_dimension(warehouse, Shop(spark, data_dir).raw_products)
    return _publish_single_task(warehouse, "silver_dim_product", build)


def gold_fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``gold.fact_order``, partitioned by year, from raw order lines and the stored dimensions."""
    shop = Shop(spark, data_dir)
    warehouse = create_temporary_warehouse(shop, *DIMENSIONS)
    return _publish_single_task(
        warehouse,
        "gold_fact_order",
        tasks.build_order_fact(warehouse, shop.raw_orders_in_portions),
    )


def gold_aggregate_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``gold.aggregate_profit`` from the stored fact."""
    warehouse = create_temporary_warehouse(Shop(spark, data_dir), *STAR_SCHEMA_TABLES)
    return _publish_single_task(
        warehouse, "gold_aggregate_profit", tasks.build_profit_aggregate(warehouse)
    )


def dim_customer_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine customer rows without a name, so that they can be repaired instead of being lost."""
    return _stored(spark, data_dir, tables.DIM_CUSTOMER_QUARANTINE)


def dim_product_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every listing with a duplicate product id, so that deduplication can be audited."""
    return _stored(spark, data_dir, tables.DIM_PRODUCT_QUARANTINE)


def fact_order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine a copy of the order lines whose lookups returned no customer name or no product category."""
    shop = Shop(spark, data_dir)
    unmatched_df = orders.build_fact_quarantine(
        shop.raw_orders, shop.dim_customer, shop.dim_product
    )
    return Warehouse.temporary(spark).replace(
        tables.FACT_ORDER_QUARANTINE, unmatched_df
    )


def dim_product_text_price_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with prices compared as strings, to reproduce tables built that way."""
    return products.dimension(Shop(spark, data_dir).raw_products, price_order="text")


def warehouse_schema_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ten tables without quality gates and describe their stored columns, types and partitioning."""
    return describe_columns(
        create_temporary_warehouse(Shop(spark, data_dir), *tables.CORE_TABLES)
    )


def reopened_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ten tables, re-register them from storage alone, and return their column counts and control totals."""
    original = create_temporary_warehouse(Shop(spark, data_dir), *tables.CORE_TABLES)
    # Sessions in one application share a catalog, so use a new prefix to simulate a later application.
    reopened = Warehouse(spark, original.root, f"reopened_{original.prefix}")
    registered_tables = reopened.register_tables()
    for report in tasks.insights(reopened).drafts:
        reopened.publish(report)
    column_counts = [
        (str(table), len(spark.table(reopened.sql_name(table)).columns))
        for table in registered_tables
    ]
    column_counts_df = create_literal_df(
        spark, column_counts, "table_name string, column_count int"
    )
    return column_counts_df.join(
        compute_control_totals(reopened, registered_tables), "table_name"
    )


def _ingest(spark: SparkSession, data_dir: str, source: landing.Source) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    build = tasks.build_bronze_from_files(
        warehouse, source, restore_landing_folder(spark, data_dir, source)
    )
    return snake_case_columns(
        _publish_single_task(warehouse, f"bronze_{source.name}", build)
    ).drop("file_name")


def _publish_single_task(
    warehouse: Warehouse, task: str, build: tasks.BuildResult
) -> DataFrame:
    Run.latest(warehouse).following().conclude(task, build, enforce=False)
    return build.drafts[-1].rows


def _stored(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return create_temporary_warehouse(Shop(spark, data_dir), table).read(table)
