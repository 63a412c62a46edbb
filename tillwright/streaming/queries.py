"""Run the streaming jobs on a data directory's recorded feeds, using a temporary warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwright.incremental import customers
from tillwright.model.orders import is_unmatched, with_products
from tillwright.model.shop import Shop
from tillwright.operators.columns import snake_case_columns
from tillwright.plans.bootstrap import DIMENSIONS, create_temporary_warehouse
from tillwright.sources import landing
from tillwright.streaming import (
    dimensions,
    late_customers,
    live_profit,
    order_feed,
    order_files,
)
from tillwright.streaming.replay import replay_feeds, replay_uploads
from tillwright.warehouse import tables
from tillwright.warehouse.store import Warehouse


def stream_order_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order files as they land, exactly once across restarts, and return ``bronze.orders``."""
    warehouse = Warehouse.temporary(spark)
    uploads = Shop(spark, data_dir).extract("order_files")
    landing_dir = replay_uploads(
        partial(order_files.ingest_order_files, warehouse), uploads, landing.ORDERS
    )
    order_files.reject_empty_files(warehouse, landing_dir)
    bronze_orders = warehouse.read_or_empty(order_files.STREAMED_ORDERS)
    return snake_case_columns(
        bronze_orders.select("file_id", *tables.BRONZE_ORDERS.columns)
    )


def stream_fact_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed order updates, enrich them into fact lines and quarantine unmatched lines."""
    shop = Shop(spark, data_dir)
    warehouse = create_temporary_warehouse(shop, *DIMENSIONS)
    replay_feeds(
        partial(order_feed.enrich_updates, warehouse), shop.extract("order_updates")
    )
    lines = warehouse.read_or_empty(order_feed.ENRICHED_LINES)
    return lines.select(
        "update_id", *tables.FACT_ORDER.columns, is_unmatched().alias("quarantined")
    )


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly order feed metrics for redeliveries, late rows, rule violations and unmatched lines."""
    shop = Shop(spark, data_dir)
    warehouse = create_temporary_warehouse(shop, *DIMENSIONS)
    replay_feeds(
        partial(order_feed.monitor_feed, warehouse), shop.extract("order_updates")
    )
    return warehouse.read_or_empty(order_feed.FEED_QUALITY).drop("batch_id")


def stream_profit_by_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain profit by year and category as new orders and corrections arrive."""
    shop = Shop(spark, data_dir)
    warehouse = create_temporary_warehouse(shop, tables.DIM_PRODUCT)
    live_profit.initialize_totals(
        warehouse, with_products(shop.lines, warehouse.read(tables.DIM_PRODUCT))
    )
    replay_feeds(
        partial(live_profit.track_profit, warehouse), shop.extract("order_updates")
    )
    return live_profit.read_current_totals(warehouse)


def stream_dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of out-of-order updates into the customer dimension."""
    shop = Shop(spark, data_dir)
    warehouse = create_temporary_warehouse(
        shop, tables.DIM_CUSTOMER, tables.DIM_CUSTOMER_QUARANTINE
    )
    replay_feeds(
        partial(dimensions.track_customers, warehouse), shop.extract("customer_updates")
    )
    return warehouse.read(customers.DIMENSION).drop("changed_at")


def stream_product_lowest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each updated product's lowest-priced listing from a stream of price updates."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    dimensions.initialize_listings(warehouse, shop.raw_products)
    replay_feeds(
        partial(dimensions.track_lowest_prices, warehouse),
        shop.extract("product_updates"),
    )
    return warehouse.read_or_empty(dimensions.PRODUCT_LOWEST_PRICE)


def stream_late_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed order lines of unknown customers with customer records that arrive up to a week later."""
    shop = Shop(spark, data_dir)
    warehouse = create_temporary_warehouse(shop, tables.DIM_CUSTOMER)
    feeds = shop.extract("order_updates"), shop.extract("customer_updates")
    replay_feeds(partial(late_customers.match_late_customers, warehouse), *feeds)
    late_customers.flush_pending_lines(warehouse)
    return warehouse.read(late_customers.LATE_CUSTOMER_MATCHES)
