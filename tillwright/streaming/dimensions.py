"""Streaming jobs that maintain customers and product prices from out-of-order update feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwright.incremental.customers import upsert_customers
from tillwright.model import products
from tillwright.operators.keys import last_per_key
from tillwright.operators.upserts import VERSION_ORDER, replace_keys
from tillwright.sources.schemas import LONG, PRODUCT_SCHEMA, build_schema
from tillwright.streaming.jobs import StreamJob, deduplicate_updates
from tillwright.warehouse.amendments import ChangeSet
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import Table

LISTING_KEY = ("product_id", "state")
PRODUCT_LISTING = Table(
    "silver",
    "product_listing",
    build_schema(PRODUCT_SCHEMA, {"updates": LONG}),
    key=LISTING_KEY,
)
PRODUCT_LOWEST_PRICE = Table(
    "silver",
    "product_lowest_price",
    build_schema(PRODUCT_SCHEMA, {"listing_count": LONG, "update_count": LONG}),
    key=("product_id",),
)


def track_customers(warehouse: Warehouse, updates: DataFrame) -> StreamJob:
    """Build a job that upserts each micro-batch into the customer dimension, which tracks its own row versions."""
    return StreamJob(
        "customers",
        warehouse,
        updates,
        lambda batch_df, _: upsert_customers(warehouse, batch_df),
    )


def initialize_listings(warehouse: Warehouse, raw_products: DataFrame) -> None:
    """Bootstrap the listing table for :func:`track_lowest_prices` if it does not exist."""
    if not warehouse.exists(PRODUCT_LISTING):
        warehouse.replace(
            PRODUCT_LISTING,
            products.select_listings(raw_products).to(PRODUCT_LISTING.schema),
        )


def track_lowest_prices(warehouse: Warehouse, updates: DataFrame) -> StreamJob:
    """Build a job that maintains the lowest-priced listing of every product seen in the feed.

    Streaming state holds each listing's latest update and distinct update count, so a micro-batch contains
    complete values that can be upserted directly. Only the products in the batch are read and written.
    """
    deduplicated = deduplicate_updates(
        products.normalize(updates).filter(col("product_id").isNotNull())
    )
    latest_listings = last_per_key(
        deduplicated, LISTING_KEY, VERSION_ORDER, updates=count("*")
    ).select(*PRODUCT_LISTING.columns)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        listings = replace_keys(
            warehouse.rows_for(PRODUCT_LISTING, batch_df, "product_id"),
            batch_df,
            batch_df,
            LISTING_KEY,
        )
        lowest_prices = products.lowest_priced(
            listings, listing_count=count("*"), update_count=F.sum("updates")
        )
        warehouse.amend(
            ChangeSet(PRODUCT_LISTING, batch_df),
            ChangeSet(PRODUCT_LOWEST_PRICE, lowest_prices),
        )

    return StreamJob("lowest_prices", warehouse, latest_listings, process_batch)
