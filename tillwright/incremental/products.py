"""Upsert product listings by product and state, then reselect each product's cheapest listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim, when

from tillwright import scratch
from tillwright.model import products
from tillwright.operators.columns import snake_case_columns
from tillwright.operators.joins import lookup_join, semi_join
from tillwright.operators.upserts import upsert
from tillwright.session import run_concurrently
from tillwright.sources.schemas import PRODUCT_UPDATE_SCHEMA
from tillwright.warehouse.amendments import ChangeSet
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import (
    BRONZE_PRODUCTS,
    DIM_PRODUCT,
    DIM_PRODUCT_QUARANTINE,
    PROVENANCE_SCHEMA,
    VERSION_SCHEMA,
    Table,
)

LISTINGS = BRONZE_PRODUCTS.plus(PROVENANCE_SCHEMA, VERSION_SCHEMA)
UPDATE_QUARANTINE = Table("bronze", "product_updates_quarantine", PRODUCT_UPDATE_SCHEMA)


def apply_listing_updates(raw_products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the raw listings with updates applied. Keys are trimmed for matching only; values are preserved."""
    merge_keys = {"_product": trim("product_id"), "_state": trim("state")}
    existing = snake_case_columns(raw_products).withColumns(merge_keys)
    return upsert(
        existing,
        _drop_null_product_ids(updates).withColumns(merge_keys),
        list(merge_keys),
    ).rows.drop(*merge_keys)


def upsert_products(
    warehouse: Warehouse, updates: DataFrame, price_order: products.PriceOrder = "value"
) -> None:
    """Upsert a batch into the bronze listings, then rebuild the affected dimension and quarantine rows.

    All listings of a product are needed because a price increase can make another state's listing the cheapest.
    Updates with a null product id are quarantined. Batches may be replayed or arrive out of order.
    """
    existing = warehouse.read(LISTINGS)
    incoming = products.normalize(_drop_null_product_ids(updates))
    affected = semi_join(
        existing.withColumn("product_id", trim("Product ID")), incoming, "product_id"
    ).drop("product_id")
    affected = scratch.checkpoint(affected)
    listings = scratch.checkpoint(
        LISTINGS.conform(apply_listing_updates(affected, updates))
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.add_once(
            UPDATE_QUARANTINE, updates.filter(col("product_id").isNull()).distinct()
        ),
        lambda: warehouse.amend(
            ChangeSet(LISTINGS, listings, withdrawn=affected),
            ChangeSet(
                DIM_PRODUCT_QUARANTINE,
                products.quarantine(listings),
                withdrawn=incoming,
            ),
            ChangeSet(DIM_PRODUCT, products.dimension(listings, price_order)),
        ),
    )


def with_listing_counts(dimension: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Add ``listing_count``: the product's quarantine row count, 1 if it has none, or null if its id is null."""
    joined = lookup_join(
        dimension, quarantine.groupBy("product_id").count(), "product_id"
    )
    listing_count = when(col("product_id").isNotNull(), coalesce("count", lit(1)))
    return joined.select(*dimension.columns, listing_count.alias("listing_count"))


def _drop_null_product_ids(updates: DataFrame) -> DataFrame:
    return updates.filter(col("product_id").isNotNull())
