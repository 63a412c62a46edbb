"""The product dimension: each product's lowest-priced listing across all states."""

from __future__ import annotations

from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillwright.functions.money import listed_price
from tillwright.operators.columns import snake_case_columns, trim_text_columns
from tillwright.operators.keys import (
    first_per_key,
    should_prefilter,
    nulls_last,
    deduplicate_with,
    rows_with_duplicate_key,
)
from tillwright.warehouse.tables import DIM_PRODUCT

COLUMNS = DIM_PRODUCT.columns

# "value" sorts prices numerically. "text" sorts them lexicographically, so 100.2 comes before 9.5;
# it exists to reproduce tables that were built that way.
PriceOrder = Literal["value", "text"]


def normalize(products: DataFrame) -> DataFrame:
    """Rename columns to snake_case and trim strings. Values keep their case and are case-sensitive."""
    return trim_text_columns(snake_case_columns(products))


def select_listings(products: DataFrame) -> DataFrame:
    """Normalize all listings and select the six dimension columns."""
    return normalize(products).select(*COLUMNS)


def lowest_priced(
    prepared: DataFrame, price_order: PriceOrder = "value", **measures: Column
) -> DataFrame:
    """Return each product's cheapest listing, with aggregates over all its listings. Other columns break ties."""
    sort_keys = [*_price_sort_keys(price_order), nulls_last(*COLUMNS[1:])]
    return first_per_key(prepared, "product_id", sort_keys, **measures)


def dimension(products: DataFrame, price_order: PriceOrder = "value") -> DataFrame:
    """Return the cheapest listing per product ID. Listings with a null ID cannot be deduplicated, so all are kept."""
    listings_df = select_listings(products)
    has_id = col("product_id").isNotNull()
    with_id_df = listings_df.filter(has_id)
    deduplicate = partial(lowest_priced, price_order=price_order)
    cheapest_df = (
        deduplicate_with(with_id_df, "product_id", deduplicate)
        if should_prefilter(products)
        else deduplicate(with_id_df)
    )
    return cheapest_df.unionByName(listings_df.filter(~has_id))


def quarantine(products: DataFrame) -> DataFrame:
    """Return all listings with a duplicate product ID, including the one kept in the dimension."""
    return rows_with_duplicate_key(select_listings(products), "product_id")


def _price_sort_keys(price_order: PriceOrder) -> list[Column]:
    price_text = col("price_per_product")
    if price_order == "text":
        return [price_text]
    if price_order == "value":
        # The double covers any magnitude, and the decimal distinguishes prices that match to 15 digits.
        return [
            listed_price(price_text).isNull(),
            listed_price(price_text),
            listed_price(price_text, "decimal(38,18)"),
        ]
    raise ValueError(f"price_order must be 'value' or 'text', not {price_order!r}")
