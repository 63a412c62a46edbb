"""The order fact table: one row per order line, with parsed dates and attributes from both dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, year

from tillwright import scratch
from tillwright.functions.dates import parse_day_first
from tillwright.functions.money import round_money
from tillwright.operators import sieve
from tillwright.operators.columns import snake_case_columns
from tillwright.operators.joins import lookup_join, lookup_join_all
from tillwright.operators.sizes import is_small
from tillwright.warehouse.tables import FACT_ORDER

CUSTOMER_ATTRIBUTES = ("customer_name", "country")
PRODUCT_ATTRIBUTES = ("category", "sub_category")


def parse_order_lines(orders: DataFrame) -> DataFrame:
    """Parse the order and ship dates, and add the order ``year`` and ``profit_rounded``."""
    parsed_df = snake_case_columns(orders).withColumns(
        {name: parse_day_first(col(name)) for name in ("order_date", "ship_date")}
    )
    return _with_derived_columns(parsed_df)


def with_customers(
    lines: DataFrame, dim_customer: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add the customer's name, country and any ``extra_cols``. Join keys are not normalized."""
    customers_df = dim_customer.select("customer_id", *CUSTOMER_ATTRIBUTES, *extra_cols)
    return lookup_join(lines, customers_df, "customer_id")


def with_products(
    lines: DataFrame, dim_product: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add the product's category and sub-category. Join keys are not normalized."""
    products_df = dim_product.select("product_id", *PRODUCT_ATTRIBUTES)
    return lookup_join(lines, products_df, "product_id", keys_like=keys_like)


def enrich(
    lines: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    *,
    narrow: bool = False,
) -> DataFrame:
    """Add all four dimension attributes, replacing any already present. No line is dropped or duplicated.

    ``narrow`` broadcasts as much attribute data as fits, which is faster when lines far outnumber dimension rows.
    """
    base_df = lines.drop(*CUSTOMER_ATTRIBUTES, *PRODUCT_ATTRIBUTES)
    if not narrow:
        return with_products(
            with_customers(base_df, dim_customer), dim_product, keys_like=base_df
        )
    customers_df = dim_customer.select("customer_id", *CUSTOMER_ATTRIBUTES)
    products_df = dim_product.select("product_id", *PRODUCT_ATTRIBUTES)
    return lookup_join_all(
        base_df, {"customer_id": customers_df, "product_id": products_df}
    )


def fact(
    orders: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    *passthrough_cols: str,
) -> DataFrame:
    """Build the seventeen fact table columns from raw order lines, followed by ``passthrough_cols``."""
    # Recompute derived columns after the joins to keep them out of any shuffle.
    enriched_df = _with_derived_columns(
        enrich(parse_order_lines(orders), dim_customer, dim_product, narrow=True)
    )
    return enriched_df.select(*FACT_ORDER.columns, *passthrough_cols)


def build_fact_quarantine(
    orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Build the fact table's :func:`quarantine`. Lines with two valid IDs skip the shuffle join."""
    if is_small(dim_customer) and is_small(dim_product):
        return quarantine(fact(orders, dim_customer, dim_product))
    lines = snake_case_columns(orders)
    customers_df = scratch.checkpoint(
        dim_customer.select("customer_id", *CUSTOMER_ATTRIBUTES)
    )
    products_df = scratch.checkpoint(
        dim_product.select("product_id", *PRODUCT_ATTRIBUTES)
    )
    valid_dims = {
        "customer_id": customers_df.dropna(subset="customer_name"),
        "product_id": products_df.dropna(subset="category"),
    }
    unmatched_key_dfs = (
        scratch.checkpoint(
            lines.select(key).distinct().join(valid_dims[key], key, "left_anti")
        )
        for key in valid_dims
    )
    return quarantine(
        fact(
            scratch.checkpoint(sieve.prefilter_by_keys(lines, *unmatched_key_dfs)),
            customers_df,
            products_df,
        )
    )


def is_loss() -> Column:
    """Return whether a line's profit is negative, or null if the profit is null."""
    return col("profit") < 0


def valid_discount() -> Column:
    """Return the discount if it is between 0 and 1 inclusive, otherwise null."""
    return when(col("discount").between(0, 1), col("discount"))


def is_unmatched() -> Column:
    """Return whether a fact row is missing its customer name or category."""
    return col("customer_name").isNull() | col("category").isNull()


def quarantine(lines: DataFrame) -> DataFrame:
    """Return the unmatched fact rows. They also remain in the fact table and count toward every total."""
    return lines.filter(is_unmatched())


def _with_derived_columns(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumns(
        {"year": year("order_date"), "profit_rounded": round_money(col("profit"))}
    )
