"""Product profitability, discount and list price variance reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tillwright import scratch
from tillwright.functions.money import listed_price, total
from tillwright.model.orders import is_loss, valid_discount
from tillwright.operators.joins import lookup_join


def find_unprofitable_products(
    lines_df: DataFrame, dim_product_df: DataFrame
) -> DataFrame:
    """Return products with negative total profit, with their line counts and mean discount."""
    sales_df = (
        lines_df.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            *_line_counts(),
            avg(valid_discount()).alias("mean_discount"),
            total("profit").alias("total_profit"),
        )
    )
    attributes_df = dim_product_df.select(
        "product_id", "product_name", "category", "sub_category"
    )
    unprofitable_df = sales_df.filter(col("total_profit") < 0).join(
        attributes_df, "product_id", "left"
    )
    return unprofitable_df.select(*attributes_df.columns, *sales_df.columns[1:])


def by_discount(fact_df: DataFrame) -> DataFrame:
    """Aggregate sales per sub-category and discount. ``first_loss`` flags the lowest unprofitable discount."""
    group_cols = ["category", "sub_category"]
    totals_df = scratch.checkpoint(
        fact_df.groupBy(*group_cols, "discount").agg(
            *_line_counts(),
            total("price").alias("revenue"),
            total("profit").alias("total_profit"),
        )
    )
    thresholds_df = (
        totals_df.filter(col("total_profit") < 0)
        .groupBy(*group_cols)
        .agg(F.min("discount").alias("limit"))
    )
    is_first_loss = coalesce(col("discount") == col("limit"), lit(False))
    return (
        lookup_join(totals_df, thresholds_df, group_cols, null_safe=True)
        .withColumn("first_loss", is_first_loss)
        .drop("limit")
    )


def list_price_variance(
    lines_df: DataFrame, dim_customer_df: DataFrame, listings_df: DataFrame
) -> DataFrame:
    """Compare each product's actual revenue with the revenue expected from list price, quantity and discount.

    The list price is the lowest positive price in the customer's state, falling back to the lowest overall. Lines
    with invalid amounts and products without a list price are excluded.
    """
    valid_lines_df = lines_df.filter(
        (col("quantity") > 0) & (col("price") >= 0) & valid_discount().isNotNull()
    )
    with_state_df = lookup_join(
        valid_lines_df, dim_customer_df.select("customer_id", "state"), "customer_id"
    )
    sales_df = with_state_df.groupBy("product_id", "state").agg(
        count("*").alias("lines"),
        F.sum("price").alias("charged"),
        F.sum(col("quantity") * (1 - col("discount"))).alias("paid_units"),
    )
    prices_df = listings_df.withColumn(
        "price", listed_price(col("price_per_product"))
    ).filter(col("price") > 0)
    state_prices_df = prices_df.groupBy("product_id", "state").agg(
        F.min("price").alias("state_price")
    )
    fallback_prices_df = prices_df.groupBy("product_id").agg(
        F.min("price").alias("lowest_price")
    )

    has_state_price = col("state_price").isNotNull()
    per_product_df = (
        sales_df.join(state_prices_df, ["product_id", "state"], "left")
        .groupBy("product_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(when(has_state_price, col("lines")).otherwise(0)).alias(
                "state_priced_lines"
            ),
            F.sum("charged").alias("charged"),
            F.sum(zeroifnull("state_price") * col("paid_units")).alias(
                "expected_in_state"
            ),
            F.sum(when(has_state_price, 0).otherwise(col("paid_units"))).alias(
                "other_units"
            ),
        )
    )
    expected_revenue = col("expected_in_state") + col("lowest_price") * col(
        "other_units"
    )
    return per_product_df.join(fallback_prices_df, "product_id").select(
        "product_id",
        "line_count",
        "state_priced_lines",
        "charged",
        expected_revenue.alias("expected"),
        try_divide("charged", expected_revenue).alias("charged_ratio"),
    )


def _line_counts() -> list[Column]:
    return [count("*").alias("line_count"), count_if(is_loss()).alias("loss_lines")]
