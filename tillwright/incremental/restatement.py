"""Compute the impact of pending order and product updates on previously reported profit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when, zeroifnull

from tillwright.functions.money import exact, round_money
from tillwright.incremental.fact_merge import mark_current, get_latest_versions
from tillwright.model.orders import parse_order_lines

STAGES = ("profit_before", "profit_after_orders", "profit_after_products")


def restate_profit(
    raw_orders: DataFrame,
    order_updates: DataFrame,
    old_products: DataFrame,
    new_products: DataFrame,
) -> DataFrame:
    """Return profit by year and category as reported, after the order updates, and with the new product dimension."""
    categorized = (
        _aggregate_profit_by_product(raw_orders, order_updates)
        .join(
            old_products.selectExpr("product_id", "category AS old"),
            "product_id",
            "left",
        )
        .join(
            new_products.selectExpr("product_id", "category AS new"),
            "product_id",
            "left",
        )
    )
    # Attribute the first two stages to the product's old category and the third to its new category.
    unpivoted = categorized.selectExpr(
        "year",
        "stack(2, true, old, reported, merged, NULL, has_merged_lines, new, NULL, NULL, merged)"
        f" AS (occurs, category, {', '.join(STAGES)})",
    ).filter("occurs")
    totals = {stage: F.round(zeroifnull(F.sum(stage)), 2) for stage in STAGES}
    totals["net_change"] = totals["profit_after_products"] - totals["profit_before"]
    return unpivoted.groupBy("year", "category").agg(
        *(round_money(expr).alias(name) for name, expr in totals.items())
    )


def _aggregate_profit_by_product(
    raw_orders: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute exact profit by year and product before and after the merge, in a single pass over the lines."""
    deduplicated = updates.filter(col("order_id").isNotNull()).dropDuplicates(
        ["update_id"]
    )
    all_versions = parse_order_lines(raw_orders).unionByName(
        parse_order_lines(deduplicated), allowMissingColumns=True
    )
    was_reported = col("update_id").isNull()
    is_current = col("is_current")
    return (
        mark_current(all_versions, get_latest_versions(updates))
        .filter(was_reported | is_current)
        .withColumn("profit", exact("profit"))
        .groupBy("year", "product_id")
        .agg(
            F.sum(when(was_reported, col("profit"))).alias("reported"),
            F.sum(when(is_current, col("profit"))).alias("merged"),
            bool_or(is_current).alias("has_merged_lines"),
        )
    )
