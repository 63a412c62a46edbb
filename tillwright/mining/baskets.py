"""Market basket analysis. Each order is treated as a set of distinct products, regardless of its size."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    size,
    sort_array,
    when,
)

from tillwright import scratch
from tillwright.operators.cooccurrence import repeated_pairs
from tillwright.operators.graphs import page_rank
from tillwright.operators.joins import lookup_join
from tillwright.operators.pairs import bundle
from tillwright.operators.sizes import shuffle_partitions

# Orders with more lines than this are counted without enumerating their product pairs.
LARGE_ORDER_THRESHOLD = 256


def pair_affinity(
    lines_df: DataFrame, large_order_threshold: int = LARGE_ORDER_THRESHOLD
) -> DataFrame:
    """Return the product pairs that co-occur in at least two orders, with their lift."""
    baskets_df = _baskets(lines_df, large_order_threshold)
    is_split = col("parts") > 1
    order_count = baskets_df.agg(
        count_if(~is_split) + count_distinct(when(is_split, col("order_id")))
    ).first()[0]
    product_counts_df = scratch.checkpoint(
        baskets_df.select(explode("items").alias("product")).groupBy("product").count()
    )
    pairs_df = scratch.checkpoint(
        repeated_pairs(baskets_df, "order_id", large_order_threshold).toDF(
            "product_a", "product_b", "pair_orders"
        )
    )
    joined_df = lookup_join(
        pairs_df, product_counts_df.toDF("product_a", "orders_a"), "product_a"
    )
    joined_df = lookup_join(
        joined_df,
        product_counts_df.toDF("product_b", "orders_b"),
        "product_b",
        keys_like=pairs_df,
    )
    lift = (
        col("pair_orders")
        * float(order_count)
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    return joined_df.withColumn("lift", lift)


def basket_page_rank(lines_df: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each product's PageRank over repeated product pairs, weighted by co-occurrence count."""
    pairs_df = repeated_pairs(
        _baskets(lines_df, LARGE_ORDER_THRESHOLD), "order_id", LARGE_ORDER_THRESHOLD
    ).withColumnRenamed("count", "weight")
    return page_rank(pairs_df, iterations).toDF("product_id", "partner_count", "score")


def frequent_sub_category_sets(
    fact_df: DataFrame, min_orders: int = 5, inverse_min_support: int = 500
) -> DataFrame:
    """Return sub-category itemsets with at least ``min_orders`` orders and ``1 / inverse_min_support`` support."""
    lines_df, line_metrics = scratch.checkpoint_and_measure(
        fact_df.select("order_id", "sub_category").dropna(),
        orders=approx_count_distinct("order_id"),
    )
    # Prune sub-categories with too few lines to reach minimum support even at half the estimated order count.
    # Few remain, which bounds the basket size of even the largest order.
    candidates_df = (
        lines_df.groupBy("sub_category")
        .count()
        .filter(col("count") >= line_metrics["orders"] / 2 / inverse_min_support)
    )
    items_df = lookup_join(
        lines_df,
        candidates_df.selectExpr("sub_category", "sub_category AS item"),
        "sub_category",
    )
    baskets_df, basket_metrics = scratch.checkpoint_and_measure(
        items_df.groupBy("order_id")
        .agg(collect_set("item").alias("items"))
        .select("items"),
        orders=count("*"),
    )
    min_count = max(
        min_orders, math.ceil(basket_metrics["orders"] / inverse_min_support)
    )
    order_count = max(basket_metrics["orders"], min_count)

    # FP-growth takes a support fraction and rounds the resulting count up, so subtract half an order.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / order_count,
        numPartitions=shuffle_partitions(baskets_df),
    )
    itemsets_df = fp_growth.fit(baskets_df).freqItemsets.filter(
        col("freq") >= min_count
    )
    return itemsets_df.select(
        sort_array("items").alias("sub_categories"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        (col("freq") / order_count).alias("support"),
    )


def _baskets(lines_df: DataFrame, large_order_threshold: int) -> DataFrame:
    return bundle(
        lines_df.select("order_id", "product_id").dropna(),
        "order_id",
        "product_id",
        large_order_threshold,
    )
