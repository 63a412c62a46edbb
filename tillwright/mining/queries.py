"""Data mining queries over the extracts in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.mining import accounts, baskets, margins
from tillwright.model.shop import Shop


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product pairs that are ordered together more than once, with their lift."""
    return baskets.pair_affinity(Shop(spark, data_dir).raw_orders)


def product_basket_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph to identify those that drive other sales."""
    return baskets.basket_page_rank(Shop(spark, data_dir).raw_orders)


def frequent_sub_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of sub-categories that are frequently ordered together."""
    return baskets.frequent_sub_category_sets(Shop(spark, data_dir).product_lines)


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts in the same postal area whose names are within an edit distance of two."""
    return accounts.find_similar_names(Shop(spark, data_dir).dim_customer)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by a shared email or phone, and sum each group's profit."""
    shop = Shop(spark, data_dir)
    return accounts.resolve_identity_groups(shop.dim_customer, shop.raw_orders)


def implausible_profit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag profit outliers within each sub-category, including those masked by more extreme outliers."""
    return margins.find_margin_outliers(Shop(spark, data_dir).product_lines)
