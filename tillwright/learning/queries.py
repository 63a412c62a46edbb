"""Entry points that fit each model to the extracts in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwright.incremental.customers import apply_updates
from tillwright.learning.categories import suggest_sub_categories
from tillwright.learning.clusters import cluster_customers
from tillwright.learning.forecast import forecast_year
from tillwright.learning.linkage import link_accounts
from tillwright.learning.loss_risk import score_lines
from tillwright.model.shop import Shop


def loss_risk_scores(
    spark: SparkSession, data_dir: str, from_year: int = 2024
) -> DataFrame:
    """Train a loss-risk model on prior years and score the order lines from ``from_year`` onwards."""
    return score_lines(Shop(spark, data_dir).product_lines, from_year)


def product_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest sub-categories for unclassified products and for an evaluation holdout of ids ending in 0 or 5."""
    return suggest_sub_categories(
        Shop(spark, data_dir).dim_product, held_out=col("product_id").rlike(r"[05]\z")
    )


def customer_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into five clusters by order count, spend, discounts and losses."""
    return cluster_customers(Shop(spark, data_dir).customer_lines)


def monthly_profit_forecast(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Forecast each category's monthly profit in ``year`` from prior years, and return it alongside the actuals."""
    return forecast_year(Shop(spark, data_dir).product_lines, year)


def customer_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply customer updates, link accounts that belong to the same person, and build each person's golden record."""
    shop = Shop(spark, data_dir)
    return link_accounts(
        apply_updates(shop.dim_customer, shop.extract("customer_updates")).rows
    )
