"""Profit over time, by product group, by customer and by market.

Every function takes order lines from the fact table. Loss-making, duplicate and unmatched lines are included,
null keys form their own group, and every total is rounded once, after summing the unrounded line values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    grouping_id,
    lag,
    lit,
    month,
    sequence,
    try_divide,
    zeroifnull,
)

from tillwright import scratch
from tillwright.functions.dates import month_start
from tillwright.functions.money import exact_sum, round_money, total
from tillwright.model.orders import is_unmatched


def totals_by(fact_df: DataFrame, *keys: str) -> DataFrame:
    """Return ``total_profit`` grouped by ``keys``."""
    return fact_df.groupBy(*keys).agg(total("profit").alias("total_profit"))


def by_year(fact_df: DataFrame) -> DataFrame:
    """Return profit per order year, sorted by year."""
    return totals_by(fact_df, "year").orderBy("year")


def by_year_category(fact_df: DataFrame) -> DataFrame:
    """Return profit grouped and sorted by order year and product category."""
    return totals_by(fact_df, "year", "category").orderBy("year", "category")


def by_customer(fact_df: DataFrame) -> DataFrame:
    """Return profit per customer ID as it appears on the order lines, most profitable first."""
    return _sorted_totals(fact_df, "customer_id", "customer_name")


def by_customer_year(fact_df: DataFrame) -> DataFrame:
    """Return profit per customer and order year, most profitable first across all years."""
    return _sorted_totals(fact_df, "customer_id", "customer_name", "year")


def _sorted_totals(fact_df: DataFrame, *keys: str) -> DataFrame:
    return totals_by(fact_df, *keys).orderBy(desc("total_profit"), *keys)


def coverage_by(fact_df: DataFrame, *keys: str) -> DataFrame:
    """Return the line count, unmatched line count and profit grouped by ``keys``."""
    return fact_df.groupBy(*keys).agg(
        count("*").alias("line_count"),
        count_if(is_unmatched()).alias("unmatched_lines"),
        total("profit").alias("total_profit"),
    )


def one_year(fact_df: DataFrame, year: int) -> DataFrame:
    """Summarize one year by month and category. A stored fact table is pruned to that year's partition."""
    year_df = fact_df.filter(col("year") == year).withColumn(
        "month", month("order_date")
    )
    return coverage_by(year_df, "month", "category")


def with_subtotals(fact_df: DataFrame) -> DataFrame:
    """Roll up profit from year, category and sub-category (``depth`` 3) to the grand total (``depth`` 0)."""
    levels = ("year", "category", "sub_category")
    detail_df = fact_df.groupBy(*levels).agg(
        count("*").alias("lines"), exact_sum("profit").alias("profit")
    )
    rollup_df = detail_df.rollup(*levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        F.sum("lines").alias("line_count"),
        round_money(F.sum("profit")).alias("total_profit"),
    )
    return rollup_df.select("depth", *levels, "line_count", "total_profit")


def by_market(lines_df: DataFrame) -> DataFrame:
    """Return customer and order counts, revenue, profit and margin per market. Requires ``region`` and ``segment``."""
    markets_df = lines_df.groupBy("year", "country", "region", "segment").agg(
        count_distinct("customer_id").alias("customer_count"),
        count_distinct("order_id").alias("order_count"),
        total("price").alias("revenue"),
        total("profit").alias("total_profit"),
    )
    return markets_df.withColumn("margin", try_divide("total_profit", "revenue"))


def monthly_trend(fact_df: DataFrame) -> DataFrame:
    """Return monthly, year-to-date and same-month prior-year profit per category, zero-filling missing months."""
    grouped = fact_df.groupBy(
        "category", month_start(col("order_date")).alias("month_start")
    )
    monthly_df, bounds = scratch.checkpoint_and_measure(
        grouped.agg(exact_sum("profit").alias("profit")),
        first=F.min("month_start"),
        last=F.max("month_start"),
    )
    dated_df = monthly_df.filter(col("month_start").isNotNull())
    all_months = sequence(
        *(lit(bounds[key]).cast("date") for key in ("first", "last")),
        expr("INTERVAL 1 MONTH"),
    )
    calendar_df = (
        dated_df.select("category")
        .distinct()
        .withColumn("month_start", explode(all_months))
    )
    filled_df = (
        dated_df.unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("category", "month_start")
        .agg(zeroifnull(F.sum("profit")).alias("profit"))
    )
    category_window = Window.partitionBy("category").orderBy("month_start")
    ytd_window = Window.partitionBy("category", F.year("month_start")).orderBy(
        "month_start"
    )
    return filled_df.select(
        "category",
        "month_start",
        round_money(col("profit")).alias("total_profit"),
        round_money(F.sum("profit").over(ytd_window)).alias("year_to_date"),
        round_money(lag("profit", 12).over(category_window)).alias("prior_year_profit"),
    )
