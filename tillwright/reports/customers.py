"""Customer profitability, retention and churn reports.

Every function takes order fact rows and uses only those that match the customer dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    first,
    lag,
    lead,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from tillwright import scratch
from tillwright.functions.dates import month_index, month_start
from tillwright.functions.money import exact, exact_sum, round_money, total
from tillwright.operators.ranking import quantile_scores, running_total
from tillwright.reports.profit import totals_by


def top_per_year_category(fact_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by profit per year and category, breaking ties by ascending customer id."""
    totals_df = totals_by(
        _known_customer_lines(fact_df),
        "year",
        "category",
        "customer_id",
        "customer_name",
    ).dropna(subset="total_profit")
    rank_window = Window.partitionBy("year", "category").orderBy(
        desc("total_profit"), "customer_id"
    )
    # Spark applies the top-N limit within each partition first, so no single task sorts an entire category.
    top_df = totals_df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return top_df.select(
        "year", "category", "place", "customer_id", "customer_name", "total_profit"
    )


def profit_concentration(fact_df: DataFrame) -> DataFrame:
    """Rank customers by descending profit, with the running total and its share of overall profit."""
    totals_df = totals_by(_known_customer_lines(fact_df), "customer_id").dropna(
        subset="total_profit"
    )
    ranked_df = running_total(
        totals_df, [desc("total_profit"), "customer_id"], exact("total_profit")
    )
    running_profit = round_money(col("running"))
    overall_profit = round_money(col("overall"))
    return ranked_df.select(
        "customer_id",
        "total_profit",
        "place",
        running_profit.alias("running_profit"),
        try_divide(running_profit, overall_profit).alias("running_share"),
    )


def yearly_bridge(fact_df: DataFrame) -> DataFrame:
    """Return customer counts and profit per year and status: new, retained, returning or lapsed."""
    activity_df = (
        _known_customer_lines(fact_df)
        .groupBy("customer_id", "year")
        .agg(exact_sum("profit").alias("profit"))
        .dropna(subset="year")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("year")
    year = col("year")
    prev_active_year = lag("year").over(customer_window)
    transitions_df = activity_df.select(
        "year",
        "profit",
        when(prev_active_year.isNull(), "new")
        .when(prev_active_year == year - 1, "retained")
        .otherwise("returning")
        .alias("status"),
        when(prev_active_year == year - 1, lag("profit").over(customer_window)).alias(
            "prior"
        ),
        when(~lead("year").over(customer_window).eqNullSafe(year + 1), "lapsed").alias(
            "next_status"
        ),
    )
    statuses_df = transitions_df.selectExpr(
        "stack(2, year, status, profit, prior, year + 1, next_status, NULL, profit) AS (year, status, profit, prior)"
    ).dropna(subset="status")
    bridge_df, metrics = scratch.checkpoint_and_measure(
        statuses_df.groupBy("year", "status").agg(
            count("*").alias("customer_count"),
            round_money(zeroifnull(F.sum("profit"))).alias("total_profit"),
            round_money(zeroifnull(F.sum("prior"))).alias("prior_profit"),
        ),
        last_year=F.max(when(col("status") != "lapsed", year)),
    )
    return bridge_df.filter(year <= lit(metrics["last_year"]))


def cohorts(fact_df: DataFrame) -> DataFrame:
    """Return active customers and profit per monthly acquisition cohort and months since the first order."""
    by_customer_month = _dated_customer_lines(fact_df).groupBy(
        "customer_id", month_start(col("order_date")).alias("month")
    )
    activity_df = by_customer_month.agg(exact_sum("profit").alias("profit")).withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    cohort_age = month_index(col("month")) - month_index(col("cohort_month"))
    cohort_metrics_df = activity_df.groupBy(
        "cohort_month", cohort_age.alias("months_since")
    ).agg(count("*").alias("active_customers"), F.sum("profit").alias("profit"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return cohort_metrics_df.select(
        "cohort_month",
        "months_since",
        first("active_customers").over(cohort_window).alias("cohort_size"),
        "active_customers",
        round_money(col("profit")).alias("total_profit"),
        round_money(F.sum("profit").over(cohort_window)).alias("running_profit"),
    )


def rfm_scores(fact_df: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each customer on recency, order frequency and profit. The best score is ``num_buckets``."""
    customers_df, metrics = scratch.checkpoint_and_measure(
        _dated_customer_lines(fact_df)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            count_distinct("order_id").alias("order_count"),
            zeroifnull(total("profit")).alias("total_profit"),
        ),
        order=F.max("last_order"),
    )
    recency = datediff(lit(metrics["order"]), "last_order").alias("recency_days")
    score_inputs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "profit_score": col("total_profit"),
    }
    return quantile_scores(
        customers_df.select("customer_id", recency, "order_count", "total_profit"),
        score_inputs,
        num_buckets,
    )


def _known_customer_lines(fact_df: DataFrame) -> DataFrame:
    return fact_df.filter(col("customer_name").isNotNull())


def _dated_customer_lines(fact_df: DataFrame) -> DataFrame:
    return _known_customer_lines(fact_df).filter(col("order_date").isNotNull())
