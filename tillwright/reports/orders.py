"""Order-level totals and shipping delay reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    datediff,
    size,
    try_divide,
    when,
)

from tillwright.functions.money import total
from tillwright.operators.joins import has_hot_key
from tillwright.operators.sizes import partitions_for

LINE_BYTES_PER_TASK = 4 << 20


def totals_by_order(lines_df: DataFrame) -> DataFrame:
    """Aggregate to one row per order. A ``customer_count`` above 1 indicates conflicting customer ids.

    Most orders have too few lines to benefit from map-side aggregation, so they are repartitioned by order id
    first, with bounded input per task. Only hot keys are partially aggregated before the shuffle.
    """
    keyed_df = lines_df.filter(col("order_id").isNotNull())
    is_hot_key = has_hot_key(keyed_df, "order_id")
    regular_df = keyed_df.filter(~is_hot_key).repartition(
        partitions_for(lines_df, LINE_BYTES_PER_TASK), "order_id"
    )
    hot_key_totals_df = _aggregate_by_order(
        keyed_df.filter(is_hot_key), F.count_distinct
    )
    return _aggregate_by_order(
        regular_df, lambda name: size(collect_set(name)).cast("long")
    ).union(hot_key_totals_df)


def _aggregate_by_order(
    lines_df: DataFrame, count_distinct: Callable[[str], Column]
) -> DataFrame:
    return lines_df.groupBy("order_id").agg(
        count("*").alias("line_count"),
        count_distinct("product_id").alias("product_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.min("order_date").alias("order_date"),
        F.max("ship_date").alias("last_ship_date"),
        F.sum("quantity").alias("units"),
        total("price").alias("revenue"),
        total("profit").alias("total_profit"),
    )


def ship_delays(lines_df: DataFrame) -> DataFrame:
    """Summarize days from order to shipment per year and ship mode, for lines with valid dates.

    The percentiles are exact. They are computed from a histogram with one row per number of days, so the
    window runs over aggregated counts rather than individual lines.
    """
    group_cols = ("year", "ship_mode")
    delays_df = lines_df.select(
        *group_cols, datediff("ship_date", "order_date").alias("days")
    )
    histogram_df = delays_df.groupBy(
        *group_cols, when(col("days") >= 0, col("days")).alias("days")
    ).count()
    valid_count = when(col("days").isNotNull(), col("count")).otherwise(0)
    group_window = Window.partitionBy(*group_cols)
    cumulative_df = histogram_df.withColumns(
        {
            "so_far": F.sum(valid_count).over(group_window.orderBy("days")),
            "timed": F.sum(valid_count).over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("timed") * percent, col("days")))

    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("count").alias("line_count"),
        F.max("timed").alias("timed_lines"),
        try_divide(F.sum(col("days") * col("count")), F.max("timed")).alias(
            "mean_days"
        ),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.max("days").alias("max_days"),
    )
