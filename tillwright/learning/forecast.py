"""Forecast a year of monthly profit per category from prior years.

Monthly profit is noisy because a few large order lines dominate it, whereas line counts are stable. The
forecast is therefore the expected shop-wide line count for the month, multiplied by the category's typical
profit per shop-wide line. Both are medians over all prior years, which makes them robust to a profit
outlier or a burst of duplicates. Each year is weighted by its number of months with data, so a few
mistyped dates have little effect.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    make_date,
    map_from_arrays,
    percentile,
    zeroifnull,
)

from tillwright import scratch
from tillwright.functions.money import exact_sum, round_money
from tillwright.session import create_literal_df

# Growth is assumed to slow down: last year's growth factor is raised to this power.
DAMPING = 0.7
# Maximum factor by which a past year is scaled up or down to match current volume, regardless of its age.
MAX_SCALING = 16


def forecast_year(fact: DataFrame, year: int) -> DataFrame:
    """Return actual and forecast monthly profit in ``year`` for each category with sales in prior years."""
    lines = fact.dropna(subset="category").filter(col("year") <= year)
    monthly_totals = scratch.checkpoint(
        lines.groupBy(
            "category",
            (year - col("year")).alias("age"),
            F.month("order_date").alias("month"),
        ).agg(F.count("*").alias("lines"), exact_sum("profit").alias("profit"))
    )
    history = monthly_totals.filter(col("age") > 0)
    # Years have four digits, which bounds the data collected and broadcast here.
    line_counts = defaultdict(lambda: np.zeros(12))
    for age, month, count in sorted(
        history.groupBy("age", "month").sum("lines").collect()
    ):
        line_counts[age][month - 1] = count
    shop_rows = [
        (age, counts.sum(), np.count_nonzero(counts))
        for age, counts in line_counts.items()
    ]
    shop_totals = broadcast(
        create_literal_df(
            fact.sparkSession, shop_rows, "age int, shop_lines double, weight long"
        )
    )

    yearly_totals = (
        history.groupBy("category", "age")
        .agg(F.sum("profit").alias("profit"))
        .join(shop_totals, "age")
    )
    median_rate = percentile(col("profit") / col("shop_lines"), 0.5, col("weight"))
    profit_rates = yearly_totals.groupBy("category").agg(
        median_rate.alias("per_shop_line")
    )
    expected_lines = _forecast_line_counts(np.array(list(line_counts.values())))
    lines_by_month = map_from_arrays(
        lit(list(range(1, 13))), lit(expected_lines.tolist())
    )
    forecast = profit_rates.select(
        "*", explode(lines_by_month).alias("month", "expected_lines")
    )
    return forecast.join(
        monthly_totals.filter(col("age") == 0), ["category", "month"], "left"
    ).select(
        "category",
        make_date(lit(year), "month", lit(1)).alias("month_start"),
        round_money(zeroifnull("profit")).alias("actual_profit"),
        round_money(zeroifnull("per_shop_line") * col("expected_lines")).alias(
            "forecast_profit"
        ),
    )


def _forecast_line_counts(line_counts: np.ndarray) -> np.ndarray:
    """Forecast next year's monthly line counts from past years, ordered latest first. Zero means missing data."""
    if not line_counts.any():
        return np.zeros(12)
    observed = np.ma.masked_equal(line_counts, 0)
    yoy_ratios = (observed[:1] / observed[1:2]).compressed()
    growth = np.clip(np.median(yoy_ratios), 0.5, 2) if len(yoy_ratios) else 1.0
    log_scale = np.clip(
        np.log(growth) * np.arange(len(line_counts)),
        -np.log(MAX_SCALING),
        np.log(MAX_SCALING),
    )
    weighted = np.ma.repeat(
        observed * np.exp(log_scale)[:, None], observed.count(axis=1), axis=0
    )
    monthly_medians = np.ma.median(weighted, axis=0)
    return monthly_medians.filled(np.ma.median(monthly_medians)) * growth**DAMPING
