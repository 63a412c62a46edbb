"""Iterative sigma clipping: extreme outliers are removed first so that they cannot mask smaller ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    get,
    greatest,
    least,
    lit,
    sort_array,
    stddev_pop,
    struct,
)

from tillwright import scratch
from tillwright.operators.joins import lookup_join

# Widens the bounds slightly so that floating-point summation order cannot affect values exactly on a bound.
ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12


def find_sigma_clipped_rows(
    df: DataFrame,
    group_col: str,
    value_col: str,
    num_stddevs: float,
    max_iterations: int,
) -> DataFrame:
    """Return the rows more than ``num_stddevs`` standard deviations from the mean of their group's remaining rows.

    Adds ``clipped_in``, the 1-based iteration that clipped the row. A group's inliers always form an interval, so an
    iteration needs only its bounds: it scans two columns and shuffles one row per group and partition.
    """
    values_df = scratch.checkpoint(df.select(group_col, value_col))
    max_deviation = num_stddevs * ROUNDING_TOLERANCE_FACTOR * stddev_pop(value_col)
    inliers_df, bounds_dfs = values_df, []
    for iteration in range(1, max_iterations + 1):
        stats_df = inliers_df.groupBy(group_col).agg(
            greatest(avg(value_col) - max_deviation, F.min(value_col)).alias("low"),
            least(avg(value_col) + max_deviation, F.max(value_col)).alias("high"),
            F.min(value_col).alias("least"),
            F.max(value_col).alias("greatest"),
        )
        clipped_groups_df = stats_df.filter(
            "least < greatest AND low <= high AND (least < low OR high < greatest)"
        )
        bounds_df, metrics = scratch.checkpoint_and_measure(
            clipped_groups_df.select(group_col, "low", "high"), groups=count("*")
        )
        bounds_dfs.append(bounds_df.withColumn("number", lit(iteration)))
        if not metrics["groups"]:
            break
        inliers_df = lookup_join(values_df, bounds_df, group_col, "inner").filter(
            col(value_col).between(col("low"), col("high"))
        )

    history = sort_array(collect_list(struct("number", "low", "high"))).alias("history")
    history_df = reduce(DataFrame.union, bounds_dfs).groupBy(group_col).agg(history)
    violated_bounds = F.filter(
        "history", lambda bounds: ~col(value_col).between(bounds["low"], bounds["high"])
    )
    flagged_df = lookup_join(df, history_df, group_col, "inner").withColumn(
        "clipped_in", get(violated_bounds, 0)["number"]
    )
    return flagged_df.filter(col("clipped_in").isNotNull()).drop("history")
