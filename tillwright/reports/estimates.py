"""Approximate reports based on fixed-size sketches and samples, for when exact results are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from tillwright import scratch
from tillwright.operators.sampling import stratified_sample

# 2^14 buckets give distinct counts a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# Per-partition sketches are merged in this many groups, so that no single task merges them all.
MERGE_GROUPS = 512


def customer_reach(fact_df: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per year and category (``depth`` 2), per year (1) and overall (0).

    Distinct counts are not additive, so subtotals are computed by merging the finest-grain HyperLogLog sketches.
    """
    rollup_cols = ("year", "category")
    key_by_metric = {"approx_customers": "customer_id", "approx_orders": "order_id"}
    # Hash the ids first because the sketch ignores empty strings.
    sketches = [
        hll_sketch_agg(
            when(col(key).isNotNull(), xxhash64(key)), DISTINCT_SKETCH_BITS
        ).alias(name)
        for name, key in key_by_metric.items()
    ]
    sketches_df = fact_df.groupBy(*rollup_cols).agg(
        count("*").alias("lines"), *sketches
    )
    rollup_df = sketches_df.rollup(*rollup_cols).agg(
        (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
        F.sum("lines").alias("line_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in key_by_metric
        ),
    )
    return rollup_df.select("depth", *rollup_cols, "line_count", *key_by_metric)


def profit_quantiles(fact_df: DataFrame) -> DataFrame:
    """Return approximate quantiles of line profit per year and sub-category."""
    estimates = percentile_approx("profit", list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantiles_df = (
        fact_df.filter(col("profit").isNotNull())
        .groupBy("year", "category", "sub_category")
        .agg(count("*").alias("line_count"), estimates.alias("estimates"))
    )
    quantile_cols = {
        name: col("estimates")[index] for index, name in enumerate(QUANTILES)
    }
    return quantiles_df.withColumns(quantile_cols).drop("estimates")


def find_heavy_hitters(
    lines_df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find, in one pass, every value that occurs in at least ``min_share`` of the lines, and none below half that.

    Each group of partitions reports its top-k values. The top-k truncation error and the sketch's
    counting error are each less than a tenth of ``min_share``.
    """
    top_k = math.ceil(10 / min_share)
    sketches_sql = ", ".join(
        f"'{name}', approx_top_k({name}, {top_k}, {4 * top_k})" for name in columns
    )
    merge_groups = lines_df.withColumn(
        "merge_group", spark_partition_id() % MERGE_GROUPS
    ).groupBy("merge_group")
    summaries_df, metrics = scratch.checkpoint_and_measure(
        merge_groups.agg(
            count("*").alias("lines"), expr(f"map({sketches_sql})").alias("frequent")
        ),
        lines=zeroifnull(F.sum("lines")),
    )
    per_column_df = summaries_df.select(
        explode("frequent").alias("key_column", "values")
    )
    value_counts_df = per_column_df.select(
        "key_column", inline("values").alias("key_value", "lines")
    ).dropna()
    estimates_df = value_counts_df.groupBy("key_column", "key_value").agg(
        F.sum("lines").alias("approx_lines")
    )
    return estimates_df.filter(
        col("approx_lines") >= 0.75 * min_share * metrics["lines"]
    )


def audit_sample(
    fact_df: DataFrame, lines_per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample stratified by year and category. Each row represents ``weight`` lines."""
    population_df = fact_df.select(
        "year", "category", "row_id", "order_id", "customer_id", "product_id", "profit"
    )
    sample_df = stratified_sample(
        population_df, ["year", "category"], lines_per_stratum, seed
    )
    stratum_size = col("stratum_rows")
    weight = stratum_size / least(stratum_size, lit(lines_per_stratum))
    return sample_df.select(
        *population_df.columns,
        stratum_size.alias("stratum_lines"),
        weight.alias("weight"),
    )
