"""The profit aggregate and its reconciliation against the fact table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, zeroifnull

from tillwright.functions.money import exact_sum, total
from tillwright.operators import sieve

# customer_name is functionally dependent on customer_id, so it is in the output but not part of the grain.
GRAIN = ("year", "category", "sub_category", "customer_id")

HALF_CENT = Decimal("0.005")


def aggregate_profit(fact_df: DataFrame) -> DataFrame:
    """Sum profit by year, category, sub-category and customer, keeping groups with null keys."""
    return fact_df.groupBy(*GRAIN, "customer_name").agg(
        total("profit").alias("total_profit")
    )


def mark_changed(
    aggregate_df: DataFrame,
    previous_df: DataFrame,
    changed_lines_df: DataFrame | None = None,
) -> DataFrame:
    """Add a ``changed`` flag for groups that are missing from ``previous_df`` or have a different total there.

    If given, ``changed_lines_df`` must hold all lines added or removed since then; only their groups need comparing.
    """
    if changed_lines_df is not None:
        affected_keys_df = changed_lines_df.select(*GRAIN)
        candidates_df, unchanged_df = sieve.split(aggregate_df, affected_keys_df)
        return mark_changed(
            candidates_df, sieve.prefilter_by_keys(previous_df, affected_keys_df)
        ).union(unchanged_df.withColumn("changed", lit(False)))
    group_key = struct(*GRAIN).alias("group")
    total_struct = struct("total_profit")
    joined_df = aggregate_df.select("*", group_key).join(
        previous_df.select(group_key, total_struct.alias("earlier")), "group", "left"
    )
    return joined_df.select(
        *aggregate_df.columns,
        (~total_struct.eqNullSafe(col("earlier"))).alias("changed"),
    )


def reconcile(
    fact_df: DataFrame,
    aggregate_df: DataFrame,
    tolerance_per_group: Decimal = HALF_CENT,
) -> DataFrame:
    """Return a single row comparing the grand totals of the fact table and the aggregate.

    Rounding changes each group's total by up to half a cent, which ``reconciled`` tolerates and
    ``exact_match`` does not. ``rounded_lines_total`` shows the drift from rounding every line.
    """
    groups_df = aggregate_df.select("total_profit", lit(True).alias("is_group"))
    combined_df = fact_df.select("profit", "profit_rounded").unionByName(
        groups_df, allowMissingColumns=True
    )
    source_cols = {
        "fact_total": "profit",
        "rounded_lines_total": "profit_rounded",
        "aggregate_total": "total_profit",
    }
    totals_df = combined_df.agg(
        *(
            F.round(zeroifnull(exact_sum(column)), 2).alias(name)
            for name, column in source_cols.items()
        ),
        count("is_group").alias("group_count"),
    )
    difference = col("aggregate_total") - col("fact_total")
    return totals_df.select(
        *(col(name).cast("double") for name in source_cols),
        "group_count",
        difference.cast("double").alias("difference"),
        (difference == 0).alias("exact_match"),
        (F.abs(difference) <= col("group_count") * lit(tolerance_per_group)).alias(
            "reconciled"
        ),
    )
