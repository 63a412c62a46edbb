"""Exact global ranks, running totals and quantile scores without a single-partition window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    lit,
    posexplode,
    row_number,
    spark_partition_id,
    when,
)

from tillwright import scratch
from tillwright.session import create_literal_df


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column
) -> DataFrame:
    """Add a 1-based rank (``place``) and the cumulative (``running``) and total (``overall``) sums of ``amount``.

    ``order_by`` must have no ties and ``amount`` must not be null. The rows are range-partitioned;
    each partition is summed independently and then offset by the totals of the preceding partitions.
    """
    partitioned_df = df.withColumn("_amount", amount).repartitionByRange(*order_by)
    checkpointed_df = scratch.checkpoint(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    subtotals_df = checkpointed_df.groupBy("_range").agg(
        count("*").alias("_places"), F.sum("_amount").alias("_sum")
    )

    # There is one subtotal per shuffle partition, which bounds both the collect and the broadcast.
    offsets, total_rows, grand_total = [], 0, 0
    for partition_id, row_count, subtotal in sorted(subtotals_df.collect()):
        offsets.append((partition_id, total_rows, grand_total))
        total_rows = total_rows + row_count
        grand_total = grand_total + subtotal
    offsets_df = broadcast(
        create_literal_df(df.sparkSession, offsets, subtotals_df.schema)
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return checkpointed_df.join(offsets_df, "_range").select(
        *df.columns,
        (col("_places") + row_number().over(running_window)).alias("place"),
        (col("_sum") + F.sum("_amount").over(running_window)).alias("running"),
        lit(grand_total).alias("overall"),
    )


def quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], num_quantiles: int
) -> DataFrame:
    """Score each non-null measure as ``1 + floor(num_quantiles * w / n)``, where w of the n rows are lower.

    Equal values get equal scores. Each measure has at most ``num_quantiles`` cut points. Only those are
    collected and used as thresholds, which avoids joining a rank to every row.
    """
    measure_cols = [measure.cast("double") for measure in measures.values()]
    unpivoted_df = df.select(posexplode(array(*measure_cols)).alias("measure", "value"))
    ranked_df = running_total(
        unpivoted_df.groupBy("measure", "value").count(),
        ["measure", "value"],
        col("count"),
    )

    row_count_sql = f"(overall DIV {len(measure_cols)})"
    cumulative_count_sql = f"(running - measure * {row_count_sql})"
    cut_points_df = ranked_df.selectExpr(
        "measure",
        "value",
        f"{num_quantiles} * ({cumulative_count_sql} - count) DIV {row_count_sql} + 1 AS score",
        f"{num_quantiles} * {cumulative_count_sql} DIV {row_count_sql} + 1 AS score_above",
    ).filter("score_above > score")

    scores = [lit(1)] * len(measure_cols)
    for index, value, _, score_above in sorted(cut_points_df.collect()):
        scores[index] = when(measure_cols[index] > value, score_above).otherwise(
            scores[index]
        )
    return df.withColumns(dict(zip(measures, scores, strict=True)))
