"""Scaling tests for detecting changed groups in a large aggregate."""

from __future__ import annotations

from pyspark.sql.functions import col

from tests.support import count_shuffled_rows, values
from tillwright.model.aggregate import mark_changed


def test_compares_only_affected_groups(spark, large_tables):
    grain = (
        "2022 AS year",
        "string(NULL) AS category",
        "'Shade' AS sub_category",
        "string(id) AS customer_id",
    )
    previous_df = spark.range(1, 5000).selectExpr(*grain, "1D AS total_profit")
    current_df = spark.range(5000).selectExpr(
        *grain, "if(id % 200 = 0, 2D, 1D) AS total_profit"
    )
    result_df = mark_changed(
        current_df,
        previous_df,
        current_df.filter(col("customer_id").cast("int") % 100 == 0),
    )
    assert count_shuffled_rows(result_df) < 1000
    assert values(result_df) == values(mark_changed(current_df, previous_df))
