"""Scaling tests for order totals on skewed data: many small orders and one very large order."""

from __future__ import annotations

from tests.support import count_shuffled_rows, values
from tillwright.reports.orders import totals_by_order


def test_distinct_counts_do_not_expand_order_lines(spark, large_tables):
    id_columns = (
        "greatest(id DIV 2, 499) AS order_id",
        "nullif(id % 7, 0) AS product_id",
        "id % 2 AS customer_id",
    )
    other_columns = (
        "current_date() AS order_date",
        "current_date() AS ship_date",
        "1 AS quantity",
        "1D AS price",
        "1D AS profit",
    )
    totals_df = totals_by_order(
        spark.range(4000).selectExpr(*id_columns, *other_columns)
    )
    assert count_shuffled_rows(totals_df) < 4000
    counts = values(
        totals_df, "order_id", "line_count", "product_count", "customer_count"
    )
    assert len(counts) == 1501 and counts[:3] == [
        (499, 1000, 6, 2),
        (500, 2, 1, 2),
        (501, 2, 2, 2),
    ]
