"""Detection of source profit values that are outliers for their product sub-category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwright.operators.outliers import find_sigma_clipped_rows


def find_margin_outliers(
    fact_df: DataFrame, num_stddevs: float = 4.0, max_iterations: int = 10
) -> DataFrame:
    """Return the order lines whose margin on the undiscounted price is an outlier for their sub-category."""
    valid_df = fact_df.filter(
        "sub_category IS NOT NULL AND profit IS NOT NULL AND price > 0 AND discount >= 0 AND discount < 1"
    )
    list_margin = (col("profit") * (1 - col("discount")) / col("price")).alias(
        "list_margin"
    )
    margins_df = valid_df.select(
        "row_id", "order_id", "product_id", "sub_category", "profit", list_margin
    )
    outliers_df = find_sigma_clipped_rows(
        margins_df, "sub_category", "list_margin", num_stddevs, max_iterations
    )
    return outliers_df.withColumnRenamed("clipped_in", "flagged_round")
