"""Column profiling: null, blank, padded and exact distinct value counts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, trim, when, zeroifnull

from tillwright.operators.columns import quoted
from tillwright.session import create_literal_df


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one profile row per column, scanning each table once. String metrics are null for other types."""
    columns, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        unpivoted_dfs.append(_unpivot_cells(df, first_number=len(columns)))
        columns += [
            (table_name, name, data_type == "string") for name, data_type in df.dtypes
        ]
    value_counts_df = (
        reduce(DataFrame.unionByName, unpivoted_dfs).groupBy("number", "value").count()
    )

    value, trimmed = col("value"), trim("value")
    metrics_df = value_counts_df.groupBy("number").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(value.isNull(), col("count"))).alias("null_count"),
        count(value).alias("distinct_count"),
        F.sum(when(trimmed == "", col("count"))).alias("blank_count"),
        F.sum(when((trimmed != "") & (trimmed != value), col("count"))).alias(
            "padded_count"
        ),
        F.max(length(value)).alias("max_length"),
    )
    metadata_df = create_literal_df(
        value_counts_df.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        "number int, table_name string, column_name string, is_text boolean",
    )
    is_text = col("is_text")
    return metadata_df.join(metrics_df, "number", "left").select(
        "table_name",
        "column_name",
        *(
            zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        *(
            when(is_text, zeroifnull(name)).alias(name)
            for name in ("blank_count", "padded_count")
        ),
        when(is_text, col("max_length")).alias("max_length"),
    )


def _unpivot_cells(df: DataFrame, first_number: int) -> DataFrame:
    """Unpivot to (column index, string value) rows. Adding zero normalizes -0.0 to 0.0."""
    stack_args = ", ".join(
        f"{index}, CAST({quoted(name)}{' + 0' if data_type in ('float', 'double') else ''} AS string)"
        for index, (name, data_type) in enumerate(df.dtypes, first_number)
    )
    return df.selectExpr(f"stack({len(df.columns)}, {stack_args}) AS (number, value)")
