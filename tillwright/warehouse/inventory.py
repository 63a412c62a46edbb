"""Column metadata and control totals for warehouse tables."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillwright.functions.money import total
from tillwright.functions.text import is_snake_case, snake_case
from tillwright.session import create_literal_df
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import CORE_TABLES, Table


def describe_columns(
    warehouse: Warehouse, tables: Iterable[Table] = CORE_TABLES
) -> DataFrame:
    """Return catalog metadata for every column of ``tables``. Raise an error if a table is missing."""
    rows = []
    for table in tables:
        metadata_json = warehouse.spark.sql(
            f"DESCRIBE EXTENDED {warehouse.sql_name(table)} AS JSON"
        ).first()[0]
        partition_columns = json.loads(metadata_json).get("partition_columns", [])
        rows += [
            (
                str(table),
                name,
                data_type,
                is_snake_case(name),
                name in partition_columns,
            )
            for name, data_type in warehouse.spark.table(
                warehouse.sql_name(table)
            ).dtypes
        ]
    schema = "table_name string, column_name string, data_type string, snake_case boolean, is_partition boolean"
    return create_literal_df(warehouse.spark, rows, schema)


def compute_control_totals(
    warehouse: Warehouse, tables: Iterable[Table] = CORE_TABLES
) -> DataFrame:
    """Return each core table's row count and total profit, read via the catalog; both are null if not in ``tables``."""
    dfs_by_table = {
        str(table): warehouse.spark.table(warehouse.sql_name(table)) for table in tables
    }
    seed_rows = [
        (name, 0 if name in dfs_by_table else None, None)
        for name in map(str, CORE_TABLES)
    ]
    union_inputs = [
        create_literal_df(
            warehouse.spark, seed_rows, "table_name string, rows long, profit double"
        )
    ]
    for table_name, df in dfs_by_table.items():
        profit_columns = [
            name
            for name in df.columns
            if snake_case(name) in ("profit", "total_profit")
        ]
        union_inputs.append(
            df.select(lit(table_name), lit(1), *(profit_columns or [lit(None)]))
        )
    return (
        reduce(DataFrame.union, union_inputs)
        .groupBy("table_name")
        .agg(F.sum("rows").alias("row_count"), total("profit").alias("total_profit"))
    )
