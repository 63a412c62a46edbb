"""Helpers for building test data and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwright import plain_sql
from tillwright.session import create_literal_df
from tillwright.sources.extracts import EXTRACTS

# Unrounded sums and ratios depend on summation order and need a tolerance. All other columns must match exactly.
UNROUNDED_COLUMNS = {
    "charged",
    "expected",
    "charged_ratio",
    "mean_discount",
    "mean_days",
}


def line(**overrides) -> dict:
    """Return a valid raw order line, with ``overrides`` replacing the defaults."""
    defaults = {
        "row_id": 1,
        "order_id": "O-1",
        "order_date": "5/3/2022",
        "ship_date": "7/3/2022",
        "ship_mode": "Ground",
        "customer_id": "C-1",
        "product_id": "P-1",
        "quantity": 1,
        "price": 10.0,
        "discount": 0.0,
        "profit": 1.0,
    }
    return defaults | overrides


def customer(**overrides) -> dict:
    """Return a valid raw customer record. All personal data in the tests is synthetic."""
    return {
        "customer_id": "C-1",
        "customer_name": "Ann Lee",
        "country": "Norland",
    } | overrides


def product(**overrides) -> dict:
    """Return a valid raw product record."""
    defaults = {
        "product_id": "P-1",
        "category": "Yard",
        "sub_category": "Shade",
        "product_name": "Awning",
        "state": "North",
        "price_per_product": "9.5",
    }
    return defaults | overrides


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after the start of the update feeds (2025-01-01)."""
    return datetime(2025, 1, 1) + timedelta(hours=hours)


def update(
    update_id: int, changed_hours: float, row: dict, received_hours: float | None = None
) -> dict:
    """Build an update feed row, with timestamps given as hour offsets from the start of the feed."""
    timestamps = {
        "changed_at": at(changed_hours),
        "received_at": at(changed_hours if received_hours is None else received_hours),
    }
    return {"update_id": update_id, **timestamps, **row}


def create_df(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return create_literal_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def write_extracts(data_dir: Path, **tables: list[dict]) -> str:
    """Write all extracts as Parquet and return the directory path. Extracts not in ``tables`` are empty."""
    for name, schema in EXTRACTS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_extract_rows(data_dir: str, name: str) -> list[dict]:
    """Read the rows of an extract without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named ``plain_sql`` statement against the tables in ``data_dir``."""
    return run_sql_text(data_dir, plain_sql.statement(name))


def run_sql_text(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples, ordering None values first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_equals_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = actual_df.toArrow()
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sort_rows(tuple(row.values()) for row in table.to_pylist())
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for name, actual_value, expected_value in zip(
            actual.column_names, actual_row, expected_row, strict=True
        ):
            is_close = (
                name in UNROUNDED_COLUMNS
                and None not in (actual_value, expected_value)
                and math.isclose(actual_value, expected_value, rel_tol=1e-11)
            )
            assert (
                actual_value == expected_value or is_close
            ), f"{name} differs in {actual_row} and {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_row_counts(directory: str) -> dict[Path, int]:
    """Return the row count of each non-empty Parquet file under a local directory."""
    counts = {
        path: pq.read_metadata(path).num_rows
        for path in Path(directory.removeprefix("file:")).rglob("*.parquet")
    }
    return {path: row_count for path, row_count in counts.items() if row_count}


def count_added_rows(before: dict[Path, int], directory: str) -> int:
    """Count rows in files added since the :func:`get_file_row_counts` snapshot ``before``, asserting no files were removed."""
    after = get_file_row_counts(directory)
    assert before.keys() <= after.keys()
    return sum(after.values()) - sum(before.values())


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows output by Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(n)
        for n in range(leaves.size())
        if "parquet" in leaves.apply(n).nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of shuffle records written. AQE must be disabled."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    nodes, shuffled_count = [plan], 0
    for node in nodes:
        nodes.extend(node.children().apply(n) for n in range(node.children().size()))
        if node.nodeName() == "Exchange":
            shuffled_count += node.metrics().apply("shuffleRecordsWritten").value()
    return shuffled_count
