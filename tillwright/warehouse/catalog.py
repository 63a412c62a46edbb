"""Register tables in the Spark SQL catalog. Entries are external tables or views, so dropping one deletes no data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillwright.operators.columns import quoted


def get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return ``EXTERNAL``, ``MANAGED`` or ``VIEW``, or None if ``name`` is not in the catalog."""
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def create_schema_if_not_exists(spark: SparkSession, name: str, location: str) -> None:
    """Create a schema at ``location`` if it does not already exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_quote_sql_string(location)}"
    )


def register_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_by: Sequence[str],
) -> None:
    """Create or replace an external table over the Parquet files at ``location``."""
    columns_ddl = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    drop(spark, name)
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {_quote_sql_string(location)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view defined by ``query``."""
    drop(spark, name)
    spark.sql(f"CREATE VIEW {name} AS {query}")


def require_not_managed(spark: SparkSession, name: str) -> str | None:
    """Return the table type. Raise ``ValueError`` for a managed table, since replacing it would delete its data."""
    table_type = get_table_type(spark, name)
    if table_type == "MANAGED":
        raise ValueError(
            f"{name} is managed by the catalog and would lose its data. Choose another prefix."
        )
    return table_type


def drop(spark: SparkSession, name: str) -> None:
    """Drop an external table or view if it exists."""
    if table_type := require_not_managed(spark, name):
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
