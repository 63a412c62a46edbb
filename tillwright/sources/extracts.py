"""Parquet extracts of the source systems: one ``<name>.parquet`` per table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.sources import schemas

EXTRACTS = {
    "raw_orders": schemas.ORDER_SCHEMA,
    "raw_customers": schemas.CUSTOMER_SCHEMA,
    "raw_products": schemas.PRODUCT_SCHEMA,
    "order_updates": schemas.ORDER_UPDATE_SCHEMA,
    "customer_updates": schemas.CUSTOMER_UPDATE_SCHEMA,
    "product_updates": schemas.PRODUCT_UPDATE_SCHEMA,
    "order_files": schemas.TEXT_ARCHIVE_SCHEMA,
    "customer_workbooks": schemas.BINARY_ARCHIVE_SCHEMA,
    "product_files": schemas.TEXT_ARCHIVE_SCHEMA,
}


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one extract with its declared schema."""
    return spark.read.schema(EXTRACTS[name]).parquet(f"{data_dir}/{name}.parquet")
