"""Upsert full-row customer updates into the dimension without keeping history (SCD Type 1)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from tillwright.functions.text import is_blank
from tillwright.model import customers
from tillwright.operators.columns import diff_struct_fields
from tillwright.operators.upserts import UpsertResult, latest_per_key, upsert
from tillwright.session import run_concurrently
from tillwright.warehouse.amendments import ChangeSet
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import (
    DIM_CUSTOMER,
    DIM_CUSTOMER_QUARANTINE,
    VERSION_SCHEMA,
)

DIMENSION = DIM_CUSTOMER.plus(VERSION_SCHEMA)
QUARANTINE = DIM_CUSTOMER_QUARANTINE.plus(VERSION_SCHEMA)


def get_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that have an id and a name, cleaned with the same rules as the dimension."""
    return customers.repair(
        customers.normalize(updates).filter(~_is_missing_id_or_name())
    )


def get_quarantined_updates(updates: DataFrame) -> DataFrame:
    """Return the deduplicated updates that lack an id or a name, in the quarantine schema."""
    invalid_updates = customers.normalize(updates).filter(_is_missing_id_or_name())
    return invalid_updates.select(*QUARANTINE.columns).distinct()


def apply_updates(dimension: DataFrame, updates: DataFrame) -> UpsertResult:
    """Upsert the latest valid update for each customer into the given dimension DataFrame."""
    return upsert(dimension, get_valid_updates(updates), "customer_id")


def upsert_customers(warehouse: Warehouse, updates: DataFrame) -> UpsertResult:
    """Apply a batch to the dimension and quarantine tables. Batches may be replayed or arrive out of order.

    Only customers in the batch are read, written and included in the result.
    """
    result = apply_updates(
        warehouse.rows_for(DIMENSION, get_valid_updates(updates), "customer_id"),
        updates,
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.amend(ChangeSet(DIMENSION, result.changes)),
        lambda: warehouse.add_once(QUARANTINE, get_quarantined_updates(updates)),
    )
    return result


def build_change_log(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the old and new value of each customer attribute that the updates would change."""
    attributes = struct(*customers.ATTRIBUTES)
    latest = latest_per_key(get_valid_updates(updates), "customer_id").select(
        "customer_id", attributes.alias("new")
    )
    joined = latest.join(
        dimension.select("customer_id", attributes.alias("old")), "customer_id", "left"
    )
    changes = diff_struct_fields(
        joined.withColumn("is_new", col("old").isNull()), "old", "new"
    )
    return changes.select(
        "customer_id", "column_name", "old_value", "new_value", "is_new"
    )


def _is_missing_id_or_name() -> Column:
    return col("customer_id").isNull() | is_blank(col("customer_name"))
