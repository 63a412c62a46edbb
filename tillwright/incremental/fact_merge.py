"""Merge new, late-arriving and corrected orders into the fact table.

An order version consists of all its lines with the same ``changed_at``. The latest version replaces the
whole order, so lines can be deleted and an order can move to another year. Merged lines store their
version, so batches may be replayed, arrive out of order or contain only part of a version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillwright import scratch
from tillwright.incremental.revisions import FACT, FactChangeSet, apply_fact_changes
from tillwright.model import orders
from tillwright.operators.joins import lookup_join, anti_join
from tillwright.session import run_concurrently
from tillwright.sources.schemas import ORDER_UPDATE_SCHEMA
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import Table

UPDATE_QUARANTINE = Table("gold", "order_updates_quarantine", ORDER_UPDATE_SCHEMA)


def merge_orders(warehouse: Warehouse, updates: DataFrame) -> FactChangeSet:
    """Apply a batch of order updates to the fact table, its quarantine and, if it exists, the profit aggregate.

    Only changed orders and their aggregate groups are written. Existing files are never modified, so a
    crash causes no data loss and an interrupted batch is safe to retry. Returns the old and new lines.
    """
    _, change_set = run_concurrently(
        warehouse.spark,
        lambda: quarantine_missing_order_ids(warehouse, updates),
        lambda: compute_order_changes(warehouse, updates),
    )
    apply_fact_changes(warehouse, change_set)
    return change_set


def quarantine_missing_order_ids(warehouse: Warehouse, updates: DataFrame) -> None:
    """Write updates with a null order id to the quarantine table, skipping duplicates."""
    warehouse.add_once(
        UPDATE_QUARANTINE, updates.filter(col("order_id").isNull()).distinct()
    )


def compute_order_changes(warehouse: Warehouse, updates: DataFrame) -> FactChangeSet:
    """Return the existing and merged lines of every order for which the batch adds a latest-version line."""
    incoming = orders.parse_order_lines(updates.filter(col("order_id").isNotNull())).to(
        FACT.schema
    )
    existing = scratch.checkpoint(warehouse.rows_for(FACT, incoming, "order_id"))
    new_lines = anti_join(incoming.distinct(), existing, "update_id").withColumn(
        "is_new", lit(True)
    )
    all_lines = existing.withColumn("is_new", lit(False)).unionByName(
        scratch.checkpoint(new_lines)
    )
    is_revised = expr(
        "bool_or(is_new) AND max(if(is_new, changed_at, NULL)) <=> max(changed_at)"
    )
    versions = get_latest_versions(all_lines, is_revised.alias("is_revised"))
    revised = scratch.checkpoint(mark_current(all_lines, versions).filter("is_revised"))
    merged = orders.enrich(
        revised.filter("is_current"), *warehouse.dimensions()
    ).select(*FACT.columns)
    return FactChangeSet(
        revised.filter("NOT is_new").select(*FACT.columns), scratch.checkpoint(merged)
    )


def get_latest_versions(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the maximum ``changed_at`` per order as ``newest``, along with any extra aggregates."""
    return lines.groupBy("order_id").agg(
        F.max("changed_at").alias("newest"), *extra_aggs
    )


def mark_current(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Add an ``is_current`` flag, which is false for lines whose order has a newer version in ``versions``."""
    is_current = col("newest").isNull() | col("newest").eqNullSafe(col("changed_at"))
    return (
        lookup_join(lines, versions, "order_id")
        .withColumn("is_current", is_current)
        .drop("newest")
    )


def filter_current_lines(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the lines that are not superseded by a version in ``versions``."""
    return mark_current(lines, versions).filter("is_current").drop("is_current")
