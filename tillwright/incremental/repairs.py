"""Re-enrich fact rows from updated dimensions. Only rows whose attributes change are written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillwright import scratch
from tillwright.incremental.revisions import (
    FACT,
    QUARANTINE,
    FactChangeSet,
    apply_fact_changes,
)
from tillwright.model import orders
from tillwright.warehouse.store import Warehouse

ATTRIBUTES = (*orders.CUSTOMER_ATTRIBUTES, *orders.PRODUCT_ATTRIBUTES)


def replay_quarantine(
    warehouse: Warehouse, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Re-enrich the quarantined lines, write any changes and return the lines with a ``resolved`` flag.

    Lines outside the quarantine keep their attributes.
    """
    enriched = scratch.checkpoint(
        _reenrich_lines(
            warehouse.read(QUARANTINE), dim_customer, dim_product, narrow=True
        )
    )
    apply_fact_changes(warehouse, _build_change_set(enriched), source=QUARANTINE)
    return enriched.drop("stored").withColumn("resolved", ~orders.is_unmatched())


def backfill_year(
    warehouse: Warehouse, year: int, dim_customer: DataFrame, dim_product: DataFrame
) -> None:
    """Backfill one year's lines with attributes from the given dimensions. Other years' files are not modified."""
    lines = warehouse.read(FACT).filter(col("year") == year)
    apply_fact_changes(
        warehouse,
        outdated(lines, dim_customer, dim_product, narrow=True),
        compact=False,
    )


def outdated(
    lines: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    *,
    narrow: bool = False,
) -> FactChangeSet:
    """Return a change set of the lines with stale dimension attributes and their replacements."""
    return _build_change_set(_reenrich_lines(lines, dim_customer, dim_product, narrow))


def _reenrich_lines(
    lines: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    narrow: bool = False,
) -> DataFrame:
    return orders.enrich(
        lines.withColumn("stored", struct(*ATTRIBUTES)),
        dim_customer,
        dim_product,
        narrow=narrow,
    )


def _build_change_set(enriched: DataFrame) -> FactChangeSet:
    changed_lines = scratch.checkpoint(
        enriched.filter(col("stored") != struct(*ATTRIBUTES))
    )
    original_lines = changed_lines.withColumns(
        {name: col("stored")[name] for name in ATTRIBUTES}
    )
    return FactChangeSet(
        original_lines.select(*FACT.columns), changed_lines.select(*FACT.columns)
    )
