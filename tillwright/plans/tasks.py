"""Refresh task implementations: write staged tables and evaluate their data quality rules.

Nothing here publishes a core table. That is decided by the quality gate in :mod:`tillwright.plans.runs`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType

from tillwright import scratch
from tillwright.model import customers, orders, products
from tillwright.model.aggregate import aggregate_profit
from tillwright.quality import suites
from tillwright.quality.line_audits import quarantine_counts
from tillwright.quality.rules import (
    Finding,
    collect_findings,
    failed_rules,
    check_schema,
)
from tillwright.reports import profit
from tillwright.session import run_concurrently
from tillwright.sources import landing
from tillwright.sources.schemas import LONG, STRING, build_schema
from tillwright.warehouse import tables
from tillwright.warehouse.store import StagedTable, Warehouse
from tillwright.warehouse.tables import Table

REJECTED_FILE_SCHEMA = build_schema(
    tables.PROVENANCE_SCHEMA,
    {"readable": BooleanType(), "row_count": LONG, "missing_columns": STRING},
)


@dataclass(frozen=True)
class BuildResult:
    """A task's staged tables, in publish order, and its data quality findings."""

    drafts: list[StagedTable]
    findings: list[Finding]


def rejected_files_table(source: landing.Source) -> Table:
    """Return the table that records a source's rejected files and the rejection reasons."""
    return Table("ops", f"rejected_{source.name}_files", REJECTED_FILE_SCHEMA)


def build_bronze_from_files(
    warehouse: Warehouse, source: landing.Source, folder: str | landing.FileListing
) -> BuildResult:
    """Ingest landed files. Rejected files are recorded regardless of the quality gate and do not fail the run."""
    scanned_df = landing.scan(warehouse.spark, folder, source)
    if not source.probed_apart:
        scanned_df = scratch.checkpoint(scanned_df)
    rejected_table = rejected_files_table(source)
    validation_df = landing.validate_files(scanned_df, source)
    rejected_df = warehouse.replace(
        rejected_table,
        validation_df.filter(~col("passed")).select(*rejected_table.columns),
    )
    return _build_bronze(
        warehouse, source, landing.accepted_rows(scanned_df, rejected_df)
    )


def build_bronze_from_rows(
    warehouse: Warehouse, source: landing.Source, df: DataFrame
) -> BuildResult:
    """Ingest rows that another system has already read from the source's files."""
    return _build_bronze(
        warehouse, source, tables.BRONZE_TABLES[source.name].conform(df)
    )


def _build_bronze(
    warehouse: Warehouse, source: landing.Source, df: DataFrame
) -> BuildResult:
    staged = warehouse.write_draft(tables.BRONZE_TABLES[source.name], df)
    return _validate_drafts(
        [staged], lambda: suites.check_bronze(source.name, staged.rows)
    )


def build_customer_dimension(warehouse: Warehouse, raw_df: DataFrame) -> BuildResult:
    """Build the customer dimension and its quarantine table."""
    quarantine, dimension = warehouse.write_drafts(
        (tables.DIM_CUSTOMER_QUARANTINE, customers.quarantine(raw_df)),
        (tables.DIM_CUSTOMER, customers.dimension(raw_df)),
    )
    return _validate_drafts(
        [quarantine, dimension], lambda: suites.check_customers(dimension.rows)
    )


def build_product_dimension(
    warehouse: Warehouse, raw_df: DataFrame, price_order: products.PriceOrder = "value"
) -> BuildResult:
    """Build the product dimension and its quarantine table."""
    quarantine, dimension = warehouse.write_drafts(
        (tables.DIM_PRODUCT_QUARANTINE, products.quarantine(raw_df)),
        (tables.DIM_PRODUCT, products.dimension(raw_df, price_order)),
    )
    return _validate_drafts(
        [quarantine, dimension],
        lambda: suites.check_products(dimension.rows, quarantine.rows),
    )


def build_order_fact(warehouse: Warehouse, raw_df: DataFrame) -> BuildResult:
    """Build the fact from the stored dimensions. Joins run once; the quarantine and rules read the staged table."""
    fact = warehouse.write_draft(
        tables.FACT_ORDER, orders.fact(raw_df, *warehouse.dimensions())
    )
    quarantine, validation_result = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write_draft(
            tables.FACT_ORDER_QUARANTINE, orders.quarantine(fact.rows)
        ),
        lambda: _validate_drafts([fact], lambda: suites.check_fact(fact.rows)),
    )
    return BuildResult([quarantine, fact], validation_result.findings)


def build_profit_aggregate(warehouse: Warehouse) -> BuildResult:
    """Build the profit aggregate from the stored fact table."""
    fact_df = warehouse.read(tables.FACT_ORDER, in_portions=True)
    aggregate = warehouse.write_draft(
        tables.AGGREGATE_PROFIT, aggregate_profit(fact_df)
    )
    return _validate_drafts(
        [aggregate], lambda: suites.check_aggregate(aggregate.rows, fact_df)
    )


def insights(warehouse: Warehouse) -> BuildResult:
    """Stage the standard reports in the ``reports`` layer."""
    report_tables = [
        (Table("reports", name, df.schema), df)
        for name, df in build_standard_reports(warehouse).items()
    ]
    return BuildResult(warehouse.write_drafts(*report_tables), [])


def build_standard_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build the four profit reports and the quarantine summary from the stored tables.

    The profit reports read the fact table, because summing the aggregate's rounded totals would add rounding error.
    """
    fact_df = warehouse.read(tables.FACT_ORDER)
    quarantine_tables = (
        tables.DIM_CUSTOMER_QUARANTINE,
        tables.DIM_PRODUCT_QUARANTINE,
        tables.FACT_ORDER_QUARANTINE,
    )
    return {
        "profit_by_year": profit.by_year(fact_df),
        "profit_by_year_category": profit.by_year_category(fact_df),
        "profit_by_customer": profit.by_customer(fact_df),
        "profit_by_customer_year": profit.by_customer_year(fact_df),
        "quarantine_summary": quarantine_counts(
            *map(warehouse.read, quarantine_tables)
        ),
    }


def _validate_drafts(
    staged_tables: list[StagedTable], check_rows: Callable[[], DataFrame]
) -> BuildResult:
    """Validate the last staged table's schema and, only if that passes, its rows."""
    findings = check_schema(staged_tables[-1].rows, staged_tables[-1].table)
    if not failed_rules(findings):
        findings += collect_findings(check_rows())
    return BuildResult(staged_tables, findings)
