"""Order feed jobs that process each update independently: enrichment and data quality monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, hour, lit, to_date

from tillwright.model import orders
from tillwright.quality.suites import DATE_VIOLATIONS, KEY_VIOLATIONS, has_any_violation
from tillwright.session import run_concurrently
from tillwright.sources.schemas import LONG, build_schema
from tillwright.streaming.jobs import (
    BATCH_ID_SCHEMA,
    StreamJob,
    add_to_totals,
    append_batch,
    deduplicate_updates,
)
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import DATE, FACT_SCHEMA, INT, VERSION_SCHEMA, Table

ENRICHED_SCHEMA = build_schema(FACT_SCHEMA, VERSION_SCHEMA, BATCH_ID_SCHEMA)
ENRICHED_LINES = Table(
    "gold", "fact_order_updates", ENRICHED_SCHEMA, partition_by=("year", "batch_id")
)
UNMATCHED_LINES = Table(
    "gold", "fact_order_updates_quarantine", ENRICHED_SCHEMA, partition_by=("batch_id",)
)

CHANGE_HOUR_FIELDS = {"change_date": DATE, "change_hour": INT}
QUALITY_METRIC_COLUMNS = (
    "delivered_rows",
    "line_count",
    "late_lines",
    "null_key_lines",
    "bad_date_lines",
    "unmatched_lines",
)
FEED_QUALITY = Table(
    "ops",
    "order_feed_quality",
    build_schema(
        CHANGE_HOUR_FIELDS, dict.fromkeys(QUALITY_METRIC_COLUMNS, LONG), BATCH_ID_SCHEMA
    ),
)


def enrich_updates(warehouse: Warehouse, updates: DataFrame) -> StreamJob:
    """Build a job that writes each distinct update as a fact line and copies unmatched lines to a quarantine table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched = orders.fact(batch_df, *warehouse.dimensions(), *VERSION_SCHEMA.names)
        rebalanced = enriched.hint("rebalance", "year")
        run_concurrently(
            warehouse.spark,
            lambda: append_batch(warehouse, ENRICHED_LINES, rebalanced, batch_id),
            lambda: append_batch(
                warehouse,
                UNMATCHED_LINES,
                orders.quarantine(enriched).hint("rebalance"),
                batch_id,
            ),
        )

    return StreamJob(
        "enrich_updates", warehouse, deduplicate_updates(updates), process_batch
    )


def monitor_feed(warehouse: Warehouse, updates: DataFrame) -> StreamJob:
    """Build a job that counts delivered rows, distinct lines and each type of quality issue per ``changed_at`` hour."""
    deliveries = updates.select("changed_at", lit(False).alias("is_line"))
    lines = deduplicate_updates(updates).withColumn("is_line", lit(True))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hour_columns = [
            to_date("changed_at").alias("change_date"),
            hour("changed_at").alias("change_hour"),
        ]
        delivery_counts = (
            batch_df.filter(~col("is_line"))
            .groupBy(*hour_columns)
            .agg(count("*").alias("delivered_rows"))
        )
        enriched = orders.fact(
            batch_df.filter("is_line"),
            *warehouse.dimensions(),
            "changed_at",
            "received_at",
        )
        quality_counts = enriched.groupBy(*hour_columns).agg(
            count("*").alias("line_count"),
            count_if(expr("received_at > changed_at + INTERVAL 1 HOUR")).alias(
                "late_lines"
            ),
            count_if(has_any_violation(KEY_VIOLATIONS)).alias("null_key_lines"),
            count_if(has_any_violation(DATE_VIOLATIONS)).alias("bad_date_lines"),
            count_if(orders.is_unmatched()).alias("unmatched_lines"),
        )
        deltas = delivery_counts.unionByName(quality_counts, allowMissingColumns=True)
        add_to_totals(
            warehouse, FEED_QUALITY, list(CHANGE_HOUR_FIELDS), deltas, batch_id
        )

    return StreamJob(
        "feed_quality",
        warehouse,
        lines.unionByName(deliveries, allowMissingColumns=True),
        process_batch,
    )
