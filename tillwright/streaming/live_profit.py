"""Incrementally maintain profit per year and category as new orders and corrections arrive.

A log sorted by order ID stores the required columns for the lines of every order version. Each micro-batch
reads only the log pages containing its orders, retracts their superseded lines from the totals and adds
the lines that have become current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillwright import scratch
from tillwright.functions.money import EXACT_TYPE, exact, round_money
from tillwright.model import orders
from tillwright.operators.joins import lookup_join
from tillwright.sources.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from tillwright.streaming.jobs import (
    BATCH_ID_SCHEMA,
    BOOTSTRAP_BATCH_ID,
    StreamJob,
    add_to_totals,
    append_batch,
    deduplicate_updates,
)
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import DIM_PRODUCT, INT, Table

GROUP = {"year": INT, "category": STRING}
LINE_LOG_SCHEMA = build_schema(
    {"order_id": STRING, "changed_at": TIMESTAMP}, GROUP, {"profit": DOUBLE}
)
LIVE_PROFIT_LINES = Table(
    "gold",
    "live_profit_lines",
    build_schema(LINE_LOG_SCHEMA, BATCH_ID_SCHEMA),
    partition_by=("batch_id",),
    key=("order_id",),
)
LIVE_PROFIT = Table(
    "gold",
    "live_profit",
    build_schema(
        GROUP,
        {"line_count": LONG, "profit_count": LONG, "profit": EXACT_TYPE},
        BATCH_ID_SCHEMA,
    ),
)


def initialize_totals(warehouse: Warehouse, fact_lines: DataFrame) -> None:
    """Bootstrap the line log and totals for :func:`track_profit` if the totals table does not exist."""
    if not warehouse.exists(LIVE_PROFIT):
        append_batch(
            warehouse,
            LIVE_PROFIT_LINES,
            fact_lines.to(LINE_LOG_SCHEMA),
            BOOTSTRAP_BATCH_ID,
        )
        _apply_line_deltas(
            warehouse,
            warehouse.read(LIVE_PROFIT_LINES).withColumn("sign", lit(1)),
            BOOTSTRAP_BATCH_ID,
        )


def track_profit(warehouse: Warehouse, updates: DataFrame) -> StreamJob:
    """Build a job that updates the running totals after each micro-batch. No update is dropped for being late."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines = orders.with_products(
            orders.parse_order_lines(batch_df), warehouse.read(DIM_PRODUCT)
        )
        append_batch(
            warehouse,
            LIVE_PROFIT_LINES,
            new_lines.to(LINE_LOG_SCHEMA).hint("rebalance"),
            batch_id,
        )

        history = scratch.checkpoint(
            warehouse.rows_for(LIVE_PROFIT_LINES, batch_df, "order_id")
        )
        version = col("changed_at")
        is_prior_batch = col("batch_id") < batch_id
        latest_versions = history.groupBy("order_id").agg(
            F.max(version).alias("now"),
            F.max(when(is_prior_batch, version)).alias("before"),
        )
        is_current = version.eqNullSafe(col("now"))
        was_current = is_prior_batch & version.eqNullSafe(col("before"))
        sign = is_current.cast("int") - was_current.cast("int")
        _apply_line_deltas(
            warehouse,
            lookup_join(history, latest_versions, "order_id").withColumn("sign", sign),
            batch_id,
        )

    return StreamJob(
        "live_profit",
        warehouse,
        deduplicate_updates(updates.filter(col("order_id").isNotNull())),
        process_batch,
    )


def read_current_totals(warehouse: Warehouse) -> DataFrame:
    """Return the line count and total profit per year and category, excluding empty groups."""
    total_profit = when(col("profit_count") > 0, round_money(col("profit"))).alias(
        "total_profit"
    )
    return (
        warehouse.read(LIVE_PROFIT)
        .filter(col("line_count") > 0)
        .select(*GROUP, "line_count", total_profit)
    )


def _apply_line_deltas(warehouse: Warehouse, lines: DataFrame, batch_id: int) -> None:
    """Add lines with ``sign`` 1 to the totals and retract those with ``sign`` -1. Totals are stored unrounded."""
    sign = col("sign")
    deltas = lines.select(
        *GROUP,
        sign.alias("line_count"),
        when(col("profit").isNotNull(), sign).alias("profit_count"),
        (sign * exact("profit")).alias("profit"),
    )
    add_to_totals(warehouse, LIVE_PROFIT, list(GROUP), deltas, batch_id)
