"""Bronze-layer order updates: line-level upserts and quality-gated daily loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, count_if, to_date, when
from pyspark.sql.types import BooleanType

from tillwright import scratch
from tillwright.model.orders import parse_order_lines
from tillwright.operators.columns import snake_case_columns
from tillwright.operators.ranking import running_total
from tillwright.operators.upserts import UpsertResult, upsert
from tillwright.quality.suites import LINE_VIOLATIONS, has_any_violation
from tillwright.session import run_concurrently
from tillwright.sources.schemas import (
    LONG,
    ORDER_UPDATE_SCHEMA,
    snake_case_schema,
    build_schema,
)
from tillwright.warehouse.amendments import ChangeSet
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import (
    BRONZE_ORDERS,
    DATE,
    PROVENANCE_SCHEMA,
    VERSION_SCHEMA,
    Table,
)

LINE_KEY = ("order_id", "row_id")

LINES = BRONZE_ORDERS.plus(PROVENANCE_SCHEMA, VERSION_SCHEMA)
UPDATE_QUARANTINE = Table("bronze", "order_updates_quarantine", ORDER_UPDATE_SCHEMA)

DAILY_LOAD_SCHEMA = build_schema(ORDER_UPDATE_SCHEMA, {"load_date": DATE})
PUBLISHED_LOADS = Table(
    "silver", "order_loads", DAILY_LOAD_SCHEMA, partition_by=("load_date",)
)
FAILED_LOADS = Table(
    "silver", "order_loads_quarantine", DAILY_LOAD_SCHEMA, partition_by=("load_date",)
)
LOAD_VALIDATION_RESULTS = Table(
    "ops",
    "order_load_verdicts",
    build_schema(
        {
            "load_date": DATE,
            "line_count": LONG,
            "bad_lines": LONG,
            "published": BooleanType(),
        }
    ),
)


def upsert_order_lines(warehouse: Warehouse, updates: DataFrame) -> UpsertResult:
    """Upsert a batch into ``bronze.orders`` by order id and row id, for feeds that never delete a line.

    Updates with an incomplete key are quarantined. Batches may be replayed or arrive out of order. Only
    orders in the batch are read and included in the result, and only changed lines are written.
    """
    has_null_key = col("order_id").isNull() | col("row_id").isNull()
    existing = warehouse.rows_for(
        LINES, updates.select(col("order_id").alias("Order ID")), "Order ID"
    )
    result = upsert(
        snake_case_columns(existing), updates.filter(~has_null_key), LINE_KEY
    )
    changed_lines = LINES.conform(result.changes.to(snake_case_schema(LINES.schema)))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.amend(ChangeSet(LINES, changed_lines)),
        lambda: warehouse.add_once(
            UPDATE_QUARANTINE,
            updates.filter(has_null_key).dropDuplicates(["update_id"]),
        ),
    )
    return result


def publish_daily_loads(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Publish each day's updates if all are valid, otherwise quarantine the whole day. Return a per-day report.

    ``updates`` must contain complete days by ``received_at``. Each day is a partition in one of the two tables,
    so a rerun overwrites it, or moves it if its validation result has changed. Validation results are
    persisted, and the ``published_lines`` running total includes days from earlier calls.
    """
    lines = scratch.checkpoint(
        updates.dropDuplicates(["update_id"]).withColumn(
            "load_date", to_date("received_at")
        )
    )
    daily_counts = (
        parse_order_lines(lines)
        .groupBy("load_date")
        .agg(
            count("*").alias("line_count"),
            count_if(has_any_violation(LINE_VIOLATIONS)).alias("bad_lines"),
        )
    )
    results, days = scratch.checkpoint_and_measure(
        daily_counts.withColumn("published", col("bad_lines") == 0),
        sound=collect_set(when(col("published"), col("load_date"))),
        failed=collect_set(when(~col("published"), col("load_date"))),
    )
    # Clear a day's partition in one table before writing it to the other, so that it is never in both.
    warehouse.empty_partitions(PUBLISHED_LOADS, days["failed"])
    warehouse.empty_partitions(FAILED_LOADS, days["sound"])
    is_valid = col("load_date").isin(days["sound"])
    in_batch = col("load_date").isin(days["sound"] + days["failed"])
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_partitions(
            PUBLISHED_LOADS, lines.filter(is_valid).hint("rebalance", "load_date")
        ),
        lambda: warehouse.replace_partitions(
            FAILED_LOADS, lines.filter(~is_valid).hint("rebalance", "load_date")
        ),
    )
    history = warehouse.replace(
        LOAD_VALIDATION_RESULTS,
        warehouse.read_or_empty(LOAD_VALIDATION_RESULTS)
        .filter(~in_batch)
        .union(results),
    )
    published_lines = when(col("published"), col("line_count")).otherwise(0)
    report = running_total(history, ["load_date"], published_lines).filter(in_batch)
    return report.select(*results.columns, col("running").alias("published_lines"))
