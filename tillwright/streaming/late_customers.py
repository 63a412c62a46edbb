"""Match order lines of unknown customers with late-arriving customer records from a second stream.

A line matches its customer's earliest valid record if that record arrived before the line or at most a week
after it. The feeds can be out of order and lag each other without bound, which Spark's stream-stream join cannot
express. Instead, the lines and each customer's earliest record are persisted, and matches are recomputed when a
first or an earlier record arrives. Each micro-batch reads and writes only the rows of the customers it contains.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from tillwright import scratch
from tillwright.incremental.customers import get_valid_updates
from tillwright.operators.joins import lookup_join, anti_join
from tillwright.operators.keys import first_per_key
from tillwright.sources.schemas import LONG, STRING, TIMESTAMP, build_schema
from tillwright.streaming.jobs import StreamJob
from tillwright.warehouse.amendments import ChangeSet
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import DIM_CUSTOMER, Table

MAX_CUSTOMER_WAIT = timedelta(hours=168)

CUSTOMER_KEY = "customer_id"
ORDER_LINE_FIELDS = {"update_id": LONG, "order_id": STRING, CUSTOMER_KEY: STRING}
CUSTOMER_RECORD_FIELDS = {"customer_update_id": LONG, "customer_name": STRING}
UNKNOWN_CUSTOMER_LINES = Table(
    "silver",
    "unknown_buyer_lines",
    build_schema(ORDER_LINE_FIELDS, {"received_at": TIMESTAMP}),
    key=(CUSTOMER_KEY, "update_id"),
)
FIRST_CUSTOMER_RECORDS = Table(
    "silver",
    "first_customer_record",
    build_schema(
        {CUSTOMER_KEY: STRING}, CUSTOMER_RECORD_FIELDS, {"recorded_at": TIMESTAMP}
    ),
    key=(CUSTOMER_KEY,),
)
LATE_CUSTOMER_MATCHES = Table(
    "silver",
    "late_customer_match",
    build_schema(ORDER_LINE_FIELDS, CUSTOMER_RECORD_FIELDS, {"wait_seconds": LONG}),
    key=("update_id",),
)


def match_late_customers(
    warehouse: Warehouse, order_updates: DataFrame, customer_updates: DataFrame
) -> StreamJob:
    """Build a job that maintains each line's customer match. :func:`flush_pending_lines` emits unmatched lines."""
    order_lines = order_updates.filter(col(CUSTOMER_KEY).isNotNull()).select(
        *UNKNOWN_CUSTOMER_LINES.columns
    )
    customer_records = get_valid_updates(customer_updates).selectExpr(
        CUSTOMER_KEY,
        "update_id AS customer_update_id",
        "customer_name",
        "received_at AS recorded_at",
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        unknown_customer_rows = scratch.checkpoint(
            anti_join(
                batch_df,
                warehouse.rows_for(DIM_CUSTOMER, batch_df, CUSTOMER_KEY),
                CUSTOMER_KEY,
            )
        )
        new_records = unknown_customer_rows.filter("recorded_at IS NOT NULL").select(
            *FIRST_CUSTOMER_RECORDS.columns
        )
        new_lines = (
            unknown_customer_rows.filter("recorded_at IS NULL")
            .select(*UNKNOWN_CUSTOMER_LINES.columns)
            .distinct()
        )

        candidate_records = warehouse.rows_for(
            FIRST_CUSTOMER_RECORDS, unknown_customer_rows, CUSTOMER_KEY
        ).union(new_records)
        first_records = scratch.checkpoint(
            first_per_key(
                candidate_records,
                CUSTOMER_KEY,
                ["recorded_at", *CUSTOMER_RECORD_FIELDS],
            )
        )
        affected_lines = (
            warehouse.rows_for(UNKNOWN_CUSTOMER_LINES, new_records, CUSTOMER_KEY)
            .union(new_lines)
            .distinct()
        )
        is_within_max_wait = col("recorded_at") <= col("received_at") + lit(
            MAX_CUSTOMER_WAIT
        )
        wait_seconds = greatest(
            (col("recorded_at") - col("received_at")).cast("long"), lit(0)
        )
        matches = (
            lookup_join(affected_lines, first_records, CUSTOMER_KEY, "inner")
            .filter(is_within_max_wait)
            .withColumn("wait_seconds", wait_seconds)
        )
        warehouse.amend(
            ChangeSet(UNKNOWN_CUSTOMER_LINES, new_lines),
            ChangeSet(FIRST_CUSTOMER_RECORDS, first_records),
            ChangeSet(LATE_CUSTOMER_MATCHES, matches),
        )

    return StreamJob(
        "late_customers",
        warehouse,
        order_lines.unionByName(customer_records, allowMissingColumns=True),
        process_batch,
    )


def flush_pending_lines(warehouse: Warehouse) -> None:
    """Emit all pending lines as unmatched. They can still be matched later if the feeds continue."""
    pending_lines = anti_join(
        warehouse.read_or_empty(UNKNOWN_CUSTOMER_LINES),
        warehouse.read_or_empty(LATE_CUSTOMER_MATCHES),
        "update_id",
    )
    warehouse.amend(
        ChangeSet(LATE_CUSTOMER_MATCHES, pending_lines.to(LATE_CUSTOMER_MATCHES.schema))
    )
