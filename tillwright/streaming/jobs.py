"""Shared streaming infrastructure: checkpointing and idempotent sinks.

On restart, Spark replays the micro-batch that was in progress when the query stopped. Every job must
therefore process its batches idempotently.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, spark_partition_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwright import scratch
from tillwright.session import create_literal_df, settings_changed
from tillwright.sources.schemas import LONG, build_schema
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import Table

BATCH_ID_SCHEMA = build_schema({"batch_id": LONG})
BOOTSTRAP_BATCH_ID = -1
THINNING_SPAN = "6 hours"

# Deduplication state retains every update ID and would outgrow the heap, so use the disk-backed RocksDB
# state store unless the session overrides it.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job emits output when state expires, so eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame (``rows``) and the callback that applies each micro-batch to the warehouse.

    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first run.
    """

    name: str
    warehouse: Warehouse
    rows: DataFrame
    apply: Callable[[DataFrame, int], None]
    state_partitions: int | None = None

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self._start(availableNow=True).awaitTermination()

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Resume from the checkpoint and run in the background with trigger interval ``every``."""
        return self._start(processingTime=every)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        spark = self.rows.sparkSession
        conf = {
            key: spark.conf.get(key, default)
            for key, default in STATE_STORE_DEFAULTS.items()
        }
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        writer = (
            self.rows.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(self._handle)
        )
        # A streaming query copies the session config when it starts.
        with _query_start_lock, settings_changed(spark, conf):
            return writer.start(
                checkpointLocation=f"{self.warehouse.root}/streams/{self.name}"
            )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Checkpointing evaluates the batch, and so updates streaming state, exactly once. The union
        # rebinds it to the warehouse's session, because AQE is disabled in the streaming session.
        checkpointed = scratch.checkpoint(batch_df)
        self.apply(
            create_literal_df(self.warehouse.spark, [], batch_df.schema).union(
                checkpointed
            ),
            batch_id,
        )


def read_feed(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a streaming DataFrame."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``update_id``. Redeliveries can be arbitrarily late, so IDs stay in state indefinitely.

    To limit skew, a first pass salted with the input partition ID spreads heavily duplicated updates across
    tasks before the global pass. Its state expires on a processing-time watermark, so no row is dropped as late.
    """
    salted = updates.withColumns(
        {"_salt": spark_partition_id(), "_processed_at": current_timestamp()}
    )
    partially_deduplicated = salted.withWatermark(
        "_processed_at", THINNING_SPAN
    ).dropDuplicatesWithinWatermark(["update_id", "_salt"])
    return partially_deduplicated.select(*updates.columns).dropDuplicates(["update_id"])


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column to ``rows``."""
    return rows.withColumn("batch_id", lit(batch_id).cast(LONG))


def append_batch(
    warehouse: Warehouse, table: Table, rows: DataFrame, batch_id: int
) -> None:
    """Append rows to a table partitioned by ``batch_id``. A replayed batch overwrites its own partitions."""
    warehouse.replace_partitions(table, with_batch_id(rows, batch_id))


def add_to_totals(
    warehouse: Warehouse,
    table: Table,
    keys: Sequence[str],
    deltas: DataFrame,
    batch_id: int,
) -> None:
    """Add ``deltas`` to a table's running totals per key, skipping batches that have already been applied."""
    existing_totals = warehouse.read_or_empty(table)
    if existing_totals.filter(col("batch_id") >= batch_id).isEmpty():
        sum_exprs = [
            F.sum(name).alias(name) for name in deltas.columns if name not in keys
        ]
        totals = (
            existing_totals.drop("batch_id")
            .unionByName(deltas)
            .groupBy(*keys)
            .agg(*sum_exprs)
        )
        warehouse.replace(table, with_batch_id(totals, batch_id).to(table.schema))
