"""Ingest JSON order files into ``bronze.orders`` as they land, processing each file exactly once."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwright import scratch
from tillwright.plans.tasks import rejected_files_table
from tillwright.session import read_small_files
from tillwright.sources import json_documents, landing
from tillwright.sources.pieces import piece_schema, read_binary_files
from tillwright.streaming.jobs import (
    BATCH_ID_SCHEMA,
    StreamJob,
    append_batch,
    with_batch_id,
)
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import BRONZE_ORDERS, PROVENANCE_SCHEMA

STREAMED_ORDERS = replace(
    BRONZE_ORDERS.plus(PROVENANCE_SCHEMA, BATCH_ID_SCHEMA), partition_by=("batch_id",)
)
REJECTED_ORDER_FILES = rejected_files_table(landing.ORDERS)


def ingest_order_files(
    warehouse: Warehouse, folder: str, files_per_batch: int = 10_000
) -> StreamJob:
    """Build a job that appends the rows of valid files and records rejected files.

    A new stream reads the whole folder, so its first batch overwrites the table. From then on the stream
    must be the table's only writer, and fails if a refresh has overwritten it.
    """
    spark = warehouse.spark
    schema = landing.ORDERS.schema

    def process_batch(file_summaries: DataFrame, batch_id: int) -> None:
        warehouse.add_once(
            REJECTED_ORDER_FILES, _find_rejected_files(file_summaries), "file_name"
        )
        # At most ``files_per_batch`` file names are collected to the driver.
        valid_files = (
            landing.validate_files(file_summaries, landing.ORDERS)
            .filter("passed")
            .select("file_name")
            .collect()
        )
        paths = [f"{folder}/{_escape_glob(name)}" for (name,) in valid_files]
        records = read_small_files(
            spark, lambda session: json_documents.records(session.read, paths, schema)
        )
        rows = landing.data_rows(records)
        if batch_id == 0:
            warehouse.replace(STREAMED_ORDERS, with_batch_id(rows, batch_id))
        else:
            append_batch(warehouse, STREAMED_ORDERS, rows, batch_id)

    def read_file_summaries(session: SparkSession) -> DataFrame:
        # Uploads keep their original modification times, so raise maxFileAge to avoid skipping files as too old.
        reader = session.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return json_documents.summarize_documents(
            read_binary_files(landing.ORDERS.restrict(reader), folder), schema
        )

    return StreamJob(
        "order_files",
        warehouse,
        read_small_files(spark, read_file_summaries),
        process_batch,
    )


def reject_empty_files(warehouse: Warehouse, folder: str) -> None:
    """Record zero-byte files as rejected, since the streaming file source skips them."""
    spark = warehouse.spark
    all_files = landing.list_files(spark, folder, landing.ORDERS)
    non_empty_files = read_binary_files(
        landing.ORDERS.restrict(spark.read), folder
    ).select("file_name")
    empty_files = all_files.join(non_empty_files, "file_name", "left_anti").to(
        piece_schema(landing.ORDERS.schema)
    )
    warehouse.add_once(
        REJECTED_ORDER_FILES,
        scratch.checkpoint(_find_rejected_files(empty_files)),
        "file_name",
    )


def _find_rejected_files(file_summaries: DataFrame) -> DataFrame:
    return (
        landing.validate_files(file_summaries, landing.ORDERS)
        .filter(~col("passed"))
        .select(*REJECTED_ORDER_FILES.columns)
    )


def _escape_glob(name: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)
