"""SparkSession creation and session-level utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Defaults for every session. A value passed to spark-submit takes precedence.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Normalize JSON objects and arrays read into string columns, so values do not depend on indentation.
    "spark.sql.json.enableExactStringParsing": "false",
}

# Settings that can only be applied at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# When sorted or grouped in memory, rows take roughly 10-20 times their size in Parquet.
PORTION_BYTES = 16 << 20


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session on the cluster specified by spark-submit, or return the active session."""
    builder = SparkSession.builder.appName("tillwright")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": str(cores),
        # Local files are cheap to open and to list.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }
    return get_or_create_session({**local_settings, **(settings or {})})


@contextmanager
def settings_changed(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_small_files(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Build a batch or streaming DataFrame with ``read``, packing many small files into each listing and scan task.

    By default, Spark assumes a 4 MB open cost per file and lists each explicit path in a separate task. A scan uses
    both settings from the session that created it, so ``read`` gets a copy of the session and no other job is affected.
    """
    read_session = spark.newSession()
    small_file_settings = {
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    for key, value in (small_file_settings | spark.conf.getAll).items():
        # File system settings, such as credentials, do not start with "spark.".
        if read_session.conf.isModifiable(key) or not key.startswith("spark."):
            read_session.conf.set(key, value)
    view_name = f"files_{uuid4().hex}"
    read(read_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def read_with_bounded_partitions(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Like :func:`read_small_files`, but cap the input partition size so tasks can sort or group without spilling."""
    max_partition_bytes = min(PORTION_BYTES, spark._jconf.filesMaxPartitionBytes())

    def read_with_limit(read_session: SparkSession) -> DataFrame:
        read_session.conf.set(
            "spark.sql.files.maxPartitionBytes", str(max_partition_bytes)
        )
        return read(read_session)

    return read_small_files(spark, read_with_limit)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python tuples. It has known size statistics and needs no Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    If an action raises, the others still finish before the exception propagates.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
