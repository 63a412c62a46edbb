"""Restore archived uploads, stored as one file per table row, to a landing directory."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwright import filesystem, scratch
from tillwright.session import run_concurrently
from tillwright.sources.extracts import read_extract
from tillwright.sources.landing import Source

ARCHIVES = {
    "orders": "order_files",
    "customers": "customer_workbooks",
    "products": "product_files",
}


def restore(uploads: DataFrame, folder: str, source: Source) -> None:
    """Write each upload's ``body``, byte for byte, to ``<folder>/<file_id>.<extension>`` from the executors.

    Each file is written to a temporary path and renamed once complete, so failed or retried tasks are safe. Spark
    has no binary file writer, so ``folder`` must be on a file system that pyarrow can access, such as HDFS or S3.
    """
    qualified_path = filesystem.qualify_path(uploads.sparkSession, folder)
    uri = quote(re.sub(r"\As3[an]:", "s3:", qualified_path), safe="/:@")
    extension = source.extension

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, output_dir = FileSystem.from_uri(uri)
        fs.create_dir(output_dir)
        temp_path = f"{output_dir}/.attempt-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for file_id, body in zip(batch["file_id"], batch["body"], strict=True):
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                fs.move(temp_path, f"{output_dir}/{file_id.as_py()}.{extension}")
            yield batch.select(["file_id"])

    contents_df = uploads.select("file_id", col("body").cast("binary"))
    contents_df.mapInArrow(write_files, "file_id long").write.format("noop").mode(
        "append"
    ).save()


def restore_landing_folder(spark: SparkSession, data_dir: str, *sources: Source) -> str:
    """Restore the archived uploads of ``sources`` to a new scratch directory and return its path."""
    landing_dir = scratch.create_temp_dir(spark, "landing")
    run_concurrently(
        spark,
        *(
            partial(
                restore,
                read_extract(spark, data_dir, ARCHIVES[src.name]),
                landing_dir,
                src,
            )
            for src in sources
        ),
    )
    return landing_dir
