"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a small folder, or an empty list if it does not exist."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    fs, path = _resolve(spark, pattern)
    return len(fs.globStatus(path)) > 0


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, path = _resolve(spark, folder)
    return fs.getContentSummary(path).getLength()


def touch(spark: SparkSession, location: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    fs, path = _resolve(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    touch(spark, location, text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def list_file_uris(rows: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of ``rows``, including empty files. The list stays in the JVM."""
    spark = rows.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        rows._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        uris, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")


def make_temp_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    folder = f"{parent}/{purpose}-{uuid4().hex}"
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


@contextmanager
def transient_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` that is deleted when the context exits."""
    folder = make_temp_folder(spark, parent, purpose)
    try:
        yield folder
    finally:
        fs, path = _resolve(spark, folder)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
