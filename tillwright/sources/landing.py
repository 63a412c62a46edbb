"""Discover each source's files in the landing directory and validate them before loading."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    bit_xor,
    bool_or,
    col,
    count,
    get,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract,
    sha2,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillwright import filesystem, scratch
from tillwright.functions.text import snake_case_of
from tillwright.operators.joins import lookup_join, anti_join
from tillwright.session import read_small_files
from tillwright.sources import schemas
from tillwright.sources.csv_files import read_csv
from tillwright.sources.json_documents import read_json
from tillwright.sources.pieces import (
    SourceFiles,
    Reader,
    extension,
    file_name,
    read_binary_files,
)
from tillwright.sources.workbooks import read_workbooks


@dataclass(frozen=True)
class Source:
    """A type of landed file, identified by its extension.

    If ``probed_apart`` is set, validation and row parsing are separate passes, and Spark runs only the one needed.
    """

    name: str
    extension: str
    schema: StructType
    required: tuple[str, ...]
    needs_rows: bool
    read: Callable[[SourceFiles, StructType], DataFrame]
    probed_apart: bool = False

    def restrict(self, reader: Reader) -> Reader:
        """Restrict a reader to this source's files, matching the extension case-insensitively."""
        extension_glob = "".join(
            f"[{letter}{letter.upper()}]" for letter in self.extension
        )
        return reader.option("pathGlobFilter", f"*.{extension_glob}")


ORDERS = Source(
    "orders",
    "json",
    schemas.ORDER_SOURCE_SCHEMA,
    schemas.ORDER_REQUIRED_COLUMNS,
    True,
    read_json,
    probed_apart=True,
)
CUSTOMERS = Source(
    "customers",
    "xlsx",
    schemas.CUSTOMER_SOURCE_SCHEMA,
    schemas.CUSTOMER_REQUIRED_COLUMNS,
    False,
    read_workbooks,
)
PRODUCTS = Source(
    "products",
    "csv",
    schemas.PRODUCT_SOURCE_SCHEMA,
    schemas.PRODUCT_REQUIRED_COLUMNS,
    True,
    read_csv,
)
SOURCES = (ORDERS, CUSTOMERS, PRODUCTS)


@dataclass(frozen=True)
class FileListing:
    """A directory's binary files, shared by readers because listing is single-threaded and leaves the cluster idle."""

    folder: str
    files: DataFrame


def list_folder(spark: SparkSession, landing_dir: str) -> FileListing:
    """List the files of all sources without opening them."""
    return FileListing(
        landing_dir,
        read_small_files(
            spark, lambda session: read_binary_files(session.read, landing_dir)
        ),
    )


def list_files(spark: SparkSession, landing_dir: str, source: Source) -> DataFrame:
    """Return the ``file_name`` of each of a source's files, including empty ones, from Spark's file listing."""
    return filesystem.list_file_uris(
        source.restrict(spark.read).text(landing_dir)
    ).select(file_name("uri"))


def scan(
    spark: SparkSession, landing_dir: str | FileListing, source: Source
) -> DataFrame:
    """Read a source's files into chunks, with at least one chunk per file.

    Spark's readers skip zero-byte files, so the result is unioned with the file listing.
    """
    listing = (
        list_folder(spark, landing_dir) if isinstance(landing_dir, str) else landing_dir
    )
    files_df = listing.files.filter(col("extension") == source.extension)
    chunks_df = read_small_files(
        spark,
        lambda session: source.read(
            SourceFiles(files_df, source.restrict(session.read), listing.folder),
            source.schema,
        ),
    )
    uris_df = filesystem.list_file_uris(listing.files).filter(
        extension("uri") == source.extension
    )
    return chunks_df.unionByName(
        uris_df.select(file_name("uri")), allowMissingColumns=True
    )


def fingerprint(listing: FileListing) -> str:
    """Return a fingerprint that changes when a non-empty file in the directory is added, removed or modified."""
    files_df = listing.files
    file_count, digest = files_df.agg(
        count("*"), bit_xor(xxhash64("path", "size", "modificationTime"))
    ).first()
    return f"{filesystem.qualify_path(files_df.sparkSession, listing.folder)} with {file_count} files, listing {digest}"


def file_id() -> Column:
    """Extract the upload ID from a file name's numeric prefix, as in ``17.json``, or null if there is none."""
    return regexp_extract("file_name", r"\A-?\d+", 0).try_cast("long").alias("file_id")


def validate_files(chunks_df: DataFrame, source: Source) -> DataFrame:
    """Return one validation result per file, checking readability, required columns and row count."""
    metadata_df = chunks_df.filter("row_count IS NOT NULL OR records IS NULL")
    files_df = metadata_df.groupBy("file_name").agg(
        F.max("headers").alias("headers"), F.sum("row_count").alias("rows")
    )
    is_readable = col("headers").isNotNull()
    missing_columns = array_join(
        array_except(lit(sorted(source.required)), "headers"), ","
    )
    row_count = zeroifnull("rows")
    return files_df.select(
        lit(source.name).alias("source"),
        file_id(),
        "file_name",
        is_readable.alias("readable"),
        when(is_readable, row_count).alias("row_count"),
        missing_columns.alias("missing_columns"),
        (
            is_readable
            & (missing_columns == "")
            & (row_count >= int(source.needs_rows))
        ).alias("passed"),
        "headers",
    )


def accepted_rows(chunks_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the :func:`data_rows` of all files except those in ``rejected_df``."""
    return data_rows(
        anti_join(chunks_df.filter("records IS NOT NULL"), rejected_df, "file_name")
    )


def data_rows(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into rows with the file ID and file name, followed by the source's columns."""
    return chunks_df.select(file_id(), "file_name", "records").select(
        "file_id", "file_name", inline("records")
    )


def find_duplicate_uploads(uploads_df: DataFrame) -> DataFrame:
    """Find uploads with the same ``source`` and ``body`` as an earlier one. Both are ingested, duplicating rows."""
    body = col("body").cast("binary")
    size_and_digest = length(body).cast("long").alias("byte_count"), sha2(
        body, 256
    ).alias("digest")
    files_df = scratch.checkpoint(
        uploads_df.select("source", "file_id", *size_and_digest).filter(
            "byte_count > 0"
        )
    )
    originals_df = files_df.groupBy("source", "digest").agg(
        F.min("file_id").alias("first_file_id")
    )
    duplicates_df = lookup_join(files_df, originals_df, ["source", "digest"]).filter(
        "file_id != first_file_id"
    )
    return duplicates_df.select("source", "file_id", "first_file_id", "byte_count")


def header_mapping(validation_df: DataFrame) -> DataFrame:
    """Return each header found in readable files, with its normalized column name and file count.

    ``clashes`` flags headers that normalize to the same column name as another header in the same file.
    """
    files_df = validation_df.select(
        "source", array_distinct("headers").alias("headers")
    )
    headers_df = files_df.withColumn(
        "names", transform("headers", snake_case_of)
    ).select("source", "names", posexplode("headers").alias("position", "header"))
    mapping_df = headers_df.withColumn("column_name", get("names", "position"))
    variant_count = size(F.filter("names", lambda name: name == col("column_name")))
    return mapping_df.groupBy("source", "header", "column_name").agg(
        count("*").alias("file_count"), bool_or(variant_count > 1).alias("clashes")
    )
