"""The common intermediate representation for parsed files of every format.

A file yields any number of chunks (see :func:`piece_schema`), so a large file can span many rows and tasks:

``file_name``
    The file that the chunk came from.
``headers``
    The column names found in the file. A readable file has at least one chunk with non-null headers.
``row_count``
    A count of data rows, computed without applying the declared schema. A file's counts sum to its total row count.
``records``
    A subset of the file's rows, with the declared schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructType

from tillwright.sources.schemas import LONG, STRING, build_schema

Reader = DataFrameReader | DataStreamReader


@dataclass(frozen=True)
class SourceFiles:
    """A source's files, either pre-listed by :func:`read_binary_files` or via a ``reader`` that re-lists ``folder``."""

    whole: DataFrame
    reader: DataFrameReader
    folder: str


def piece_schema(record_schema: StructType) -> StructType:
    """Return the schema of chunks whose data rows follow ``record_schema``."""
    return build_schema(
        {
            "file_name": STRING,
            "headers": ArrayType(STRING),
            "row_count": LONG,
            "records": ArrayType(record_schema),
        }
    )


def file_name(uri_col: str = "_metadata.file_path") -> Column:
    """Extract the decoded file name from the percent-encoded URI in ``uri_col``."""
    return url_decode(
        replace(substring_index(uri_col, "/", -1), lit("+"), lit("%2B"))
    ).alias("file_name")


def extension(path_col: str) -> Column:
    """Extract the alphabetic extension, in lowercase, from the file name or URI in ``path_col``."""
    return lower(regexp_extract(path_col, r"\.([A-Za-z]+)\z", 1)).alias("extension")


def read_binary_files(reader: Reader, input_dir: str) -> DataFrame:
    """Read the ``file_name``, ``extension``, ``size`` and binary ``content`` of each non-empty file.

    Filters on the first three columns are evaluated against the file listing, without opening any files.
    """
    schema_ddl = "path string, modificationTime timestamp, length long, content binary"
    files_df = reader.load(input_dir, format="binaryFile", schema=schema_ddl)
    metadata_cols = (
        file_name(),
        extension("_metadata.file_name"),
        col("_metadata.file_size").alias("size"),
    )
    return files_df.select(*metadata_cols, "path", "modificationTime", "content")
