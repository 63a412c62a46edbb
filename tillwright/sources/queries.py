"""Data quality queries for the archived uploads in a data directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillwright.sources import landing
from tillwright.sources.archive import ARCHIVES, restore_landing_folder
from tillwright.sources.extracts import read_extract


def landing_file_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded file is readable, has rows and has the required columns."""
    return _validate_landing_files(spark, data_dir).drop("file_name", "headers")


def source_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: every header in the uploaded files, its normalized column name, and name collisions."""
    return landing.header_mapping(_validate_landing_files(spark, data_dir))


def resent_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate uploads, whose rows are counted more than once."""
    archive_dfs = [
        read_extract(spark, data_dir, table).selectExpr(
            f"'{source}' AS source", "file_id", "binary(body) AS body"
        )
        for source, table in ARCHIVES.items()
    ]
    return landing.find_duplicate_uploads(reduce(DataFrame.union, archive_dfs))


def _validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    landing_dir = restore_landing_folder(spark, data_dir, *landing.SOURCES)
    validation_dfs = [
        landing.validate_files(landing.scan(spark, landing_dir, src), src)
        for src in landing.SOURCES
    ]
    return reduce(DataFrame.unionByName, validation_dfs)
