"""The customer dimension: one cleaned row per customer ID. Rows without a name are quarantined."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwright.functions.text import (
    normalize_key,
    clean_name,
    clean_phone,
    flatten_lines,
)
from tillwright.operators.columns import (
    snake_case_columns,
    split_blank,
    trim_text_columns,
)
from tillwright.operators.keys import (
    first_per_key,
    should_prefilter,
    nulls_last,
    deduplicate_with,
)
from tillwright.warehouse.tables import DIM_CUSTOMER

COLUMNS = DIM_CUSTOMER.columns
ATTRIBUTES = COLUMNS[1:]


def normalize(customers: DataFrame) -> DataFrame:
    """Rename columns to snake_case, trim strings, uppercase the ID and flatten multiline addresses."""
    return trim_text_columns(snake_case_columns(customers)).withColumns(
        {
            "customer_id": normalize_key(col("customer_id")),
            "address": flatten_lines(col("address")),
        }
    )


def repair(normalized_df: DataFrame) -> DataFrame:
    """Clean customer names and discard invalid phone numbers."""
    return normalized_df.withColumns(
        {
            "customer_name": clean_name(col("customer_name")),
            "phone": clean_phone(col("phone")),
        }
    )


def clean_rows(customers: DataFrame) -> DataFrame:
    """Clean and return the rows that have a name, preserving duplicates and extra columns."""
    valid_df, _ = split_blank(normalize(customers), "customer_name")
    return repair(valid_df)


def dimension(customers: DataFrame) -> DataFrame:
    """Clean and deduplicate customers by ID, keeping the row that sorts first regardless of input order."""
    cleaned_df = clean_rows(customers).select(*COLUMNS)
    deduplicate = partial(
        first_per_key, on="customer_id", order_by=[nulls_last(*ATTRIBUTES)]
    )
    return (
        deduplicate_with(cleaned_df, "customer_id", deduplicate)
        if should_prefilter(customers)
        else deduplicate(cleaned_df)
    )


def quarantine(customers: DataFrame) -> DataFrame:
    """Return the rows without a name, leaving their phone numbers uncleaned."""
    _, missing_name_df = split_blank(normalize(customers), "customer_name")
    return missing_name_df.select(*COLUMNS)
