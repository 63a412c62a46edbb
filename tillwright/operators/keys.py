"""Duplicate key detection and deduplication.

Uses aggregations instead of window functions, so hot keys are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, struct

from tillwright.operators import sieve
from tillwright.operators.columns import quoted
from tillwright.operators.joins import Keys, key_list, semi_join, anti_join
from tillwright.operators.sizes import is_small, is_materialized


def nulls_last(*columns: str) -> Column:
    """Build a composite sort key that orders by ``columns`` ascending, with nulls last."""
    fields = ", ".join(f"{quoted(name)} IS NULL, {quoted(name)}" for name in columns)
    return F.expr(f"struct({fields})")


def first_per_key(
    rows: DataFrame, on: Keys, order_by: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Return the first row by ``order_by`` for each key, including null, with aggregates over the key's rows."""
    return _pick_per_key(rows, key_list(on), min_by, order_by, measures)


def last_per_key(
    rows: DataFrame, on: Keys, order_by: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Return the last row by ``order_by`` for each key, including null, with aggregates over the key's rows."""
    return _pick_per_key(rows, key_list(on), max_by, order_by, measures)


def _pick_per_key(
    rows: DataFrame,
    keys: list[str],
    agg_func: Callable[[Column, Column], Column],
    order_by: Sequence[Column | str],
    measures: dict[str, Column],
) -> DataFrame:
    non_key_cols = [name for name in rows.columns if name not in keys]
    selected_row = agg_func(
        F.expr(f"struct({', '.join(map(quoted, non_key_cols))})"), struct(*order_by)
    )
    aggregates = [expr.alias(name) for name, expr in measures.items()]
    select_exprs = [
        quoted(name) if name in keys else f"_row.{quoted(name)}"
        for name in rows.columns
    ]
    return (
        rows.groupBy(*keys)
        .agg(selected_row.alias("_row"), *aggregates)
        .selectExpr(*select_exprs, *measures)
    )


def should_prefilter(source_df: DataFrame) -> bool:
    """Return whether rescanning ``source_df`` to split off rows with unique keys is cheaper than shuffling them."""
    return is_materialized(source_df) and not is_small(source_df)


def deduplicate_with(
    rows: DataFrame, on: Keys, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per key, applying ``deduplicate`` only to rows whose key may be duplicated."""
    candidates_df, unique_df = sieve.split_duplicate_candidates(rows, key_list(on))
    return deduplicate(candidates_df).unionByName(unique_df)


def find_duplicate_keys(rows: DataFrame, on: Keys) -> DataFrame:
    """Return the keys that occur more than once, including null, with their ``row_count``."""
    return (
        rows.groupBy(*key_list(on))
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def rows_with_duplicate_key(rows: DataFrame, on: Keys) -> DataFrame:
    """Return all rows whose key is non-null and occurs more than once."""
    return semi_join(rows, find_duplicate_keys(rows, on), on)


def rows_with_unique_key(rows: DataFrame, on: Keys) -> DataFrame:
    """Return all rows whose key is unique or null."""
    return anti_join(rows, find_duplicate_keys(rows, on), on)
