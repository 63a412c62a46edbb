"""Merge-on-read change sets for a few keys of a large table, stored alongside it until its next rewrite.

A change set holds all current rows for its keys, plus a tombstone for each deleted key.
Change sets have sequence numbers, and the latest one containing a key takes precedence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, struct
from pyspark.sql.types import BooleanType, StructType

from tillwright.operators import sieve
from tillwright.operators.columns import quoted
from tillwright.sources.schemas import build_schema
from tillwright.warehouse.tables import INT, Table

NUMBER, REMOVED = "amendment", "is_removed"


@dataclass(frozen=True)
class ChangeSet:
    """Upserts and deletes: ``rows`` replace all stored rows for their keys; keys only in ``withdrawn`` are deleted."""

    table: Table
    rows: DataFrame
    withdrawn: DataFrame | None = None

    def content(self) -> DataFrame:
        """Return the upserted rows and tombstones to write to the change log."""
        upserts = self.rows.select(
            *map(quoted, self.table.columns), lit(False).alias(REMOVED)
        )
        if self.withdrawn is None:
            return upserts
        key_columns = list(map(quoted, self.table.key))
        changed_keys = upserts.select(*key_columns, REMOVED).union(
            self.withdrawn.select(*key_columns, lit(True))
        )
        tombstones = (
            changed_keys.groupBy(*key_columns)
            .agg(every(REMOVED).alias(REMOVED))
            .filter(REMOVED)
        )
        return upserts.unionByName(tombstones, allowMissingColumns=True)


def build_change_log_schema(table: Table) -> StructType:
    """Return the schema of a table's change log."""
    return build_schema(table.schema, {REMOVED: BooleanType(), NUMBER: INT})


def merge_changes(
    table: Table, base: DataFrame, changes: DataFrame, last_sequence: int
) -> DataFrame:
    """Merge change sets 1 to ``last_sequence`` into ``base``, shuffling only rows that may be superseded."""
    columns, key_columns = (
        list(map(quoted, names)) for names in (table.columns, table.key)
    )
    sequence = col(NUMBER)
    upserts = changes.filter(~col(REMOVED)).select(*columns, NUMBER)
    candidates, unchanged = sieve.split(
        base.select(*columns, lit(0).alias(NUMBER)), changes.select(*key_columns)
    )
    if last_sequence > 1:
        candidate_upserts, unchanged_upserts = sieve.split(
            upserts.filter(sequence < last_sequence),
            changes.filter(sequence > 1).select(*key_columns),
        )
        candidates = candidates.union(candidate_upserts)
        unchanged = unchanged.union(unchanged_upserts)
    latest_sequences = changes.groupBy(struct(*key_columns).alias("_key")).agg(
        F.max(NUMBER).alias("_last")
    )
    retained = candidates.join(
        latest_sequences,
        (struct(*key_columns) == col("_key")) & (sequence < col("_last")),
        "left_anti",
    )
    return (
        unchanged.union(retained)
        .union(upserts.filter(sequence == last_sequence))
        .drop(NUMBER)
    )


def build_merge_changes_sql(table: Table, base_name: str, change_log_name: str) -> str:
    """Build a SQL query that merges the change log into the base table, given the two relation names."""
    columns, key_columns = (
        ", ".join(map(quoted, names)) for names in (table.columns, table.key)
    )
    join_condition = " AND ".join(
        f"stored.{name} <=> latest.{name}" for name in map(quoted, table.key)
    )
    return f"""
        SELECT {columns} FROM {base_name} AS stored
        ANTI JOIN (SELECT DISTINCT {key_columns} FROM {change_log_name}) AS latest ON {join_condition}
        UNION ALL
        SELECT {columns} FROM {change_log_name} AS stored
        SEMI JOIN (SELECT {key_columns}, max({NUMBER}) AS last FROM {change_log_name} GROUP BY {key_columns}) AS latest
        ON {join_condition} AND {NUMBER} = latest.last
        WHERE NOT {REMOVED}
    """
