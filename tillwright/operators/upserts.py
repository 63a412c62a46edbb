"""Idempotent upserts that keep the latest change per key, regardless of arrival order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillwright import scratch
from tillwright.operators.joins import Keys, key_list, lookup_join, semi_join, anti_join
from tillwright.operators.keys import last_per_key

# Changes are ordered by these columns. Both are null for rows that have never been upserted.
VERSION_ORDER = ("changed_at", "update_id")


@dataclass(frozen=True)
class UpsertResult:
    """The table after an upsert, and the applied updates with the ``action`` taken for each."""

    rows: DataFrame
    changes: DataFrame

    def with_actions(self, target_df: DataFrame) -> DataFrame:
        """Label each stored row with its ``action``: ``inserted``, ``updated``, ``unchanged`` or ``kept``."""
        actions_df = self.changes.select("update_id", "action")
        is_original = col("update_id").isNull()
        updated_df = lookup_join(
            target_df.filter(~is_original),
            actions_df,
            "update_id",
            keys_like=actions_df,
        )
        labeled_df = updated_df.unionByName(
            target_df.filter(is_original), allowMissingColumns=True
        )
        return labeled_df.withColumn("action", coalesce("action", lit("kept"))).drop(
            *VERSION_ORDER
        )


def latest_per_key(updates_df: DataFrame, on: Keys) -> DataFrame:
    """Return the latest update per key by ``changed_at``, breaking ties by the highest ``update_id``."""
    return last_per_key(updates_df, on, VERSION_ORDER)


def upsert(target_df: DataFrame, updates_df: DataFrame, on: Keys) -> UpsertResult:
    """Upsert the latest update per key, replacing all target rows with that key. Key matching is null-safe.

    The resulting rows carry their version, so a late-arriving older change is ignored. Target columns missing
    from the updates are not compared, and are null in updated rows. The target is only scanned and
    filtered; only rows with updated keys are aggregated.
    """
    keys = key_list(on)
    shared_cols = [
        name
        for name in target_df.columns
        if name in updates_df.columns and name not in VERSION_ORDER
    ]
    incoming_df = updates_df.select(*shared_cols, *VERSION_ORDER)
    target_df = target_df.unionByName(incoming_df.limit(0), allowMissingColumns=True)
    content = struct(*shared_cols)
    version = struct(*VERSION_ORDER)

    existing_df = (
        semi_join(target_df, incoming_df, keys, null_safe=True)
        .groupBy(*keys)
        .agg(
            F.max(version).alias("_version"),
            F.min(content).alias("_least"),
            F.max(content).alias("_greatest"),
        )
    )
    is_new = col("_version").isNull()
    is_unchanged = (content == col("_least")) & (content == col("_greatest"))
    action = (
        when(is_new, "inserted").when(is_unchanged, "unchanged").otherwise("updated")
    )
    changes_df = scratch.checkpoint(
        lookup_join(
            latest_per_key(incoming_df, keys), existing_df, keys, null_safe=True
        )
        .filter(is_new | (version >= col("_version")))
        .select(*incoming_df.columns, action.alias("action"))
    )
    return UpsertResult(
        replace_keys(target_df, changes_df, changes_df.drop("action"), keys), changes_df
    )


def replace_keys(
    target_df: DataFrame, keys_df: DataFrame, replacement_df: DataFrame, on: Keys
) -> DataFrame:
    """Remove target rows whose key is in ``keys_df`` (null-safe), then append ``replacement_df``."""
    return anti_join(target_df, keys_df, on, null_safe=True).unionByName(
        replacement_df, allowMissingColumns=True
    )
