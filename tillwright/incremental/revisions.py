"""Replace rows in the stored fact table and keep its derived tables in sync."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from tillwright import scratch
from tillwright.model import orders
from tillwright.model.aggregate import GRAIN, aggregate_profit
from tillwright.operators import sieve
from tillwright.operators.joins import lookup_join
from tillwright.warehouse.amendments import ChangeSet
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import (
    AGGREGATE_PROFIT,
    FACT_ORDER,
    FACT_ORDER_QUARANTINE,
    VERSION_SCHEMA,
    Table,
)

FACT = FACT_ORDER.plus(VERSION_SCHEMA)
QUARANTINE = FACT_ORDER_QUARANTINE.plus(VERSION_SCHEMA)


@dataclass(frozen=True)
class FactChangeSet:
    """All existing rows and all replacement rows for a subset of the fact table's keys."""

    old: DataFrame
    new: DataFrame

    @property
    def touched(self) -> DataFrame:
        """The union of the old and new rows."""
        return self.old.unionByName(self.new)

    @cached_property
    def _keys(self) -> DataFrame:
        return scratch.checkpoint(self.touched.select(*FACT.key).distinct())

    def spared(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in this change set."""
        return lookup_join(
            df,
            self._keys,
            FACT.key,
            "left_anti",
            null_safe=True,
            keys_like=self.old,
            sparse=True,
        )

    def before(self, other: FactChangeSet) -> FactChangeSet:
        """Merge two change sets. This one takes precedence for keys present in both."""
        non_conflicting = (
            scratch.checkpoint(self.spared(df)) for df in (other.old, other.new)
        )
        return FactChangeSet(
            *map(DataFrame.unionByName, (self.old, self.new), non_conflicting)
        )


def apply_fact_changes(
    warehouse: Warehouse,
    fact_changes: FactChangeSet,
    *,
    source: Table = FACT,
    compact: bool = True,
) -> None:
    """Update the fact table and, if present, its quarantine and aggregate tables. Only changed keys and groups are written.

    ``source``, the table the changes were derived from, is updated last. A retry after a crash therefore
    detects the same changes, and reapplying them is idempotent.
    """
    old, new = fact_changes.old, fact_changes.new
    changes = [ChangeSet(FACT, new, old)]
    if warehouse.exists(QUARANTINE):
        changes.append(
            ChangeSet(QUARANTINE, orders.quarantine(new), orders.quarantine(old))
        )
    if warehouse.exists(AGGREGATE_PROFIT):
        changes.append(_recompute_affected_groups(warehouse, fact_changes))
    warehouse.amend(
        *sorted(changes, key=lambda change: change.table == source), compact=compact
    )


def _recompute_affected_groups(
    warehouse: Warehouse, fact_changes: FactChangeSet
) -> ChangeSet:
    """Re-aggregate affected groups in one scan of their years. Stored totals are rounded, so deltas cannot be applied."""
    changed_rows = fact_changes.touched
    # Years have four digits, so the collected set is small.
    affected_groups, metrics = scratch.checkpoint_and_measure(
        changed_rows.select(*GRAIN).distinct(), years=collect_set("year")
    )
    existing = warehouse.read(FACT).filter(
        col("year").isin(metrics["years"]) | col("year").isNull()
    )
    totals = aggregate_profit(
        fact_changes.spared(
            sieve.prefilter_by_keys(existing, affected_groups)
        ).unionByName(fact_changes.new)
    )
    affected_totals = lookup_join(
        totals,
        affected_groups,
        GRAIN,
        "left_semi",
        null_safe=True,
        keys_like=affected_groups,
    )
    return ChangeSet(
        AGGREGATE_PROFIT, scratch.checkpoint(affected_totals), affected_groups
    )
