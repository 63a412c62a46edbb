"""Parquet tables under one root directory, updated by write-audit-publish or by keyed change sets.

Each table has a blue and a green directory. New data is staged in the inactive one, where it can be
validated, and is published with a marker file and table metadata. A failed check or a crash therefore leaves
the table unchanged, a job can read the table it is replacing, and later applications can discover every table
even if the catalog is session-scoped. Likewise, a change set is committed only once its marker exists.

Only one application may write to a warehouse at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, count

from tillwright import filesystem, scratch
from tillwright.operators.columns import quoted
from tillwright.operators.joins import Keys, anti_join, semi_join_with_pushdown
from tillwright.operators.sizes import is_small
from tillwright.session import (
    create_literal_df,
    read_with_bounded_partitions,
    run_concurrently,
)
from tillwright.warehouse import amendments, catalog
from tillwright.warehouse.amendments import ChangeSet
from tillwright.warehouse.tables import DIM_CUSTOMER, DIM_PRODUCT, Table

log = logging.getLogger(__name__)

BLUE_GREEN_SLOTS = ("blue", "green")
PUBLISH_MARKERS_DIR = ".published"
CHANGE_LOG_DIR = ".amendments"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Compact a table once the read cost of its change log reaches both a quarter of the base size and the
# minimum below. Each change set adds a fixed open cost of a few megabytes.
COMPACTION_THRESHOLD_RATIO = 0.25
MIN_COMPACTION_BYTES = 128 << 20
CHANGE_SET_OPEN_COST_BYTES = 4 << 20
# Keyed tables are sorted by key and use small Parquet pages, so selective lookups can skip most pages.
ROWS_PER_PAGE = 4000
# Compression codec used unless the session configures one.
DEFAULT_CODEC = "zstd"


@dataclass(frozen=True)
class StagedTable:
    """A table version that has been written but not yet published."""

    table: Table
    folder: str
    edition: int
    rows: DataFrame
    row_count: int


class Warehouse:
    """The tables under ``root``, registered in Spark SQL as ``<prefix><layer>.<name>``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.prefix = prefix

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch space, retained until the application ends."""
        return cls(
            spark,
            scratch.create_temp_dir(spark, "warehouse"),
            f"scratch_{uuid4().hex[:12]}_",
        )

    def register_tables(self) -> list[Table]:
        """Discover all published tables and register them in the catalog, without reading or writing rows."""
        tables = []
        for layer in filesystem.list_dir(self.spark, self.root):
            for name in filesystem.list_dir(self.spark, f"{self.root}/{layer}"):
                if self._live_in(f"{self.root}/{layer}/{name}")[0]:
                    tables.append(self._register(layer, name))
        return sorted(tables, key=str)

    def sql_name(self, table: Table, suffix: str = "") -> str:
        """Return the table's quoted, schema-qualified SQL identifier."""
        return f"{quoted(self.prefix + table.layer)}.{quoted(table.name + suffix)}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has been published."""
        return self._live(table)[0] > 0

    def is_in_catalog(self, table: Table) -> bool:
        """Return whether the table is registered in this session's catalog."""
        return self.spark.catalog.tableExists(self.sql_name(table))

    def location(self, table: Table) -> str:
        """Return the path of the table's latest published version."""
        version, path = self._live(table)
        if not version:
            raise LookupError(f"Table {table} has not been published in {self.root}.")
        return path

    def read(self, table: Table, *, in_portions: bool = False) -> DataFrame:
        """Read the table's current rows. The DataFrame stays valid until the table is replaced twice.

        ``in_portions`` reads small, evenly sized partitions, for tasks that hold all their rows in memory.
        """
        base_df, changes_df, last_seq_num = self._stored(table, in_portions)
        if not last_seq_num:
            return base_df
        if not is_small(changes_df):
            return amendments.merge_changes(table, base_df, changes_df, last_seq_num)
        return self.spark.sql(
            amendments.build_merge_changes_sql(table, "{base}", "{changes}"),
            base=base_df,
            changes=changes_df,
        )

    def read_all_versions(self, table: Table) -> DataFrame:
        """Read the table's current rows and any superseded rows still in storage. Requires no join."""
        base_df, changes_df, last_seq_num = self._stored(table)
        return (
            base_df.union(changes_df.filter(~col(amendments.REMOVED)).to(table.schema))
            if last_seq_num
            else base_df
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        return self.read(table) if self.exists(table) else self._no_rows(table)

    def rows_for(self, table: Table, keys_df: DataFrame, on: Keys) -> DataFrame:
        """Semi-join the table with ``keys_df``, using predicate pushdown to skip data that cannot match."""
        if not self.exists(table):
            return self._no_rows(table)
        return semi_join_with_pushdown(
            self.read(table), keys_df, on, keys_like=self.read_all_versions(table)
        )

    def dimensions(self) -> tuple[DataFrame, DataFrame]:
        """Read the customer and product dimensions."""
        return self.read(DIM_CUSTOMER), self.read(DIM_PRODUCT)

    def write_draft(self, table: Table, rows: DataFrame) -> StagedTable:
        """Stage ``rows`` in the table's inactive slot, counting them during the write."""
        version, active_path = self._live(table)
        table_root = f"{self.root}/{table.layer}/{table.name}"
        staging_path = next(
            f"{table_root}/{slot}"
            for slot in BLUE_GREEN_SLOTS
            if f"{table_root}/{slot}" != active_path
        )
        row_count = _overwrite(staging_path, table, rows)
        staged_df = (
            self.spark.read.schema(rows.schema)
            .parquet(staging_path)
            .selectExpr(*map(quoted, rows.columns))
        )
        return StagedTable(table, staging_path, version + 1, staged_df, row_count)

    def write_drafts(self, *writes: tuple[Table, DataFrame]) -> list[StagedTable]:
        """Stage several tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.write_draft, *write) for write in writes)
        )

    def publish(self, staged: StagedTable) -> None:
        """Publish a staged version, replacing the table's rows, change log and schema."""
        catalog.require_not_managed(self.spark, self.sql_name(staged.table))
        table_def = replace(staged.table, schema=staged.rows.schema)
        filesystem.write_text(
            self.spark,
            f"{staged.folder}/{PUBLISH_MARKERS_DIR}/table.json",
            table_def.to_json(),
        )
        filesystem.touch(
            self.spark, f"{staged.folder}/{PUBLISH_MARKERS_DIR}/{staged.edition}"
        )
        self._declare(table_def, staged.folder)
        log.info("Published %s with %d rows", staged.table, staged.row_count)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Stage and publish in one step, and return the stored rows."""
        staged = self.write_draft(table, rows)
        self.publish(staged)
        return staged.rows

    def replace_all(self, *writes: tuple[Table, DataFrame]) -> None:
        """Stage several tables concurrently, then publish them in the order given."""
        for staged in self.write_drafts(*writes):
            self.publish(staged)

    def amend(self, *changes: ChangeSet, compact: bool = True) -> None:
        """Write change sets for several tables concurrently, then commit them in the order given.

        Existing files are not modified unless ``compact`` is set and a table reaches the compaction threshold.
        """

        def write_change_set(change_set: ChangeSet) -> tuple[str, int, int]:
            if not self.exists(change_set.table):
                self.replace(change_set.table, self._no_rows(change_set.table))
            path = self.location(change_set.table)
            seq_num = len(self._numbers_in(f"{path}/{CHANGE_LOG_DIR}")) + 1
            unpartitioned = replace(change_set.table, partition_by=())
            return (
                path,
                seq_num,
                _overwrite(
                    _get_change_rows_path(path, seq_num),
                    unpartitioned,
                    change_set.content().hint("rebalance"),
                ),
            )

        results = run_concurrently(
            self.spark,
            *(partial(write_change_set, change_set) for change_set in changes),
        )
        non_empty = [
            (change_set.table, *target)
            for change_set, (*target, row_count) in zip(changes, results, strict=True)
            if row_count
        ]
        for _, path, seq_num in non_empty:
            filesystem.touch(self.spark, f"{path}/{CHANGE_LOG_DIR}/{seq_num}")
        for table, path, seq_num in non_empty:
            if compact and self._is_due(path, seq_num):
                self.compact(table)
            else:
                self._register(table.layer, table.name)

    def compact(self, table: Table) -> None:
        """Rewrite a table with its change log merged in, keeping all columns from both schemas."""
        path = self.location(table)
        if seq_nums := self._numbers_in(f"{path}/{CHANGE_LOG_DIR}"):
            table_def = self._described(path)
            changes_df = self.spark.read.parquet(
                *(_get_change_rows_path(path, seq_num) for seq_num in seq_nums),
                mergeSchema=True,
            )
            merged_table = table_def.plus(
                changes_df.drop(amendments.REMOVED, *table_def.columns).schema
            )
            self.replace(merged_table, self.read(merged_table))

    def replace_partitions(self, table: Table, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        The overwrite is not atomic, so use it only for partitions that can be rebuilt from their input.
        """
        if not self.exists(table):
            self.replace(table, rows)
            return
        path = self.location(table)
        if filesystem.glob_exists(self.spark, f"{path}/*.parquet"):
            raise ValueError(
                f"Table {table} is not stored by {', '.join(table.partition_by)}."
            )
        _build_writer(table, _sort_within_partitions(table, rows), "dynamic").parquet(
            path
        )
        self._announce_change(table)

    def empty_partitions(
        self, table: Table, values: Iterable[int | date | None]
    ) -> None:
        """Truncate the partitions with the given values. The table must have exactly one partition column."""
        (partition_col,) = table.partition_by
        _, path = self._live(table)
        target_partitions = {
            f"{partition_col}={NULL_PARTITION if value is None else value}"
            for value in values
        }
        for partition in target_partitions.intersection(
            filesystem.list_dir(self.spark, path) if path else ()
        ):
            self._no_rows(table).drop(partition_col).write.parquet(
                f"{path}/{partition}", mode="overwrite"
            )
            self._announce_change(table)

    def add_once(self, table: Table, rows: DataFrame, key: str = "update_id") -> None:
        """Append the rows whose ``key`` is not already in the table. ``key`` must be unique within ``rows``."""
        if not self.exists(table):
            self.replace(table, rows)
            return
        anti_join(rows, self.rows_for(table, rows, key), key).write.parquet(
            self.location(table), mode="append"
        )
        self._announce_change(table)

    def _stored(
        self, table: Table, in_portions: bool = False
    ) -> tuple[DataFrame, DataFrame | None, int]:
        """Return the base rows, the committed change log (or None) and its last sequence number (or 0)."""
        path = self.location(table)

        def read_base(session: SparkSession) -> DataFrame:
            return session.read.schema(table.schema).parquet(path).to(table.schema)

        base_df = (
            read_with_bounded_partitions(self.spark, read_base)
            if in_portions
            else read_base(self.spark)
        )
        seq_nums = self._numbers_in(f"{path}/{CHANGE_LOG_DIR}")
        if not seq_nums:
            return base_df, None, 0
        reader = self.spark.read.schema(
            amendments.build_change_log_schema(table)
        ).option("basePath", _get_change_rows_path(path))
        return (
            base_df,
            reader.parquet(
                *(_get_change_rows_path(path, seq_num) for seq_num in seq_nums)
            ),
            max(seq_nums),
        )

    def _numbers_in(self, marker_dir: str) -> list[int]:
        return [
            int(name)
            for name in filesystem.list_dir(self.spark, marker_dir)
            if name.isdigit()
        ]

    def _live(self, table: Table) -> tuple[int, str | None]:
        return self._live_in(f"{self.root}/{table.layer}/{table.name}")

    def _live_in(self, table_root: str) -> tuple[int, str | None]:
        """Return the latest published version and its path, or ``(0, None)`` if there is none."""
        slot_paths = [f"{table_root}/{slot}" for slot in BLUE_GREEN_SLOTS]
        versions = [
            (version, path)
            for path in slot_paths
            for version in self._numbers_in(f"{path}/{PUBLISH_MARKERS_DIR}")
        ]
        return max(versions, default=(0, None))

    def _no_rows(self, table: Table) -> DataFrame:
        return create_literal_df(self.spark, [], table.schema)

    def _is_due(self, path: str, change_set_count: int) -> bool:
        change_log_bytes = filesystem.get_folder_size(
            self.spark, f"{path}/{CHANGE_LOG_DIR}"
        )
        read_cost = change_log_bytes + change_set_count * CHANGE_SET_OPEN_COST_BYTES
        if read_cost < MIN_COMPACTION_BYTES:
            return False
        return read_cost >= COMPACTION_THRESHOLD_RATIO * (
            filesystem.get_folder_size(self.spark, path) - change_log_bytes
        )

    def _described(self, path: str) -> Table:
        return Table.from_json(
            filesystem.read_text(self.spark, f"{path}/{PUBLISH_MARKERS_DIR}/table.json")
        )

    def _register(self, layer: str, name: str) -> Table:
        _, path = self._live_in(f"{self.root}/{layer}/{name}")
        table = self._described(path)
        self._declare(table, path)
        return table

    def _declare(self, table: Table, path: str) -> None:
        """Register the table as an external table, or as a merge-on-read view if it has a change log."""
        catalog.create_schema_if_not_exists(
            self.spark, quoted(self.prefix + table.layer), f"{self.root}/{table.layer}"
        )
        seq_nums = self._numbers_in(f"{path}/{CHANGE_LOG_DIR}")
        name, base_name, change_log_name = (
            self.sql_name(table, suffix) for suffix in ("", "__base", "__amendments")
        )
        if not seq_nums and catalog.get_table_type(self.spark, name) == "VIEW":
            catalog.drop(self.spark, base_name)
            catalog.drop(self.spark, change_log_name)
        catalog.register_external_table(
            self.spark,
            base_name if seq_nums else name,
            path,
            table.schema,
            table.partition_by,
        )
        if seq_nums:
            schema = amendments.build_change_log_schema(table)
            catalog.register_external_table(
                self.spark,
                change_log_name,
                _get_change_rows_path(path),
                schema,
                [amendments.NUMBER],
            )
            committed_sql = f"(SELECT * FROM {change_log_name} WHERE {amendments.NUMBER} <= {max(seq_nums)})"
            catalog.register_view(
                self.spark,
                name,
                amendments.build_merge_changes_sql(table, base_name, committed_sql),
            )

    def _announce_change(self, table: Table) -> None:
        """Refresh catalog metadata so SQL queries see files that were modified in place."""
        table_type = catalog.get_table_type(self.spark, self.sql_name(table))
        if table_type:
            refresh = (
                self.spark.catalog.recoverPartitions
                if table.partition_by
                else self.spark.catalog.refreshTable
            )
            refresh(self.sql_name(table, "__base" if table_type == "VIEW" else ""))


def _get_change_rows_path(table_path: str, seq_num: int | None = None) -> str:
    return f"{table_path}/{CHANGE_LOG_DIR}/rows" + (
        "" if seq_num is None else f"/{amendments.NUMBER}={seq_num}"
    )


def _sort_within_partitions(table: Table, rows: DataFrame) -> DataFrame:
    return (
        rows.sortWithinPartitions(*map(quoted, (*table.partition_by, table.key[0])))
        if table.key
        else rows
    )


def _build_writer(
    table: Table, rows: DataFrame, overwrite_mode: str
) -> DataFrameWriter:
    codec = rows.sparkSession.conf.get(
        "spark.sql.parquet.compression.codec", DEFAULT_CODEC
    )
    options = {"partitionOverwriteMode": overwrite_mode, "compression": codec}
    if table.key:
        options["parquet.page.row.count.limit"] = str(ROWS_PER_PAGE)
    return (
        rows.write.mode("overwrite").options(**options).partitionBy(*table.partition_by)
    )


def _overwrite(path: str, table: Table, rows: DataFrame) -> int:
    """Overwrite all data at ``path`` with ``rows`` and return the row count."""
    observation = Observation()
    _build_writer(
        table,
        _sort_within_partitions(table, rows).observe(
            observation, count("*").alias("rows")
        ),
        "static",
    ).parquet(path)
    return observation.get["rows"]
