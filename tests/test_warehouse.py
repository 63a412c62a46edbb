"""Tests for table publishing, discovery and updates, and for scratch storage."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import assert_true, col, lit

from tests.support import count_scanned_rows, values
from tillwright import scratch
from tillwright.session import create_literal_df, settings_changed
from tillwright.sources.schemas import LONG, build_schema
from tillwright.warehouse import store
from tillwright.warehouse.amendments import ChangeSet
from tillwright.warehouse.inventory import describe_columns
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import INT, Table

UNPARTITIONED_TABLE = Table(
    "gold", "things", build_schema({"year": INT, "update_id": LONG})
)
PARTITIONED_TABLE = replace(UNPARTITIONED_TABLE, partition_by=("year",))
KEYED_TABLE = replace(PARTITIONED_TABLE, key=("update_id",))


@pytest.fixture
def things(spark):
    return lambda *rows: create_literal_df(spark, rows, UNPARTITIONED_TABLE.schema)


def content(warehouse: Warehouse, table: Table) -> list[tuple]:
    """Return the table's rows, asserting that warehouse and SQL catalog reads match."""
    rows = values(warehouse.read(table))
    assert rows == values(
        warehouse.spark.table(warehouse.sql_name(table)), *table.columns
    )
    return rows


def test_draft_is_not_visible_until_published(warehouse, things):
    first_draft = warehouse.write_draft(UNPARTITIONED_TABLE, things((2021, 1)))
    with pytest.raises(LookupError):
        warehouse.read(UNPARTITIONED_TABLE)
    warehouse.publish(first_draft)
    second_draft = warehouse.write_draft(
        UNPARTITIONED_TABLE, things((2022, 2), (2023, 3))
    )
    assert second_draft.row_count == 2 and content(warehouse, UNPARTITIONED_TABLE) == [
        (2021, 1)
    ]
    warehouse.publish(second_draft)
    assert content(warehouse, UNPARTITIONED_TABLE) == [(2022, 2), (2023, 3)]


def test_table_can_be_overwritten_from_itself_and_is_unchanged_by_failed_write(
    warehouse, things
):
    warehouse.replace(UNPARTITIONED_TABLE, things((2021, 0)))
    for _ in range(3):
        warehouse.replace(
            UNPARTITIONED_TABLE,
            warehouse.read(UNPARTITIONED_TABLE).withColumn(
                "update_id", col("update_id") + 1
            ),
        )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(
            UNPARTITIONED_TABLE,
            warehouse.read(UNPARTITIONED_TABLE).filter(
                assert_true(col("year") < 0, "lost").isNull()
            ),
        )
    assert content(warehouse, UNPARTITIONED_TABLE) == [(2021, 3)]


def test_tables_are_discovered_without_catalog_entries(spark, tmp_path, things):
    root = str(tmp_path / "the shop's data")
    Warehouse(spark, root, "earlier_").replace(PARTITIONED_TABLE, things((None, 1)))
    reopened = Warehouse(spark, root, "later_")
    reopened.replace_partitions(PARTITIONED_TABLE, things((2021, 2)))
    assert values(reopened.read(PARTITIONED_TABLE)) == [(None, 1), (2021, 2)]


def test_new_session_registers_all_published_tables(spark, tmp_path, things):
    original = Warehouse(spark, str(tmp_path), "closed_")
    empty_table = replace(PARTITIONED_TABLE, layer="silver")
    original.replace_all(
        (KEYED_TABLE, things((2021, 1), (2021, 2))), (empty_table, things())
    )
    original.amend(ChangeSet(KEYED_TABLE, things((None, 2))))
    original.write_drafts(
        (KEYED_TABLE, things((1999, 9))),
        (replace(UNPARTITIONED_TABLE, name="unfinished"), things()),
    )
    reopened = Warehouse(spark.newSession(), str(tmp_path), "opened_")
    for _ in range(2):
        assert reopened.register_tables() == [KEYED_TABLE, empty_table]
        assert values(
            reopened.spark.sql("SELECT year, update_id FROM opened_gold.things")
        ) == [(None, 2), (2021, 1)]
        assert reopened.spark.table("opened_silver.things").columns == [
            "update_id",
            "year",
        ]


def test_latest_change_per_key_applies_before_and_after_compaction(
    warehouse, things, monkeypatch
):
    warehouse.replace(
        KEYED_TABLE,
        things((2020, None), (2021, 1), (2022, 1), (2022, 2), (2022, 2), (2023, 3)),
    )
    warehouse.amend(
        ChangeSet(
            KEYED_TABLE,
            things((2024, 1), (2024, 4)),
            withdrawn=things((0, 1), (0, 3), (0, None)),
        )
    )
    assert content(warehouse, KEYED_TABLE) == [
        (2022, 2),
        (2022, 2),
        (2024, 1),
        (2024, 4),
    ]

    extended_table = KEYED_TABLE.plus(build_schema({"note": LONG}))
    warehouse.amend(
        ChangeSet(
            extended_table,
            things((2025, 3), (2025, 3)).selectExpr("*", "7L AS note"),
            things((0, 4)),
        )
    )
    assert content(warehouse, KEYED_TABLE) == [
        (2022, 2),
        (2022, 2),
        (2024, 1),
        (2025, 3),
        (2025, 3),
    ]

    monkeypatch.setattr(store, "MIN_COMPACTION_BYTES", 0)
    warehouse.amend(ChangeSet(KEYED_TABLE, things((None, 2))))
    assert not any(
        "amendment=" in path for path in warehouse.read(KEYED_TABLE).inputFiles()
    )
    assert [
        entry.name
        for entry in warehouse.spark.catalog.listTables(f"{warehouse.prefix}gold")
    ] == ["things"]
    assert content(warehouse, extended_table) == [
        (None, 2, None),
        (2024, 1, None),
        (2025, 3, 7),
        (2025, 3, 7),
    ]


def test_small_key_lookup_avoids_full_table_scan(spark, warehouse, things):
    warehouse.replace(
        KEYED_TABLE,
        spark.range(0, 400_000, 1, 2).selectExpr(
            "2021 AS year", "id * 7 % 400000 AS update_id"
        ),
    )
    warehouse.amend(ChangeSet(KEYED_TABLE, things((2022, 5))))
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "10k",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings_changed(spark, large_table_conf):
        matched_df = warehouse.rows_for(
            KEYED_TABLE, things((0, 5), (0, 399_000), (0, None)), "update_id"
        )
        assert 0 < count_scanned_rows(matched_df) < 20_000 and values(matched_df) == [
            (2021, 399_000),
            (2022, 5),
        ]
        many_keys_df = spark.range(1000, 4000).toDF("update_id")
        assert (
            warehouse.rows_for(KEYED_TABLE, many_keys_df, "update_id").count() == 3000
        )


def test_managed_table_with_same_name_is_not_overwritten(spark, warehouse, things):
    spark.sql(f"CREATE SCHEMA {warehouse.prefix}gold")
    things((2020, 0)).write.saveAsTable(warehouse.sql_name(UNPARTITIONED_TABLE))
    with pytest.raises(ValueError, match="would lose its data"):
        warehouse.replace(UNPARTITIONED_TABLE, things((2021, 1)))
    assert values(spark.table(warehouse.sql_name(UNPARTITIONED_TABLE))) == [(2020, 0)]


def test_replace_overwrites_previous_schema(warehouse, things):
    warehouse.replace(
        UNPARTITIONED_TABLE, things((2021, 1)).withColumn("Old Note", lit("x"))
    )
    assert ("gold.things", "Old Note", "string", False, False) in values(
        describe_columns(warehouse, [UNPARTITIONED_TABLE])
    )
    warehouse.replace(PARTITIONED_TABLE, things())
    assert values(describe_columns(warehouse, [UNPARTITIONED_TABLE])) == [
        ("gold.things", "update_id", "bigint", True, False),
        ("gold.things", "year", "int", True, True),
    ]


def test_partitions_are_overwritten_and_truncated_independently(warehouse, things):
    warehouse.replace(PARTITIONED_TABLE, things((None, 0), (2021, 1), (2022, 2)))
    assert len(content(warehouse, PARTITIONED_TABLE)) == 3
    warehouse.replace_partitions(PARTITIONED_TABLE, things((2022, 7), (2023, 8)))
    warehouse.empty_partitions(PARTITIONED_TABLE, [None, 1999])
    assert content(warehouse, PARTITIONED_TABLE) == [(2021, 1), (2022, 7), (2023, 8)]


def test_partition_overwrite_rejects_unpartitioned_table(warehouse, things):
    warehouse.replace(UNPARTITIONED_TABLE, things((2021, 1)))
    with pytest.raises(ValueError, match="not stored by year"):
        warehouse.replace_partitions(PARTITIONED_TABLE, things((2022, 2)))


def test_add_once_is_idempotent(warehouse, things):
    for batch in ([(2021, 1)], [(2021, 1), (2022, 2)], [(2022, 2)]):
        warehouse.add_once(UNPARTITIONED_TABLE, things(*batch))
    assert content(warehouse, UNPARTITIONED_TABLE) == [(2021, 1), (2022, 2)]


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    assert scratch.create_temp_dir(spark, "work").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    cluster_session = Mock(
        conf={},
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        },
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(cluster_session)
