"""Tests for warehouse table compression."""

from __future__ import annotations

import pyarrow.parquet as pq

from tests.support import create_df, line, get_file_row_counts, values
from tillwright.session import settings_changed
from tillwright.sources import schemas
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import BRONZE_ORDERS


def test_tables_use_zstd_unless_session_overrides_codec(spark, warehouse):
    orders_df = BRONZE_ORDERS.conform(
        create_df(spark, schemas.ORDER_SCHEMA, line(), line(row_id=2))
    )

    def write_and_get_codecs() -> set[str]:
        warehouse.replace(BRONZE_ORDERS, orders_df)
        reopened = Warehouse(spark, warehouse.root, f"later_{warehouse.prefix}")
        (table,) = reopened.register_tables()
        assert values(spark.table(reopened.sql_name(table))) == values(orders_df)
        files = get_file_row_counts(warehouse.location(table))
        return {
            pq.read_metadata(path).row_group(0).column(0).compression for path in files
        }

    assert write_and_get_codecs() == {"ZSTD"}
    with settings_changed(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert write_and_get_codecs() == {"SNAPPY"}
