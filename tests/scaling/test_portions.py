"""Tests that partition sizes stay bounded when sorting or grouping order lines."""

from __future__ import annotations

import random

import pytest

from tests.support import (
    customer,
    create_df,
    line,
    product,
    get_file_row_counts,
    write_extracts,
)
from tillwright import session
from tillwright.model.shop import Shop
from tillwright.plans.bootstrap import STAR_SCHEMA_TABLES, create_temporary_warehouse
from tillwright.plans.refresh import refresh
from tillwright.sources import schemas
from tillwright.warehouse import tables


@pytest.fixture
def lines(spark, monkeypatch):
    """Return 16 order lines, one per partition, each roughly ``PORTION_BYTES`` in size."""
    monkeypatch.setattr(session, "PORTION_BYTES", 32 << 10, raising=False)
    rng = random.Random(1)
    rows = [line(row_id=i, ship_mode=rng.randbytes(20_000).hex()) for i in range(16)]
    return create_df(spark, schemas.ORDER_SCHEMA, *rows).repartitionByRange(
        16, "row_id"
    )


def test_refresh_builds_fact_from_bounded_bronze_partitions(spark, warehouse, lines):
    customers_df = create_df(spark, schemas.CUSTOMER_SCHEMA, customer())
    products_df = create_df(spark, schemas.PRODUCT_SCHEMA, product())
    assert refresh(
        warehouse, {"orders": lines, "customers": customers_df, "products": products_df}
    ).succeeded
    assert (
        list(get_file_row_counts(warehouse.location(tables.FACT_ORDER)).values())
        == [1] * 16
    )


def test_initial_load_sorts_order_lines_in_bounded_partitions(spark, tmp_path, lines):
    shop = Shop(spark, write_extracts(tmp_path))
    lines.write.parquet(f"{tmp_path}/raw_orders.parquet", mode="overwrite")
    warehouse = create_temporary_warehouse(
        shop, tables.BRONZE_ORDERS, *STAR_SCHEMA_TABLES
    )
    for table in tables.BRONZE_ORDERS, tables.FACT_ORDER:
        assert list(get_file_row_counts(warehouse.location(table)).values()) == [1] * 16
