"""Tests that incremental loads and subsequent reads shuffle few existing rows."""

from __future__ import annotations

import pytest

from tests.support import (
    customer,
    create_df,
    line,
    product,
    count_shuffled_rows,
    update,
    values,
    write_extracts,
)
from tillwright.incremental import combined, repairs
from tillwright.model.shop import Shop
from tillwright.operators.joins import lookup_join
from tillwright.plans.bootstrap import STAR_SCHEMA_TABLES, create_temporary_warehouse
from tillwright.sources.schemas import (
    CUSTOMER_UPDATE_SCHEMA,
    ORDER_UPDATE_SCHEMA,
    PRODUCT_UPDATE_SCHEMA,
)
from tillwright.warehouse.amendments import ChangeSet
from tillwright.warehouse.tables import BRONZE_PRODUCTS, Table


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_sparse_lookup_matches_regular_join_and_shuffles_few_rows(
    spark, large_tables, how
):
    left_df = spark.range(5000).selectExpr("id", "nullif(id, 7) AS key")
    lookup_df = spark.range(0, 5000, 100).selectExpr(
        "nullif(id, 0) AS key", "-id AS value"
    )
    joined_df = lookup_join(left_df, lookup_df, "key", how, null_safe=True, sparse=True)
    assert count_shuffled_rows(joined_df) < 500
    assert values(joined_df) == values(
        lookup_join(left_df, lookup_df, "key", how, null_safe=True)
    )


def test_reading_amended_table_shuffles_few_rows(spark, warehouse, large_tables):
    base_df = spark.range(10_000).selectExpr(
        "nullif(id, 0) AS key", "nullif(0, 1) AS version"
    )
    table = Table("gold", "amended", base_df.schema, key=("key",))
    warehouse.replace(table, base_df)
    expected = dict(values(base_df))
    for step in (100, 150, 250):
        upserts_df = base_df.filter(f"zeroifnull(key) % {step} = 0").selectExpr(
            "key", f"{step} AS version"
        )
        deletes_df = base_df.filter(f"key % {step} = 50")
        warehouse.amend(ChangeSet(table, upserts_df, deletes_df))
        expected = {
            key: version for key, version in expected.items() if (key or 0) % step != 50
        } | dict(values(upserts_df))
    assert count_shuffled_rows(warehouse.read(table)) < 2500
    actual = values(warehouse.read(table))
    assert len(actual) == len(expected) and dict(actual) == expected


def test_skips_dimension_lookup_for_order_lines_unaffected_by_update(
    spark, tmp_path, monkeypatch
):
    order_lines = [line(), line(order_id="O-2", customer_id="C-2")]
    customers = [customer(), customer(customer_id="C-2")]
    data_dir = write_extracts(
        tmp_path,
        raw_orders=order_lines,
        raw_customers=customers,
        raw_products=[product()],
    )
    warehouse = create_temporary_warehouse(
        Shop(spark, data_dir), *STAR_SCHEMA_TABLES, BRONZE_PRODUCTS
    )
    looked_up_ids = []

    def spy_outdated(candidates_df, *dimensions):
        looked_up_ids.extend(values(candidates_df, "order_id"))
        return repairs.outdated(candidates_df, *dimensions)

    monkeypatch.setattr(combined, "outdated", spy_outdated)
    city_change = customer(city="Elmton")
    name_change = customer(customer_id="C-2", customer_name="Bo Ray")
    updates_df = create_df(
        spark,
        CUSTOMER_UPDATE_SCHEMA,
        update(1, 0, city_change),
        update(2, 0, name_change),
    )
    combined.apply_load(
        warehouse,
        create_df(spark, ORDER_UPDATE_SCHEMA),
        updates_df,
        create_df(spark, PRODUCT_UPDATE_SCHEMA),
    )
    assert looked_up_ids == [("O-2",)]
