"""Tests for incremental jobs: table state after duplicate, late-arriving and interrupted loads."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date

import pytest

from tests.support import (
    assert_equals_table,
    customer,
    create_df,
    line,
    product,
    count_added_rows,
    run_sql,
    get_file_row_counts,
    update,
    values,
    write_extracts,
)
from tillwright import filesystem
from tillwright.incremental import (
    combined,
    customers,
    fact_merge,
    order_lines,
    products,
    repairs,
)
from tillwright.incremental.fact_merge import merge_orders
from tillwright.incremental.loads import split_into_loads
from tillwright.model import orders
from tillwright.model.aggregate import aggregate_profit
from tillwright.model.products import quarantine as repeated_listings
from tillwright.model.shop import Shop
from tillwright.plans.bootstrap import STAR_SCHEMA_TABLES, create_temporary_warehouse
from tillwright.sources.schemas import (
    CUSTOMER_UPDATE_SCHEMA,
    CUSTOMER_SCHEMA,
    ORDER_UPDATE_SCHEMA,
    PRODUCT_UPDATE_SCHEMA,
)
from tillwright.warehouse import tables
from tillwright.warehouse.store import Warehouse

GOLD_TABLES = (
    *STAR_SCHEMA_TABLES,
    tables.FACT_ORDER_QUARANTINE,
    tables.AGGREGATE_PROFIT,
)


@pytest.fixture
def shop(spark, awkward_dir) -> Shop:
    return Shop(spark, awkward_dir)


@pytest.fixture
def three_years(spark, tmp_path) -> Warehouse:
    """Build gold tables with four orders: one in 2021, one undated and two in 2022 (one with an unknown customer)."""
    lines = [
        line(order_id="old", order_date="1/1/2021"),
        line(order_id="undated", order_date=None),
        line(order_id="known"),
        line(order_id="unknown", customer_id="C-2"),
    ]
    data_dir = write_extracts(
        tmp_path, raw_orders=lines, raw_customers=[customer()], raw_products=[product()]
    )
    return create_temporary_warehouse(Shop(spark, data_dir), *GOLD_TABLES)


def make_out_of_order_loads(updates_df):
    """Split record versions across loads, delivering newer changes first and repeating one load."""
    early_df = updates_df.filter("update_id % 2 = 0 AND day(changed_at) < 9")
    late_df = updates_df.filter("update_id % 2 = 1")
    return [
        late_df,
        updates_df.exceptAll(early_df).exceptAll(late_df),
        early_df,
        late_df,
    ]


def list_partition_files(warehouse: Warehouse, year: int) -> list[str]:
    return [
        path
        for path in warehouse.read(tables.FACT_ORDER).inputFiles()
        if f"year={year}" in path
    ]


def assert_gold_consistent_with_fact(warehouse: Warehouse) -> None:
    fact_df = warehouse.read(tables.FACT_ORDER)
    assert values(warehouse.read(tables.FACT_ORDER_QUARANTINE)) == values(
        orders.quarantine(fact_df)
    )
    assert values(warehouse.read(tables.AGGREGATE_PROFIT)) == values(
        aggregate_profit(fact_df)
    )


def test_loads_are_consecutive_and_complete(shop):
    updates_df = shop.extract("order_updates")
    loads = [
        values(load, "received_at", "update_id")
        for load in split_into_loads(updates_df, 3)
    ]
    assert all(loads) and [row for load in loads for row in load] == values(
        updates_df, "received_at", "update_id"
    )


def test_merge_moves_order_between_partitions_without_rewriting_others(
    spark, three_years
):
    original_files = list_partition_files(three_years, 2021)
    load_df = create_df(
        spark,
        ORDER_UPDATE_SCHEMA,
        update(1, 0, line(order_id="undated", order_date="1/1/2024")),
    )
    merge_orders(three_years, load_df)
    assert values(three_years.read(tables.FACT_ORDER), "year") == [
        (2021,),
        (2022,),
        (2022,),
        (2024,),
    ]
    assert list_partition_files(three_years, 2021) == original_files
    assert_gold_consistent_with_fact(three_years)

    counts_after_merge = get_file_row_counts(three_years.root)
    merge_orders(three_years, load_df)
    assert count_added_rows(counts_after_merge, three_years.root) == 0


def test_daily_load_writes_small_fraction_of_stored_rows(spark, sample_dir):
    shop = Shop(spark, sample_dir)
    warehouse = create_temporary_warehouse(shop, *GOLD_TABLES, tables.BRONZE_ORDERS)
    load_df = shop.extract("order_updates").filter(
        "to_date(received_at) = '2025-01-10'"
    )
    counts_before = get_file_row_counts(warehouse.root)
    merge_orders(warehouse, load_df)
    order_lines.upsert_order_lines(warehouse, load_df)
    assert (
        load_df.count()
        < count_added_rows(counts_before, warehouse.root)
        < 0.01 * sum(counts_before.values())
    )


@contextmanager
def crash_after(commits: int):
    """Allow `commits` table commits, fail the next one, and assert that the block raises InterruptedError."""
    original_touch = filesystem.touch
    allowed_commits = iter(range(commits))

    def touch_or_crash(*args):
        if next(allowed_commits, None) is None:
            raise InterruptedError
        original_touch(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "touch", touch_or_crash)
        yield


@pytest.mark.parametrize("commits", [0, 2])
def test_interrupted_merge_loses_no_data_and_completes_on_retry(
    spark, three_years, commits
):
    load_df = create_df(
        spark,
        ORDER_UPDATE_SCHEMA,
        update(1, 0, line(order_id="old", customer_id="C-7", profit=5.0)),
    )
    fact_merge.quarantine_missing_order_ids(three_years, load_df)
    rows_before = values(three_years.read(tables.FACT_ORDER))
    with crash_after(commits):
        merge_orders(three_years, load_df)
    assert values(three_years.read(tables.FACT_ORDER)) == rows_before
    merge_orders(three_years, load_df)
    assert values(
        three_years.read(tables.FACT_ORDER).filter("order_id = 'old'"), "year", "profit"
    ) == [(2022, 5.0)]
    assert_gold_consistent_with_fact(three_years)


def test_replay_updates_only_quarantined_lines_and_backfill_only_target_year(
    spark, three_years
):
    original_files = list_partition_files(three_years, 2021)
    new_customer = customer(customer_id="C-2", customer_name="Bo")
    dim_customer = create_df(
        spark, CUSTOMER_SCHEMA, customer(customer_name="Ann Ray"), new_customer
    )
    dim_product = three_years.read(tables.DIM_PRODUCT)

    def verify_and_get_customer_names() -> dict[str, str]:
        assert list_partition_files(three_years, 2021) == original_files
        assert_gold_consistent_with_fact(three_years)
        return dict(
            values(three_years.read(tables.FACT_ORDER), "order_id", "customer_name")
        )

    with crash_after(1):
        repairs.replay_quarantine(three_years, dim_customer, dim_product)
    assert values(
        repairs.replay_quarantine(three_years, dim_customer, dim_product), "resolved"
    ) == [(True,)]
    assert (
        values(repairs.replay_quarantine(three_years, dim_customer, dim_product)) == []
    )
    assert verify_and_get_customer_names() == {
        "old": "Ann Lee",
        "undated": "Ann Lee",
        "known": "Ann Lee",
        "unknown": "Bo",
    }
    for _ in range(2):
        repairs.backfill_year(three_years, 2022, dim_customer, dim_product)
        assert verify_and_get_customer_names() == {
            "old": "Ann Lee",
            "undated": "Ann Lee",
            "known": "Ann Ray",
            "unknown": "Bo",
        }


def test_apply_load_propagates_dimension_changes_and_is_idempotent(spark, tmp_path):
    lines = [
        line(order_id="known"),
        line(order_id="unknown", customer_id="C-2", product_id="P-2"),
    ]
    product_rows = [product(), product(product_id="P-2")]
    data_dir = write_extracts(
        tmp_path,
        raw_orders=lines,
        raw_customers=[customer()],
        raw_products=product_rows,
    )
    warehouse = create_temporary_warehouse(Shop(spark, data_dir), *tables.CORE_TABLES)
    load = (
        create_df(
            spark,
            ORDER_UPDATE_SCHEMA,
            update(1, 0, line(order_id="new", product_id="P-2")),
        ),
        create_df(
            spark, CUSTOMER_UPDATE_SCHEMA, update(1, 0, customer(customer_id=" c-2"))
        ),
        create_df(spark, PRODUCT_UPDATE_SCHEMA, update(1, 0, product(category=None))),
    )
    for _ in range(2):
        combined.apply_load(warehouse, *load)
        assert values(warehouse.read(tables.FACT_ORDER), "order_id") == [
            ("known",),
            ("new",),
            ("unknown",),
        ]
        assert values(warehouse.read(tables.FACT_ORDER_QUARANTINE), "order_id") == [
            ("known",)
        ]
    assert_gold_consistent_with_fact(warehouse)
    assert combined.record_reconciliation(warehouse)


def test_order_line_upsert_handles_out_of_order_loads(shop):
    warehouse = create_temporary_warehouse(shop, tables.BRONZE_ORDERS)
    updates_df = shop.extract("order_updates")
    for load_df in make_out_of_order_loads(updates_df):
        order_lines.upsert_order_lines(warehouse, load_df)
    expected = run_sql(shop.data_dir, "order_line_upsert").drop_columns("action")
    assert_equals_table(
        warehouse.read(tables.BRONZE_ORDERS).toDF(*expected.column_names), expected
    )
    null_key_df = updates_df.filter("order_id IS NULL OR row_id IS NULL").distinct()
    assert values(warehouse.read(order_lines.UPDATE_QUARANTINE)) == values(null_key_df)


def test_customer_upsert_handles_out_of_order_loads(shop):
    warehouse = create_temporary_warehouse(
        shop, tables.DIM_CUSTOMER, tables.DIM_CUSTOMER_QUARANTINE
    )
    updates_df = shop.extract("customer_updates")
    initial_quarantine_count = warehouse.read(customers.QUARANTINE).count()
    for load_df in make_out_of_order_loads(updates_df):
        customers.upsert_customers(warehouse, load_df)
    expected = run_sql(shop.data_dir, "dim_customer_upsert").drop_columns("action")
    assert_equals_table(warehouse.read(tables.DIM_CUSTOMER), expected)
    invalid_df = updates_df.filter(
        "customer_id IS NULL OR coalesce(trim(customer_name), '') = ''"
    ).distinct()
    quarantined_ids = values(warehouse.read(customers.QUARANTINE), "update_id")
    assert quarantined_ids == [(None,)] * initial_quarantine_count + values(
        invalid_df, "update_id"
    )


def test_product_upsert_handles_out_of_order_loads(shop):
    warehouse = create_temporary_warehouse(
        shop, tables.BRONZE_PRODUCTS, tables.DIM_PRODUCT, tables.DIM_PRODUCT_QUARANTINE
    )
    for load_df in make_out_of_order_loads(shop.extract("product_updates")):
        products.upsert_products(warehouse, load_df)
    expected = run_sql(shop.data_dir, "dim_product_upsert").drop_columns(
        "listing_count"
    )
    assert_equals_table(warehouse.read(tables.DIM_PRODUCT), expected)
    expected_quarantine_df = repeated_listings(warehouse.read(tables.BRONZE_PRODUCTS))
    assert values(warehouse.read(tables.DIM_PRODUCT_QUARANTINE)) == values(
        expected_quarantine_df
    )


def test_daily_publish_is_atomic_and_idempotent(spark, warehouse):
    valid_updates = [
        update(1, 1, line()),
        update(1, 1, line()),
        update(2, 25, line()),
        update(4, 49, line()),
    ]
    updates_df = create_df(
        spark,
        ORDER_UPDATE_SCHEMA,
        *valid_updates,
        update(3, 26, line(ship_date="1/1/2020")),
    )
    for _ in range(2):
        report_df = order_lines.publish_daily_loads(warehouse, updates_df)
        assert values(report_df) == [
            (date(2025, 1, 1), 1, 0, True, 1),
            (date(2025, 1, 2), 2, 1, False, 1),
            (date(2025, 1, 3), 1, 0, True, 2),
        ]
        assert values(warehouse.read(order_lines.PUBLISHED_LOADS), "update_id") == [
            (1,),
            (4,),
        ]
        assert values(warehouse.read(order_lines.FAILED_LOADS), "update_id") == [
            (2,),
            (3,),
        ]

    corrected_df = create_df(
        spark, ORDER_UPDATE_SCHEMA, update(2, 25, line()), update(3, 26, line())
    )
    order_lines.publish_daily_loads(warehouse, corrected_df)
    assert values(warehouse.read(order_lines.PUBLISHED_LOADS), "update_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert values(warehouse.read(order_lines.FAILED_LOADS)) == []


def test_daily_publish_accumulates_counts_across_calls_and_retracts_failed_day(
    spark, warehouse
):
    def publish(*rows: dict) -> list[tuple]:
        report_df = order_lines.publish_daily_loads(
            warehouse, create_df(spark, ORDER_UPDATE_SCHEMA, *rows)
        )
        return values(report_df, "published", "published_lines")

    assert publish(update(1, 1, line())) == [(True, 1)]
    assert publish(update(2, 25, line())) == [(True, 2)]
    assert publish(update(1, 1, line()), update(3, 2, line(order_id=None))) == [
        (False, 0)
    ]
    assert publish(update(4, 49, line())) == [(True, 2)]
    assert values(warehouse.read(order_lines.PUBLISHED_LOADS), "update_id") == [
        (2,),
        (4,),
    ]
    assert values(warehouse.read(order_lines.FAILED_LOADS), "update_id") == [(1,), (3,)]
