"""End-to-end refresh tests: quality gates, idempotency and restart recovery."""

from __future__ import annotations

import pyarrow.compute as pc
import pytest

from tests.support import customer, line, product, values, write_extracts
from tests.uploads import (
    read_accepted_uploads,
    build_customer_workbook,
    write_landing_files,
    build_orders_json,
    build_products_csv,
)
from tillwright.plans import queries, tasks
from tillwright.plans.refresh import RefreshFailed, refresh
from tillwright.plans.runs import Run
from tillwright.sources import landing
from tillwright.sources.schemas import snake_case_schema
from tillwright.warehouse import tables
from tillwright.warehouse.inventory import compute_control_totals
from tillwright.warehouse.store import Warehouse

VALID_FILES = {
    "Orders.JSON": build_orders_json(
        line(profit=2.5), line(row_id=2, customer_id="C-9", profit=-1.0)
    ),
    "Customer.xlsx": build_customer_workbook(
        customer(), customer(customer_id="C-2", customer_name=" ")
    ),
    "Products.csv": build_products_csv(
        product(), product(state="South", price_per_product="100.2")
    ),
    "cut off.json": "[{",
    "notes.txt": "not a source",
}


@pytest.fixture(scope="module")
def ingested_dir(tmp_path_factory, sample_dir) -> str:
    """Parse the sample uploads without Spark and write them as raw tables."""
    raw_tables = {
        f"raw_{source.name}": [
            dict(zip(snake_case_schema(source.schema).names, row[1:], strict=True))
            for row in read_accepted_uploads(sample_dir, source)
        ]
        for source in landing.SOURCES
    }
    return write_extracts(tmp_path_factory.mktemp("ingested"), **raw_tables)


def test_core_tables_match_declared_schemas(spark, awkward_dir):
    columns_df = queries.warehouse_schema_checks(spark, awkward_dir)
    expected = [
        (str(table), field.name, field.dataType.simpleString())
        for table in tables.CORE_TABLES
        for field in table.schema
    ]
    assert len(expected) == 102 and values(
        columns_df, "table_name", "column_name", "data_type"
    ) == sorted(expected)
    assert values(columns_df.filter("is_partition"), "table_name", "column_name") == [
        ("gold.fact_order", "year")
    ]
    naming_exceptions_df = columns_df.filter("snake_case = (table_name LIKE 'bronze%')")
    assert values(naming_exceptions_df, "column_name") == [
        ("address",),
        ("email",),
        ("phone",),
    ]


def test_refresh_is_idempotent_and_failed_quality_gate_preserves_tables(
    warehouse, tmp_path
):
    landing_dir = write_landing_files(tmp_path, VALID_FILES)
    refresh(warehouse, landing_dir).raise_on_failure()
    totals = values(compute_control_totals(warehouse))
    assert ("gold.fact_order", 2, 1.5) in totals
    assert values(
        warehouse.spark.table(f"{warehouse.prefix}reports.profit_by_year")
    ) == [(2022, 1.5)]
    assert values(
        warehouse.read(tasks.rejected_files_table(landing.ORDERS)), "file_name"
    ) == [("cut off.json",)]

    rerun = refresh(warehouse, landing_dir)
    assert (
        rerun.run == 2
        and rerun.succeeded
        and values(compute_control_totals(warehouse)) == totals
    )

    invalid_workbook = build_customer_workbook(
        customer(customer_id="C-3", customer_name="123")
    )
    write_landing_files(
        tmp_path,
        {
            "more.xlsx": invalid_workbook,
            "more.csv": build_products_csv(product(product_id="P-2")),
        },
    )
    failed_run = refresh(warehouse, landing_dir)
    assert [outcome.status for outcome in failed_run.outcomes] == ["passed"] * 3 + [
        "failed",
        "passed",
    ] + ["skipped"] * 3
    changed_tables = {
        name
        for name, *_ in set(values(compute_control_totals(warehouse))) - set(totals)
    }
    assert changed_tables == {
        "bronze.customers",
        "bronze.products",
        "silver.dim_product",
    }
    assert ("silver.dim_customer_quarantine", None, None) in values(
        compute_control_totals(warehouse, failed_run.published)
    )
    assert ("blank_name", 1, False, True) in Run.latest(warehouse).outcomes[
        "silver_dim_customer"
    ].findings
    with pytest.raises(RefreshFailed, match=r"silver_dim_customer \(blank_name\)"):
        failed_run.raise_on_failure()


def test_repeatedly_interrupted_run_retries_only_unfinished_tasks(warehouse, tmp_path):
    landing_dir = write_landing_files(tmp_path, VALID_FILES)
    interrupt_points = [
        "silver.dim_product_quarantine",
        "gold.fact_order_quarantine",
        "gold.aggregate_profit",
    ]
    published = []

    def interrupt_on_first_publish(table) -> None:
        published.append(str(table))
        if str(table) in interrupt_points and published.count(str(table)) == 1:
            raise InterruptedError

    def run_refresh():
        reopened = Warehouse(warehouse.spark, warehouse.root, warehouse.prefix)
        return refresh(reopened, landing_dir, on_publish=interrupt_on_first_publish)

    for _ in interrupt_points:
        with pytest.raises(InterruptedError):
            run_refresh()
    result = run_refresh()
    assert (
        result.run == 1
        and result.succeeded
        and result.published == list(tables.CORE_TABLES)
    )
    assert {name for name in published if published.count(name) > 1} == set(
        interrupt_points
    )
    assert values(
        warehouse.read(tables.AGGREGATE_PROFIT), "customer_id", "total_profit"
    ) == [("C-1", 2.5), ("C-9", -1)]


def test_interrupted_run_is_not_resumed_when_inputs_change(warehouse, tmp_path):
    def interrupt_on_dim_product(table) -> None:
        if table == tables.DIM_PRODUCT:
            raise InterruptedError

    landing_dir = write_landing_files(tmp_path, VALID_FILES)
    for price_order in ("text", "value"):
        with pytest.raises(InterruptedError):
            refresh(
                warehouse,
                landing_dir,
                price_order=price_order,
                on_publish=interrupt_on_dim_product,
            )
    write_landing_files(
        tmp_path, {"Orders.JSON": build_orders_json(line(profit=999.0))}
    )
    assert refresh(warehouse, landing_dir).run == 3
    assert values(warehouse.read(tables.AGGREGATE_PROFIT), "total_profit") == [(999.0,)]
