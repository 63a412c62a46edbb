"""Tests for the command-line interface."""

from __future__ import annotations

from tests.support import customer, line, product, update, values, write_extracts
from tests.uploads import write_landing_files, build_orders_json
from tillwright.cli import main


def test_failed_quality_gate_returns_nonzero_exit_code(spark, tmp_path, capsys):
    landing_dir = write_landing_files(
        tmp_path / "landing", {"orders.json": build_orders_json(line())}
    )
    assert (
        main(
            [
                "refresh",
                landing_dir,
                "--warehouse",
                str(tmp_path / "tables"),
                "--prefix",
                "gated_",
            ]
        )
        == 1
    )
    statuses = [row.split() for row in capsys.readouterr().out.splitlines()]
    assert statuses[:2] == [
        ["bronze_orders", "passed"],
        ["bronze_customers", "failed", "has_rows"],
    ]


def test_late_arriving_product_appears_in_reports(spark, tmp_path, capsys):
    data_dir = write_extracts(
        tmp_path,
        raw_orders=[line(profit=7.25)],
        raw_customers=[customer()],
        product_updates=[update(1, 0, product())],
    )
    updates_path = f"{data_dir}/product_updates.parquet"
    sql_command = ["sql", "SELECT sub_category, profit FROM late_gold.fact_order"]
    for command in (
        ["bootstrap", data_dir],
        ["apply", "products", updates_path],
        ["repair"],
        ["report"],
        ["compact"],
        sql_command,
    ):
        assert (
            main(
                [*command, "--warehouse", str(tmp_path / "tables"), "--prefix", "late_"]
            )
            == 0
        )
    output = capsys.readouterr().out.replace(" ", "")
    assert "|2022|Yard|7.25|" in output and "|Shade|7.25|" in output


def test_each_stream_run_ingests_only_new_files(spark, tmp_path):
    for row_id in (1, 2):
        landing_dir = write_landing_files(
            tmp_path / "inbox",
            {f"{row_id}.json": build_orders_json(line(row_id=row_id))},
        )
        assert (
            main(
                [
                    "stream",
                    "order-files",
                    landing_dir,
                    "--warehouse",
                    str(tmp_path / "tables"),
                    "--prefix",
                    "live_",
                ]
            )
            == 0
        )
    assert values(spark.table("live_bronze.orders"), "Row ID", "batch_id") == [
        (1, 0),
        (2, 1),
    ]


def test_lists_named_query_and_saves_its_output(spark, tmp_path, capsys):
    assert main(["list"]) == 0 and "profit_by_year " in capsys.readouterr().out
    data_dir = write_extracts(tmp_path, raw_orders=[line(), line()])
    assert (
        main(["query", "profit_by_year", data_dir, "--output", f"{data_dir}/result"])
        == 0
    )
    assert values(spark.read.parquet(f"{data_dir}/result")) == [(2022, 2.0)]
