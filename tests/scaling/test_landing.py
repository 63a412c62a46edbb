"""Scaling tests for reading many small files from a landing folder."""

from __future__ import annotations

import random

from tests.support import customer, get_physical_plan, product, values
from tests.uploads import (
    build_customer_workbook,
    write_landing_files,
    build_products_csv,
)
from tillwright.sources import csv_files, landing


def test_packs_small_files_into_few_partitions_without_changing_session_config(
    spark, tmp_path
):
    for i in range(640):
        (tmp_path / f"{i}.json").write_text("[]")
    isolated_spark = spark.newSession()
    isolated_spark.conf.unset("spark.sql.files.openCostInBytes")
    original_conf = isolated_spark.conf.getAll
    scan_df = landing.scan(isolated_spark, str(tmp_path), landing.ORDERS)
    assert (
        scan_df.rdd.getNumPartitions() < 20
        and landing.validate_files(scan_df, landing.ORDERS).count() == 640
    )
    assert isolated_spark.conf.getAll == original_conf


def test_scans_small_files_once_from_a_single_listing(spark, tmp_path):
    files = {
        "1.csv": build_products_csv(product()),
        "2.XLSX": build_customer_workbook(customer()),
        "csv": "no extension",
    }
    listing = landing.list_folder(spark, write_landing_files(tmp_path, files))
    (tmp_path / "3.csv").write_text("landed after the listing")
    for source, file_name in (landing.PRODUCTS, "1.csv"), (landing.CUSTOMERS, "2.XLSX"):
        scan_df = landing.scan(spark, listing, source)
        assert get_physical_plan(scan_df).count("FileScan") == 1
        assert values(
            landing.validate_files(scan_df, source), "file_name", "passed"
        ) == [(file_name, True)]


def test_whole_file_and_split_csv_reads_match(spark, tmp_path, monkeypatch):
    # Synthetic fragments for generating malformed CSV content.
    fragments = [
        *(char.encode() for char in ',,,,"""\n\n\r\\ \t\0#aé01\ufeff\ufffe\uffff'),
        b"\r\n",
        b"\xff",
        b"\xe2\x82",
    ]
    rng = random.Random(1)
    contents = [
        b"".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)
    ]
    contents += [
        b"",
        b"\n",
        "\ufeff",
        "\ufeff\n",
        "\ufeff" + build_products_csv(product()),
    ]
    landing_dir = write_landing_files(
        tmp_path, {f"{i}.csv": content for i, content in enumerate(contents)}
    )

    def read_with_limit(max_whole_bytes: int) -> tuple[list, list]:
        monkeypatch.setattr(csv_files, "MAX_WHOLE_BYTES", max_whole_bytes)
        scan_df = landing.scan(spark, landing_dir, landing.PRODUCTS)
        return values(landing.validate_files(scan_df, landing.PRODUCTS)), values(
            landing.data_rows(scan_df)
        )

    validation_results, rows = read_with_limit(0)
    assert len(validation_results) == len(contents) and len(rows) > 500
    assert read_with_limit(1000) == read_with_limit(40) == (validation_results, rows)


def test_small_workbooks_share_arrow_output_batches(spark, tmp_path, large_tables):
    files = {
        f"{i}.xlsx": build_customer_workbook(customer(customer_id=f"C-{i}"))
        for i in range(200)
    }
    customers_df = landing.data_rows(
        landing.scan(spark, write_landing_files(tmp_path, files), landing.CUSTOMERS)
    )
    assert sorted(
        (row.file_id, row["Customer ID"]) for row in customers_df.collect()
    ) == [(n, f"C-{n}") for n in range(200)]
    nodes = [customers_df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(n) for n in range(node.children().size()))
    (arrow_node,) = (node for node in nodes if node.nodeName() == "MapInArrow")
    assert (
        0 < arrow_node.metrics().apply("pythonDataReceived").value() < 600 * len(files)
    )
