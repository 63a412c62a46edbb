"""Tests for which input files a backfill reads."""

from __future__ import annotations

from tests.support import customer, line, product, write_extracts
from tillwright.incremental import queries, repairs


def test_backfill_reuses_cleaned_customers_from_silver(spark, tmp_path, monkeypatch):
    data_dir = write_extracts(
        tmp_path,
        raw_orders=[line()],
        raw_customers=[customer()],
        raw_products=[product()],
    )
    input_files = []
    monkeypatch.setattr(
        repairs,
        "backfill_year",
        lambda _, year, customers_df, products_df: input_files.extend(
            customers_df.inputFiles()
        ),
    )
    queries.fact_year_backfill(spark, data_dir)
    assert input_files and all("/silver/dim_customer/" in path for path in input_files)
