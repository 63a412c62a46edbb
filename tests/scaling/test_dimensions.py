"""Scaling tests for building dimensions from large tables with few duplicate IDs."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_equals_table,
    customer,
    product,
    count_shuffled_rows,
    run_sql,
    write_extracts,
)
from tillwright.model.shop import Shop


@pytest.mark.parametrize("name", ["dim_customer", "dim_product"])
def test_shuffles_only_rows_with_duplicate_ids(spark, tmp_path, large_tables, name):
    ids = [*(f"K-{i}" for i in range(1000)), "K-1", " K-2", "k-3", None, None]
    customers = [
        customer(customer_id=key, city=str(2000 - index))
        for index, key in enumerate(ids)
    ]
    products = [
        product(product_id=key, price_per_product=str(2000 - index))
        for index, key in enumerate(ids)
    ]
    data_dir = write_extracts(
        tmp_path,
        raw_customers=customers + customers[:1],
        raw_products=products + products[:1],
    )
    dimension_df = getattr(Shop(spark, data_dir), name)
    assert count_shuffled_rows(dimension_df) < 100
    assert_equals_table(dimension_df, run_sql(data_dir, name))
