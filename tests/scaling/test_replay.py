"""Scaling tests for replaying quarantined order lines against dimensions too large to broadcast."""

from __future__ import annotations

import random

from tests.support import (
    customer,
    line,
    product,
    count_shuffled_rows,
    values,
    write_extracts,
)
from tillwright.incremental import repairs
from tillwright.model import orders
from tillwright.model.shop import Shop
from tillwright.plans.bootstrap import (
    DIMENSIONS,
    STAR_SCHEMA_TABLES,
    create_temporary_warehouse,
)
from tillwright.session import settings_changed
from tillwright.warehouse.tables import FACT_ORDER, FACT_ORDER_QUARANTINE


def test_replay_with_few_late_arriving_keys_does_not_shuffle_order_lines(
    spark, tmp_path_factory, large_tables, monkeypatch
):
    rng = random.Random(1)
    order_lines = [line(order_id=rng.randbytes(80).hex()) for _ in range(1000)] + [
        line(row_id=2, customer_id=None)
    ]
    customers = [
        customer(customer_id=f"C-{n}", country=rng.randbytes(1000).hex())
        for n in range(100)
    ]
    products = [
        product(product_id=f"P-{n}", category=rng.randbytes(1000).hex())
        for n in range(100)
    ]
    initial_shop = Shop(
        spark, write_extracts(tmp_path_factory.mktemp("early"), raw_orders=order_lines)
    )
    late_shop = Shop(
        spark,
        write_extracts(
            tmp_path_factory.mktemp("late"),
            raw_customers=customers,
            raw_products=products,
        ),
    )
    warehouse = create_temporary_warehouse(
        initial_shop, *STAR_SCHEMA_TABLES, FACT_ORDER_QUARANTINE
    )
    dimensions = create_temporary_warehouse(late_shop, *DIMENSIONS).dimensions()
    original_enrich = orders.enrich
    shuffled_counts = []

    def spy_enrich(*args, **kwargs):
        enriched_df = original_enrich(*args, **kwargs)
        shuffled_counts.append(count_shuffled_rows(enriched_df))
        return enriched_df

    monkeypatch.setattr(orders, "enrich", spy_enrich)
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        replayed_df = repairs.replay_quarantine(warehouse, *dimensions)
    assert 0 < sum(shuffled_counts) < 500
    assert values(replayed_df, "row_id", "resolved") == [(1, True)] * 1000 + [
        (2, False)
    ]
    assert values(warehouse.read(FACT_ORDER_QUARANTINE), "row_id") == [(2,)]
    assert warehouse.read(FACT_ORDER).count() == 1001
