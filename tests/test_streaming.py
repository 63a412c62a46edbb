"""Tests that streams neither lose nor duplicate rows on a crash between applying a batch and committing it."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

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
)
from tests.uploads import read_accepted_uploads, write_landing_files, build_orders_json
from tillwright.incremental.loads import split_into_loads
from tillwright.model.shop import Shop
from tillwright.plans.bootstrap import create_temporary_warehouse
from tillwright.sources import landing
from tillwright.sources.schemas import (
    CUSTOMER_UPDATE_SCHEMA,
    CUSTOMER_SCHEMA,
    ORDER_UPDATE_SCHEMA,
    PRODUCT_UPDATE_SCHEMA,
    PRODUCT_SCHEMA,
)
from tillwright.streaming import (
    dimensions,
    jobs,
    late_customers,
    order_feed,
    order_files,
    queries,
)
from tillwright.streaming.jobs import StreamJob, read_feed
from tillwright.warehouse.tables import DIM_CUSTOMER, DIM_PRODUCT


@pytest.fixture
def crashes(monkeypatch) -> list[int]:
    """Make each stream run crash after applying a batch, then restart. Return the crashed batch IDs."""
    original_catch_up = StreamJob.catch_up
    crashed_batch_ids = []

    def crash_then_recover(job: StreamJob) -> None:
        def apply_then_crash(batch_df, batch_id):
            job.apply(batch_df, batch_id)
            crashed_batch_ids.append(batch_id)
            raise InterruptedError("crashed on purpose")

        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            original_catch_up(replace(job, apply=apply_then_crash))
        original_catch_up(job)

    monkeypatch.setattr(StreamJob, "catch_up", crash_then_recover)
    return crashed_batch_ids


def test_files_are_ingested_exactly_once_despite_crashes(spark, sample_dir, crashes):
    assert values(
        queries.stream_order_file_ingest(spark, sample_dir)
    ) == read_accepted_uploads(sample_dir, landing.ORDERS)
    assert crashes == [0, 1, 2]


def test_rejected_files_are_recorded_without_stopping_the_stream(warehouse, tmp_path):
    document = build_orders_json(line())
    landing_dir = write_landing_files(
        tmp_path,
        {"1.json": document, "2.json": "[{", "3.json": "", "4 [copy]*.json": document},
    )
    query = order_files.ingest_order_files(
        warehouse, landing_dir, files_per_batch=1
    ).start(every="0 seconds")
    query.processAllAvailable()
    query.stop()
    for _ in range(2):
        order_files.reject_empty_files(warehouse, landing_dir)
    assert values(warehouse.read(order_files.STREAMED_ORDERS), "file_id") == [
        (1,),
        (4,),
    ]
    assert values(
        warehouse.read(order_files.REJECTED_ORDER_FILES), "file_id", "readable"
    ) == [(2, False), (3, False)]


def test_late_redelivery_does_not_duplicate_fact_or_quarantine_rows(
    spark, warehouse, tmp_path
):
    warehouse.replace(DIM_CUSTOMER, create_df(spark, CUSTOMER_SCHEMA, customer()))
    warehouse.replace(DIM_PRODUCT, create_df(spark, PRODUCT_SCHEMA, product()))
    job = order_feed.enrich_updates(
        warehouse, read_feed(spark, str(tmp_path), ORDER_UPDATE_SCHEMA)
    )
    unmatched = update(1, 0, line(customer_id="C-9"))
    for batch in (
        [unmatched] * 50,
        [update(2, 9000, line(order_date=None))],
        [unmatched],
    ):
        create_df(spark, ORDER_UPDATE_SCHEMA, *batch).write.parquet(
            str(tmp_path), mode="append"
        )
        job.catch_up()
    assert values(warehouse.read(order_feed.ENRICHED_LINES), "update_id", "year") == [
        (1, 2022),
        (2, None),
    ]
    assert values(warehouse.read(order_feed.UNMATCHED_LINES), "update_id") == [(1,)]


def test_earlier_customer_record_updates_match_regardless_of_lateness(
    spark, warehouse, tmp_path
):
    warehouse.replace(DIM_CUSTOMER, create_df(spark, CUSTOMER_SCHEMA, customer()))
    orders_dir = write_landing_files(tmp_path / "orders", {})
    customers_dir = write_landing_files(tmp_path / "customers", {})
    streams = read_feed(spark, orders_dir, ORDER_UPDATE_SCHEMA), read_feed(
        spark, customers_dir, CUSTOMER_UPDATE_SCHEMA
    )
    job = late_customers.match_late_customers(warehouse, *streams)

    def process_batch(input_dir, schema, *rows) -> list[tuple]:
        create_df(spark, schema, *rows).write.parquet(input_dir, mode="append")
        job.catch_up()
        return read_matches()

    def process_customer_updates(*records) -> list[tuple]:
        updates = [
            update(update_id, hour, customer(customer_id=customer_id))
            for update_id, hour, customer_id in records
        ]
        return process_batch(customers_dir, CUSTOMER_UPDATE_SCHEMA, *updates)

    def read_matches() -> list[tuple]:
        return values(
            warehouse.read(late_customers.LATE_CUSTOMER_MATCHES),
            "customer_id",
            "customer_update_id",
            "wait_seconds",
        )

    order_hours = {"C-1": 0, "SOON": 0, "LAST": 0, "LATE": 0, "OPEN": 900}
    order_updates = [
        update(update_id, hour, line(customer_id=customer_id))
        for update_id, (customer_id, hour) in enumerate(order_hours.items())
    ]
    assert process_batch(orders_dir, ORDER_UPDATE_SCHEMA, *order_updates) == []
    assert process_customer_updates((11, 2, "soon"), (15, 9000, "LAST")) == [
        ("SOON", 11, 7200)
    ]

    expected_matches = [("LAST", 12, 168 * 3600), ("SOON", 10, 3600)]
    assert (
        process_customer_updates(
            (10, 1, "SOON"), (12, 168, "LAST"), (13, 168.001, "LATE"), (14, 171, "C-1")
        )
        == expected_matches
    )
    late_customers.flush_pending_lines(warehouse)
    assert read_matches() == sorted(
        [*expected_matches, ("LATE", None, None), ("OPEN", None, None)]
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_matches_are_independent_of_batching_and_file_order(
    spark, awkward_dir, tmp_path, direction
):
    shop, streams = Shop(spark, awkward_dir), []
    for name, step in (("order_updates", 1), ("customer_updates", direction)):
        for batch_df in split_into_loads(shop.extract(name), 3)[::step]:
            batch_df.coalesce(1).write.parquet(str(tmp_path / name), mode="append")
        streams.append(
            read_feed(
                spark,
                str(tmp_path / name),
                shop.extract(name).schema,
                files_per_batch=1,
            )
        )
    warehouse = create_temporary_warehouse(shop, DIM_CUSTOMER)
    late_customers.match_late_customers(warehouse, *streams).catch_up()
    late_customers.flush_pending_lines(warehouse)
    assert_equals_table(
        warehouse.read(late_customers.LATE_CUSTOMER_MATCHES),
        run_sql(awkward_dir, "stream_late_customer_match"),
    )


def test_single_row_batch_writes_one_row_per_table(spark, sample_dir, tmp_path):
    shop = Shop(spark, sample_dir)
    warehouse = create_temporary_warehouse(shop, DIM_CUSTOMER)
    dimensions.initialize_listings(warehouse, shop.raw_products)
    counts_before = get_file_row_counts(warehouse.root)
    feeds = {
        dimensions.track_customers: create_df(
            spark, CUSTOMER_UPDATE_SCHEMA, update(1, 0, customer())
        ),
        dimensions.track_lowest_prices: create_df(
            spark, PRODUCT_UPDATE_SCHEMA, update(1, 0, product())
        ),
    }
    for create_job, feed_df in feeds.items():
        feed_df.write.parquet(input_dir := str(tmp_path / create_job.__name__))
        create_job(warehouse, read_feed(spark, input_dir, feed_df.schema)).catch_up()
    assert count_added_rows(counts_before, warehouse.root) == 3


def test_deduplication_retains_one_state_row_per_update(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "THINNING_SPAN", "1 millisecond")
    for update_id in (1, 1, 2, 3, 1):
        create_df(spark, ORDER_UPDATE_SCHEMA, update(update_id, 0, line())).coalesce(
            1
        ).write.parquet(str(tmp_path), "append")
    output_rows = []
    feed_df = read_feed(spark, str(tmp_path), ORDER_UPDATE_SCHEMA, files_per_batch=1)
    job = StreamJob(
        "once",
        warehouse,
        jobs.deduplicate_updates(feed_df),
        lambda batch_df, _: output_rows.extend(batch_df.collect()),
        1,
    )
    query = job.start(every="0 seconds")
    query.processAllAvailable()
    query.stop()
    state_counts = {
        state.operatorName: state.numRowsTotal
        for state in query.lastProgress.stateOperators
    }
    assert (
        [row.update_id for row in output_rows] == [1, 2, 3]
        and state_counts["dedupe"] == 3
        and state_counts["dedupeWithinWatermark"] < 3
    )
