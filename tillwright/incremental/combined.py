"""Apply the order, customer and product feeds together, producing the same result as a full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwright import scratch
from tillwright.incremental import customers, fact_merge, products
from tillwright.incremental.repairs import outdated
from tillwright.incremental.revisions import FACT, FactChangeSet, apply_fact_changes
from tillwright.model.aggregate import reconcile
from tillwright.model.orders import CUSTOMER_ATTRIBUTES, PRODUCT_ATTRIBUTES
from tillwright.model.products import normalize as trimmed_listings
from tillwright.operators import sieve
from tillwright.operators.joins import lookup_join
from tillwright.session import run_concurrently
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import AGGREGATE_PROFIT, Table


def apply_load(
    warehouse: Warehouse,
    order_updates: DataFrame,
    customer_updates: DataFrame,
    product_updates: DataFrame,
) -> None:
    """Apply one batch to both dimensions, the fact table, the aggregate and the quarantine tables.

    Order lines for the batch's customers and products get the new attributes even if their order is unchanged.
    Batches may be replayed or arrive out of order, and an interrupted batch is safe to retry.
    """
    run_concurrently(
        warehouse.spark,
        lambda: customers.upsert_customers(warehouse, customer_updates),
        lambda: products.upsert_products(warehouse, product_updates),
        lambda: fact_merge.quarantine_missing_order_ids(warehouse, order_updates),
    )
    customer_ids = customers.get_valid_updates(customer_updates).select("customer_id")
    product_ids = trimmed_listings(product_updates).select("product_id")
    order_changes, attribute_changes = run_concurrently(
        warehouse.spark,
        lambda: fact_merge.compute_order_changes(warehouse, order_updates),
        lambda: _restate_lines(warehouse, customer_ids, product_ids),
    )
    apply_fact_changes(warehouse, order_changes.before(attribute_changes))


def record_reconciliation(warehouse: Warehouse) -> bool:
    """Reconcile the aggregate with the fact table, write ``ops.reconciliation`` and return whether they match."""
    result_df = reconcile(warehouse.read(FACT), warehouse.read(AGGREGATE_PROFIT))
    return (
        warehouse.replace(Table("ops", "reconciliation", result_df.schema), result_df)
        .first()
        .reconciled
    )


def _restate_lines(
    warehouse: Warehouse, buyers: DataFrame, product_ids: DataFrame
) -> FactChangeSet:
    """Re-enrich lines only for ids with stale attributes, since most updates change no denormalized column."""
    all_versions, (dim_customer, dim_product) = (
        warehouse.read_all_versions(FACT),
        warehouse.dimensions(),
    )
    buyers, product_ids = run_concurrently(
        warehouse.spark,
        lambda: _find_stale_ids(
            all_versions, buyers, dim_customer, CUSTOMER_ATTRIBUTES
        ),
        lambda: _find_stale_ids(
            all_versions, product_ids, dim_product, PRODUCT_ATTRIBUTES
        ),
    )
    lines = scratch.checkpoint(
        sieve.prefilter_by_keys(warehouse.read(FACT), buyers, product_ids)
    )
    flagged = lookup_join(
        lines, buyers.withColumn("named_buyer", lit(True)), "customer_id"
    )
    flagged = lookup_join(
        flagged,
        product_ids.withColumn("named_product", lit(True)),
        "product_id",
        keys_like=lines,
    )
    affected_lines = scratch.checkpoint(
        flagged.filter("named_buyer OR named_product").select(*FACT.columns)
    )
    return outdated(affected_lines, dim_customer, dim_product)


def _find_stale_ids(
    lines: DataFrame, ids: DataFrame, dimension: DataFrame, attributes: tuple[str, ...]
) -> DataFrame:
    """Return the ``ids`` with at least one order line whose attributes differ from the dimension."""
    (key,) = ids.columns
    line_attributes = sieve.prefilter_by_keys(lines, ids).select(key, *attributes)
    mismatches = line_attributes.distinct().subtract(
        sieve.prefilter_by_keys(dimension, ids).select(key, *attributes)
    )
    return scratch.checkpoint(
        mismatches.select(key).distinct().join(ids.distinct(), key)
    )
