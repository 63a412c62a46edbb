"""Initial load of selected core tables from extracts, bypassing the quality gates.

Historical data is rarely clean enough to pass the gates, but incremental and streaming jobs need existing
tables to start from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwright.model import customers, orders, products
from tillwright.model.aggregate import aggregate_profit
from tillwright.model.shop import Shop
from tillwright.warehouse import tables
from tillwright.warehouse.store import Warehouse
from tillwright.warehouse.tables import Table

DIMENSIONS = (tables.DIM_CUSTOMER, tables.DIM_PRODUCT)
STAR_SCHEMA_TABLES = (*DIMENSIONS, tables.FACT_ORDER)


def bootstrap(warehouse: Warehouse, shop: Shop, *target_tables: Table) -> None:
    """Build and write ``target_tables``. Gold tables read stored upstream tables, so include those as well."""

    def write_tables(builders: dict[Table, Callable[[], DataFrame]]) -> None:
        warehouse.replace_all(
            *(
                (table, builder())
                for table, builder in builders.items()
                if table in target_tables
            )
        )

    write_tables(
        {
            tables.BRONZE_ORDERS: lambda: tables.BRONZE_ORDERS.conform(
                shop.raw_orders_in_portions
            ),
            tables.BRONZE_CUSTOMERS: lambda: tables.BRONZE_CUSTOMERS.conform(
                shop.raw_customers
            ),
            tables.BRONZE_PRODUCTS: lambda: tables.BRONZE_PRODUCTS.conform(
                shop.raw_products
            ),
            tables.DIM_CUSTOMER: lambda: shop.dim_customer,
            tables.DIM_CUSTOMER_QUARANTINE: lambda: customers.quarantine(
                shop.raw_customers
            ),
            tables.DIM_PRODUCT: lambda: shop.dim_product,
            tables.DIM_PRODUCT_QUARANTINE: lambda: products.quarantine(
                shop.raw_products
            ),
        }
    )
    write_tables(
        {
            tables.FACT_ORDER: lambda: orders.fact(
                shop.raw_orders_in_portions, *warehouse.dimensions()
            )
        }
    )
    write_tables(
        {
            tables.FACT_ORDER_QUARANTINE: lambda: orders.quarantine(
                warehouse.read(tables.FACT_ORDER)
            ),
            tables.AGGREGATE_PROFIT: lambda: aggregate_profit(
                warehouse.read(tables.FACT_ORDER, in_portions=True)
            ),
        }
    )


def create_temporary_warehouse(shop: Shop, *target_tables: Table) -> Warehouse:
    """Create a warehouse in the scratch space, preloaded with ``target_tables``."""
    warehouse = Warehouse.temporary(shop.spark)
    bootstrap(warehouse, shop, *target_tables)
    return warehouse
