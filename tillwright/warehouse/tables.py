"""Definitions of the ten core tables, and the ``Table`` class that jobs use to define their own."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, IntegerType, StructType

from tillwright.functions.text import snake_case
from tillwright.operators.columns import snake_case_columns
from tillwright.sources import schemas
from tillwright.sources.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema

INT, DATE = IntegerType(), DateType()


@dataclass(frozen=True)
class Table:
    """A warehouse table definition: layer, name, read schema and partition columns.

    ``key`` lists the merge key columns used to apply change sets; it need not be unique. Files are sorted by
    the first key column.
    """

    layer: str
    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return self.schema.fieldNames()

    def to_json(self) -> str:
        """Serialize the table definition to JSON."""
        return json.dumps(vars(self) | {"schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, json_str: str) -> Table:
        """Deserialize a table definition produced by :meth:`to_json`."""
        metadata = json.loads(json_str)
        schema = StructType.fromJson(metadata["schema"])
        return cls(
            metadata["layer"],
            metadata["name"],
            schema,
            tuple(metadata["partition_by"]),
            tuple(metadata["key"]),
        )

    def plus(self, *extra_schemas: StructType) -> Table:
        """Return a copy with additional columns, which read as null for rows stored without them."""
        return replace(self, schema=build_schema(self.schema, *extra_schemas))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df``, matching on snake_case names and restoring source headers."""
        return (
            snake_case_columns(df)
            .select(*map(snake_case, self.columns))
            .toDF(*self.columns)
        )


# Identifies the source file of a bronze row.
PROVENANCE_SCHEMA = build_schema({"file_id": LONG, "file_name": STRING})
# Identifies the update that produced a row. Null in rows from a full refresh, which any update supersedes.
VERSION_SCHEMA = build_schema({"update_id": LONG, "changed_at": TIMESTAMP})

FACT_SCHEMA = build_schema(
    {
        field.name: DATE if field.name.endswith("_date") else field.dataType
        for field in schemas.ORDER_SCHEMA
    },
    {"year": INT, "profit_rounded": DOUBLE},
    dict.fromkeys(["customer_name", "country", "category", "sub_category"], STRING),
)
AGGREGATE_SCHEMA = build_schema(
    {"year": INT},
    dict.fromkeys(["category", "sub_category", "customer_id", "customer_name"], STRING),
    {"total_profit": DOUBLE},
)

# Fact rows that share this key belong to the same version of an order and have the same attributes.
FACT_KEY = ("order_id", "year", "customer_id", "product_id")

BRONZE_ORDERS = Table(
    "bronze", "orders", schemas.ORDER_SOURCE_SCHEMA, key=("Order ID", "Row ID")
)
BRONZE_CUSTOMERS = Table("bronze", "customers", schemas.CUSTOMER_SOURCE_SCHEMA)
BRONZE_PRODUCTS = Table(
    "bronze", "products", schemas.PRODUCT_SOURCE_SCHEMA, key=("Product ID",)
)
DIM_CUSTOMER = Table(
    "silver", "dim_customer", schemas.CUSTOMER_SCHEMA, key=("customer_id",)
)
DIM_CUSTOMER_QUARANTINE = Table(
    "silver", "dim_customer_quarantine", schemas.CUSTOMER_SCHEMA
)
DIM_PRODUCT = Table(
    "silver", "dim_product", schemas.PRODUCT_SCHEMA, key=("product_id",)
)
DIM_PRODUCT_QUARANTINE = Table(
    "silver", "dim_product_quarantine", schemas.PRODUCT_SCHEMA, key=("product_id",)
)
FACT_ORDER = Table(
    "gold", "fact_order", FACT_SCHEMA, partition_by=("year",), key=FACT_KEY
)
FACT_ORDER_QUARANTINE = Table(
    "gold", "fact_order_quarantine", FACT_SCHEMA, key=FACT_KEY
)
AGGREGATE_PROFIT = Table(
    "gold",
    "aggregate_profit",
    AGGREGATE_SCHEMA,
    key=("customer_id", "year", "category", "sub_category"),
)

BRONZE_TABLES = {
    table.name: table for table in (BRONZE_ORDERS, BRONZE_CUSTOMERS, BRONZE_PRODUCTS)
}
CORE_TABLES = (
    *BRONZE_TABLES.values(),
    DIM_CUSTOMER,
    DIM_CUSTOMER_QUARANTINE,
    DIM_PRODUCT,
    DIM_PRODUCT_QUARANTINE,
    FACT_ORDER,
    FACT_ORDER_QUARANTINE,
    AGGREGATE_PROFIT,
)
