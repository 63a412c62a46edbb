"""The declared schemas of the three sources, and of the feeds and archives derived from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillwright.functions.text import snake_case

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()


def build_schema(*parts: StructType | Mapping[str, DataType]) -> StructType:
    """Concatenate schemas or name-to-type mappings in order. Fields built from mappings are nullable."""
    fields = []
    for part in parts:
        fields += (
            part.fields
            if isinstance(part, StructType)
            else [StructField(*item) for item in part.items()]
        )
    return StructType(fields)


def snake_case_schema(schema: StructType) -> StructType:
    """Convert a source schema's column names to the snake_case names used in the silver and gold layers."""
    return build_schema({snake_case(field.name): field.dataType for field in schema})


# Headers and types of the source files, in file order, and each source's required headers.
ORDER_SOURCE_SCHEMA = build_schema(
    {
        "Row ID": LONG,
        "Order ID": STRING,
        "Order Date": STRING,
        "Ship Date": STRING,
        "Ship Mode": STRING,
        "Customer ID": STRING,
        "Product ID": STRING,
        "Quantity": LONG,
        "Price": DOUBLE,
        "Discount": DOUBLE,
        "Profit": DOUBLE,
    }
)
CUSTOMER_HEADERS = (
    "Customer ID",
    "Customer Name",
    "email",
    "phone",
    "address",
    "Segment",
    "Country",
    "City",
    "State",
    "Postal Code",
    "Region",
)
PRODUCT_HEADERS = (
    "Product ID",
    "Category",
    "Sub-Category",
    "Product Name",
    "State",
    "Price per product",
)
ORDER_REQUIRED_COLUMNS = tuple(ORDER_SOURCE_SCHEMA.names)
CUSTOMER_REQUIRED_COLUMNS = (
    "Customer ID",
    "Customer Name",
    "email",
    "Segment",
    "Country",
    "City",
    "State",
    "Region",
)
PRODUCT_REQUIRED_COLUMNS = ("Product ID", "Category", "Sub-Category", "Product Name")

CUSTOMER_SOURCE_SCHEMA = build_schema(dict.fromkeys(CUSTOMER_HEADERS, STRING))
PRODUCT_SOURCE_SCHEMA = build_schema(dict.fromkeys(PRODUCT_HEADERS, STRING))

ORDER_SCHEMA = snake_case_schema(ORDER_SOURCE_SCHEMA)
CUSTOMER_SCHEMA = snake_case_schema(CUSTOMER_SOURCE_SCHEMA)
PRODUCT_SCHEMA = snake_case_schema(PRODUCT_SOURCE_SCHEMA)

# A feed row is a source row prefixed with these metadata columns. Rows that share an update_id are redeliveries.
UPDATE_METADATA_SCHEMA = build_schema(
    {"update_id": LONG, "changed_at": TIMESTAMP, "received_at": TIMESTAMP}
)
ORDER_UPDATE_SCHEMA = build_schema(UPDATE_METADATA_SCHEMA, ORDER_SCHEMA)
CUSTOMER_UPDATE_SCHEMA = build_schema(UPDATE_METADATA_SCHEMA, CUSTOMER_SCHEMA)
PRODUCT_UPDATE_SCHEMA = build_schema(UPDATE_METADATA_SCHEMA, PRODUCT_SCHEMA)

# An archive holds one uploaded file per row.
UPLOAD_METADATA_SCHEMA = build_schema(
    {"file_id": LONG, "file_name": STRING, "landed_at": TIMESTAMP}
)
TEXT_ARCHIVE_SCHEMA = build_schema(UPLOAD_METADATA_SCHEMA, {"body": STRING})
BINARY_ARCHIVE_SCHEMA = build_schema(UPLOAD_METADATA_SCHEMA, {"body": BinaryType()})
