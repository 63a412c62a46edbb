"""Customer and product dimension audits: cleaning changes, duplicate conflicts and unreferenced rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    min_by,
    struct,
    zeroifnull,
)

from tillwright.functions.money import listed_price
from tillwright.functions.text import normalize_key
from tillwright.model import customers, products
from tillwright.operators.columns import diff_struct_fields, snake_case_columns


def cleaning_changes(raw_customers_df: DataFrame) -> DataFrame:
    """Return the before and after values of each field changed by cleaning, for customer rows that have a name."""
    with_raw_df = snake_case_columns(raw_customers_df).withColumn(
        "raw", struct(*customers.COLUMNS)
    )
    cleaned_df = customers.clean_rows(with_raw_df).select(
        "customer_id", "raw", struct(*customers.COLUMNS).alias("clean")
    )
    return diff_struct_fields(cleaned_df, "raw", "clean")


def customer_conflicts(raw_customers_df: DataFrame) -> DataFrame:
    """Return the customer ids that are duplicated after cleaning, and the columns with conflicting values."""
    variants_df = (
        customers.clean_rows(raw_customers_df).groupBy(*customers.COLUMNS).count()
    )
    conflict_exprs = [
        expr(
            f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        )
        for name in customers.ATTRIBUTES
    ]
    per_id_df = variants_df.groupBy("customer_id").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_rows"),
        concat_ws(",", *conflict_exprs).alias("conflicting_columns"),
    )
    return per_id_df.filter(col("row_count") > 1)


def price_conflicts(raw_products_df: DataFrame) -> DataFrame:
    """Summarize listings per duplicate product id, flagging where lexicographic order picks the wrong price."""
    price = listed_price(col("price_per_product"))
    listings_df = (
        products.select_listings(raw_products_df)
        .filter(col("product_id").isNotNull())
        .withColumn("price", price)
    )
    lexicographic_min_price = min_by("price", struct("price_per_product"))
    per_id_df = listings_df.groupBy("product_id").agg(
        count("*").alias("row_count"),
        count_distinct("state").alias("state_count"),
        count_distinct("category").alias("category_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        count_if(col("price").isNull()).alias("unreadable_prices"),
        (~lexicographic_min_price.eqNullSafe(F.min("price"))).alias(
            "text_order_differs"
        ),
    )
    return per_id_df.filter(col("row_count") > 1)


def find_unreferenced_rows(
    lines_df: DataFrame, dim_customer_df: DataFrame, dim_product_df: DataFrame
) -> DataFrame:
    """Return unreferenced customers and products, counting order lines whose key differs only in case or spaces."""
    return _find_unreferenced(lines_df, dim_customer_df, "customer").unionByName(
        _find_unreferenced(lines_df, dim_product_df, "product")
    )


def _find_unreferenced(
    lines_df: DataFrame, dim_df: DataFrame, dim_name: str
) -> DataFrame:
    key = f"{dim_name}_id"
    normalized_key = normalize_key(col(key)).alias("folded")
    key_counts_df = lines_df.filter(col(key).isNotNull()).groupBy(key).count()
    normalized_counts_df = key_counts_df.groupBy(normalized_key).agg(
        F.sum("count").alias("lines")
    )
    members_df = dim_df.filter(col(key).isNotNull()).select(
        key, f"{dim_name}_name", normalized_key
    )
    unreferenced_df = members_df.join(key_counts_df, key, "left").filter(
        col("count").isNull()
    )
    return unreferenced_df.join(normalized_counts_df, "folded", "left").select(
        lit(dim_name).alias("dimension"),
        col(key).alias("key_value"),
        col(f"{dim_name}_name").alias("display_name"),
        zeroifnull("lines").alias("misspelled_lines"),
    )
