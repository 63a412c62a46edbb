"""The star schema as lazy views over a directory of extracts, for reports that need no materialized tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.money import exact_sum
from tillwright.model import customers, orders, products
from tillwright.session import read_with_bounded_partitions
from tillwright.sources.extracts import read_extract


class Shop:
    """The extracts in ``data_dir`` and the tables derived from them.

    The fact table has four variants, so that a report joins only the dimensions it uses.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def extract(self, name: str) -> DataFrame:
        """Read an extract by name, such as ``raw_orders`` or ``order_updates``."""
        return read_extract(self.spark, self.data_dir, name)

    @cached_property
    def raw_orders(self) -> DataFrame:
        """Raw order lines."""
        return self.extract("raw_orders")

    @cached_property
    def raw_orders_in_portions(self) -> DataFrame:
        """:attr:`raw_orders` with bounded partition sizes, for write jobs that must sort each partition."""
        return read_with_bounded_partitions(
            self.spark,
            lambda session: read_extract(session, self.data_dir, "raw_orders"),
        )

    @cached_property
    def raw_customers(self) -> DataFrame:
        """Raw customer rows."""
        return self.extract("raw_customers")

    @cached_property
    def raw_products(self) -> DataFrame:
        """Raw product listings."""
        return self.extract("raw_products")

    @cached_property
    def dim_customer(self) -> DataFrame:
        """The customer dimension."""
        return customers.dimension(self.raw_customers)

    @cached_property
    def dim_product(self) -> DataFrame:
        """The product dimension."""
        return products.dimension(self.raw_products)

    @cached_property
    def lines(self) -> DataFrame:
        """The fact table without dimension attributes."""
        return orders.parse_order_lines(self.raw_orders)

    @cached_property
    def customer_lines(self) -> DataFrame:
        """The fact table with customer attributes only."""
        return orders.with_customers(self.lines, self.dim_customer)

    @cached_property
    def product_lines(self) -> DataFrame:
        """The fact table with product attributes only."""
        return orders.with_products(self.lines, self.dim_product)

    @cached_property
    def fact(self) -> DataFrame:
        """The fact table with both customer and product attributes."""
        return orders.fact(self.raw_orders, self.dim_customer, self.dim_product)

    def customer_profits(self, *group_cols: str) -> DataFrame:
        """Sum profit by customer and ``group_cols``. Use instead of :attr:`customer_lines` for profit totals."""
        return self._summed_then_joined(
            self.dim_customer, "customer_id", orders.CUSTOMER_ATTRIBUTES, group_cols
        )

    def product_profits(self, *group_cols: str) -> DataFrame:
        """Sum profit by product and ``group_cols``. Use instead of :attr:`product_lines` for profit totals."""
        return self._summed_then_joined(
            self.dim_product, "product_id", orders.PRODUCT_ATTRIBUTES, group_cols
        )

    def _summed_then_joined(
        self,
        dimension_df: DataFrame,
        on: str,
        attributes: tuple[str, ...],
        group_cols: tuple[str, ...],
    ) -> DataFrame:
        """Pre-aggregate exact profit before joining the dimension, to reduce the row count and avoid key skew."""
        profits_df = self.lines.groupBy(on, *group_cols).agg(
            exact_sum("profit").alias("profit")
        )
        return profits_df.join(dimension_df.select(on, *attributes), on, "left")
