"""Deterministic money arithmetic that is independent of row order.

Amounts arrive as doubles, whose sums depend on how the rows were partitioned. They are therefore
summed as decimals with scale 4 and rounded once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when
from pyspark.sql.types import DecimalType

EXACT_TYPE = DecimalType(38, 4)
DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"


def exact(column: str) -> Column:
    """Convert a column of amounts or exact subtotals to a decimal with scale 4.

    Spark's cast converts each double to a string first. Amounts with at most four decimal
    places skip that conversion, which halves the cost of a sum.
    """
    amount = f"`{column}`"
    return expr(
        f"CASE WHEN abs({amount}) < 1e11 AND rint({amount} * 1e4) / 1e4 = {amount}"
        f" THEN CAST(rint({amount} * 1e4) AS bigint) * 0.0001BD"
        f" ELSE CAST({amount} AS {EXACT_TYPE.simpleString()}) END"
    )


def exact_sum(column: str) -> Column:
    """Return the unrounded decimal sum of a double column, for subtotals that are aggregated further."""
    return F.sum(exact(column))


def round_money(amount: Column) -> Column:
    """Round an amount to cents, half away from zero, and cast it to double: 1.005 becomes 1.01."""
    return F.round(amount, 2).cast("double")


def total(column: str) -> Column:
    """Sum a double column and round once to cents; return null if it has no non-null values."""
    return round_money(exact_sum(column))


def listed_price(text: Column, data_type: str = "double") -> Column:
    """Parse a price in plain decimal notation; return null for formats such as ``$9.5``, ``9,5`` or ``1e3``."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))
