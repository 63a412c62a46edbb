"""Column expressions for parsing order system dates and working with calendar months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, substring_index, trunc, when

# Source date format: day/month/year. Year 0000 is invalid.
DAY_FIRST_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d\d\d\d\z"


def parse_day_first(text: Column) -> Column:
    """Parse a day-first date such as ``5/3/2022`` or ``05/03/2022``; return null for other formats or invalid dates.

    Casting the reordered parts is faster than Spark's pattern parser and is independent of session settings.
    """
    day = substring_index(text, "/", 1)
    year = substring_index(text, "/", -1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    return when(
        text.rlike(DAY_FIRST_PATTERN), concat_ws("-", year, month, day).try_cast("date")
    )


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_index(date: Column) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date) * 12 + F.month(date) - 1
