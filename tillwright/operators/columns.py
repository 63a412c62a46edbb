"""Generic column operators that work on any schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwright.functions.text import is_blank, snake_case


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename columns to snake_case. Raise ``ValueError`` if the resulting names collide."""
    names = [snake_case(header) for header in df.columns]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(
            f"Several headers map to the same column name: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def trim_text_columns(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces (U+0020 only) from every string column."""
    return df.selectExpr(
        *(
            (
                f"trim({quoted(name)}) AS {quoted(name)}"
                if data_type == "string"
                else quoted(name)
            )
            for name, data_type in df.dtypes
        )
    )


def split_blank(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows where ``column`` is populated and rows where it is null or empty."""
    is_missing = is_blank(col(column))
    return df.filter(~is_missing), df.filter(is_missing)


def diff_struct_fields(df: DataFrame, before: str, after: str) -> DataFrame:
    """Return one row per field that differs between the struct columns ``before`` and ``after`` (null-safe).

    The two structs are replaced by ``column_name``, ``<before>_value`` and ``<after>_value``.
    """
    fields = df.schema[after].dataType.fieldNames()
    stack_args = ", ".join(
        f"'{name}', {before}.{name}, {after}.{name}" for name in fields
    )
    unpivoted_df = df.selectExpr(
        "*",
        f"stack({len(fields)}, {stack_args}) AS (column_name, {before}_value, {after}_value)",
    )
    return unpivoted_df.filter(f"{before}_value IS DISTINCT FROM {after}_value").drop(
        before, after
    )
