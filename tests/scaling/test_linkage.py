"""Scaling tests for record linkage when few accounts share a blocking key."""

from __future__ import annotations

from pyspark.sql.functions import struct

from tests.support import count_shuffled_rows, values
from tillwright.learning import linkage


def test_profiles_without_shared_blocking_keys_are_not_shuffled(spark, large_tables):
    # The profiles are synthetic. Only the first two share a value (the phone number).
    unique_columns = [
        f"string(id) AS {name}"
        for name in ("customer_id", "name", "email", "address", "area")
    ]
    accounts_df = spark.range(2000).selectExpr(
        *unique_columns, "string(greatest(id, 1)) AS phone"
    )
    pairs_df = linkage._generate_leader_pairs(
        accounts_df.select(struct("*").alias("profile"))
    )
    assert count_shuffled_rows(pairs_df) < 200
    assert set(values(pairs_df, "first.customer_id", "second.customer_id")) == {
        ("0", "1")
    }
