"""Scaling tests for reporting upsert actions on a large table."""

from __future__ import annotations

from tests.support import count_shuffled_rows, values
from tillwright.operators.upserts import UpsertResult


def test_with_actions_does_not_shuffle_unchanged_rows(spark, large_tables):
    target_df = spark.range(5000).selectExpr("id", "if(id < 20, id, NULL) AS update_id")
    changes_df = spark.range(10).selectExpr("id AS update_id", "'updated' AS action")
    result_df = UpsertResult(target_df, changes_df).with_actions(target_df)
    assert count_shuffled_rows(result_df) < 100
    assert values(result_df.groupBy("action").count()) == [
        ("kept", 4990),
        ("updated", 10),
    ]
