"""Scaling tests for generating text similarity signatures within a large block."""

from __future__ import annotations

from tillwright.operators import similarity


def test_signature_generation_bounds_task_size_and_prunes_singleton_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "TEXTS_PER_TASK", 50)
    text_expr = "concat(left(md5(string(greatest(id, 1))), 15), id % 2)"
    spellings_df = spark.range(500).selectExpr(
        f"struct(0 AS block, {text_expr} AS text) AS spelling"
    )
    buckets_df = similarity._shared_buckets(spellings_df, 2)
    assert buckets_df.rdd.getNumPartitions() >= 10 and buckets_df.count() < 2000
    assert buckets_df.groupBy("bucket").count().filter("count = 2").count() > 0
