"""Tests for importance resampling: sampling distribution and accuracy on held-out labels."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    load_sample_labels,
    with_duplicate_and_null_ids,
)
from tests.support import values
from tillwright.llm import quality, queries
from tillwright.session import create_literal_df


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int").selectExpr(
        "*", "'other' AS text", "7 AS label"
    )


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark, sample_dir):
    train_labels_df = queries.read_table(spark, sample_dir, "labels").filter(
        "doc_id % 2 = 0"
    )
    kept_by_id = dict(
        values(
            quality.importance_resample(
                queries.read_table(spark, sample_dir, "documents"), train_labels_df
            ),
            "doc_id",
            "kept",
        )
    )
    held_out = {
        doc_id: label
        for doc_id, label in load_sample_labels(sample_dir, "quality").items()
        if doc_id % 2
    }
    confusion = Counter(
        (label, kept_by_id[doc_id]) for doc_id, label in held_out.items()
    )
    assert confusion[1, False] == 0 and confusion[0, False] >= 9 * max(
        confusion[0, True], 1
    )


def test_keeps_documents_with_highest_sample_keys(spark, sample_dir):
    rows = sorted(
        queries.quality_resampling(spark, sample_dir).collect(),
        key=lambda row: -row.sample_key,
    )
    assert [row.place for row in rows] == list(range(1, len(rows) + 1))
    assert [row.kept for row in rows] == sorted(
        (row.kept for row in rows), reverse=True
    )
    assert rows[0].kept and not rows[-1].kept


def test_gumbel_top_k_samples_in_proportion_to_weight(spark):
    weights_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "log(1 + 2 * (id % 2)) AS log_weight"
    )
    sampled_ids = values(
        quality.gumbel_top_k(weights_df, 2000).filter("kept"), "doc_id"
    )
    assert len(sampled_ids) == 2000 and sum(
        doc_id % 2 for (doc_id,) in sampled_ids
    ) == pytest.approx(1500, abs=60)
    assert sampled_ids == values(
        quality.gumbel_top_k(weights_df.repartition(3), 2000).filter("kept"), "doc_id"
    )


@pytest.mark.parametrize(("labelled", "keep"), [(False, None), (True, None), (True, 3)])
def test_without_negative_labels_only_texts_with_no_words_are_ineligible(
    spark, labelled, keep
):
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, generate_text(1, 50_000), *[generate_text(2, 40)] * 3]
    )
    last_id = list(texts)[-1]
    labels_df = labels(
        spark,
        [(last_id, 1), (last_id, 0), (None, 0), (123_456, 0), (list(texts)[4], None)]
        * labelled,
    )
    sample_df = quality.importance_resample(
        documents(spark, with_duplicate_and_null_ids(texts)), labels_df, keep=keep
    )
    kept_by_id = dict(values(sample_df, "doc_id", "kept"))
    assert kept_by_id.keys() == texts.keys() and not any(
        kept_by_id[doc_id] for doc_id in list(texts)[:3]
    )
    assert sum(kept_by_id.values()) == (keep or len(texts) - 3)


def test_empty_input_returns_no_rows(spark):
    assert (
        values(
            quality.importance_resample(documents(spark, {}), labels(spark, [(1, 1)]))
        )
        == []
    )
