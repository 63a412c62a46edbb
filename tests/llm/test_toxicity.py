"""Tests for the toxicity classifier. The abusive sentences are synthetic test data."""

from __future__ import annotations

import zlib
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
from tillwright.llm import queries, toxicity
from tillwright.session import create_literal_df

GROUPS = [("elves", "dwarves", "giants")]


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int").selectExpr(
        "*", "'other' AS text"
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, large_sample_dir, monkeypatch
):
    original_fit, train_ids = toxicity.fit, set()

    def spy_fit(documents_df, labels_df):
        train_ids.update(doc_id for (doc_id,) in values(labels_df, "doc_id"))
        return original_fit(documents_df, labels_df)

    monkeypatch.setattr(toxicity, "fit", spy_fit)
    rows = queries.toxicity_scores(spark, large_sample_dir).collect()
    true_labels = load_sample_labels(large_sample_dir, "toxic")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert train_ids == true_labels.keys() - {row.doc_id for row in held_out}
    confusion = Counter((true_labels[row.doc_id], row.predicted) for row in held_out)
    assert (
        confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 0.01 * confusion[0, 0]
    )


def test_counterfactuals_replace_all_mentions_with_each_alternative_term(spark):
    counterfactuals_df = toxicity.generate_counterfactuals(
        documents(spark, {1: "Shelves fall. Elves like elves!", 2: None}), GROUPS
    )
    assert values(counterfactuals_df) == [
        (" elves like elves", f" {term} like {term}", 0.5)
        for term in ("dwarves", "giants")
    ]


def test_counterfactual_pairing_reduces_identity_term_bias(spark):
    examples = [("Those elves are vile.", 1)] * 30 + [
        (f"Elves are {n:03}x.", 1) for n in range(30)
    ]
    examples += [("You are vile.", 1)] * 10 + [
        ("Those dwarves are here.", 0),
        ("Giants are tall.", 0),
        ("You.", 0),
    ] * 60
    texts = assign_doc_ids(
        f"{generate_text(seed, 12)} {suffix}"
        for seed, (suffix, _) in enumerate(examples)
    )
    labels_df = labels(spark, zip(texts, (label for _, label in examples), strict=True))
    test_df = documents(
        spark,
        enumerate(["I met some elves.", "I met some giants.", "Giants are vile."]),
    )
    baseline_scores, paired_scores = (
        dict(
            values(
                toxicity.fit(
                    documents(spark, texts),
                    labels_df,
                    pairing=weight,
                    identity_terms=GROUPS,
                ).score(test_df)
            )
        )
        for weight in (0, 1)
    )
    assert baseline_scores[0] > 0.9 > 0.1 > baseline_scores[1]
    assert paired_scores[0] < 0.5 < paired_scores[2] and paired_scores[
        0
    ] == pytest.approx(paired_scores[1], abs=0.05)


@pytest.mark.parametrize(
    "known", [[], [(1, None), (None, 1), (-49_995, 0), (-49_995, 0)]]
)
def test_edge_case_rows_score_low_without_positive_examples(spark, known):
    rows = with_duplicate_and_null_ids(assign_doc_ids(EDGE_CASE_TEXTS))
    model = toxicity.fit(documents(spark, rows if known else {}), labels(spark, known))
    scores = values(model.score(documents(spark, rows)))
    assert len(scores) == len(rows) and all(0 < score < 0.5 for _, score in scores)
    assert values(model.score(documents(spark, {}))) == []
