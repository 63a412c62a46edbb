"""Test sketch estimates against exact Jaccard similarity, and duplicate clusters against an all-pairs comparison."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    load_sample_texts,
    with_duplicate_and_null_ids,
)
from tests.support import values
from tillwright.llm import hyperminhash, near_duplicates, queries
from tillwright.llm.arrays import lengths_to_offsets, mix64


def make_sketch_pairs(n_pairs: int, size: int, overlap: int):
    """Return registers, set sizes and row indices for pairs of sets that share ``overlap`` members."""
    left_sets = np.arange(n_pairs)[:, None] * 2 * size + np.arange(size)
    members = np.concatenate([left_sets, left_sets + size - overlap]).astype(np.uint64)
    sizes = np.full(2 * n_pairs, size)
    registers = hyperminhash.sketch(
        mix64(members.reshape(-1)), lengths_to_offsets(sizes)
    )
    return registers, sizes, np.arange(n_pairs), np.arange(n_pairs) + n_pairs


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("size", [7, 70, 2800])
def test_pairs_at_threshold_pass_jaccard_and_lsh_band_filters(size):
    registers, sizes, left, right = pairs = make_sketch_pairs(500, size, size * 6 // 7)
    criteria = hyperminhash.SimilarityCriteria(75, 5)
    bands = registers.view("<u8")
    estimates = hyperminhash.estimate_jaccard(*pairs)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005) and estimates.std() < 0.03
    assert (
        criteria.plausible(*pairs).all()
        and (bands[left] == bands[right]).sum(axis=1).min() >= criteria.min_bands
    )


def test_jaccard_estimate_corrects_for_register_collisions():
    registers, _, left, right = pairs = make_sketch_pairs(4000, 600, 0)
    assert (registers[left] == registers[right]).mean() > 1.5e-4
    assert abs(hyperminhash.estimate_jaccard(*pairs).mean()) < 5e-5


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError, match="cannot be relied on"):
        hyperminhash.SimilarityCriteria(40, 5)


def test_sample_clusters_match_brute_force(spark, sample_dir):
    expected = brute_force.near_duplicates(load_sample_texts(sample_dir))
    assert values(queries.text_duplicates(spark, sample_dir)) == expected


def test_finds_all_duplicates_in_skewed_buckets(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 40_000)
    chain_words = generate_text(1, 400).split()
    passage = generate_text(2, 60)
    words = [f"w{i}" for i in range(105)]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *(text.upper() for text in EDGE_CASE_TEXTS[1:]),
            *(
                " ".join(chain_words[start : start + 100])
                for start in range(0, 300, 10)
            ),
            *(
                f"{passage} {generate_text(100 + seed, 2 + seed % 25)}"
                for seed in range(60)
            ),
            *(
                apply_random_edits(generate_text(3, 150), seed, 3)
                for seed in range(110)
            ),
            *(" ".join(words[:length]) for length in (7, 8, 79, 104)),
            *(" ".join(words[::-1][:length]) for length in (79, 105)),
            *(
                apply_random_edits(generate_text(4, 50_000), seed, 500)
                for seed in range(2)
            ),
            *[generate_text(5, 30)] * 200,
        ]
    )
    expected = brute_force.near_duplicates(texts)
    assert (
        values(
            near_duplicates.near_duplicates(
                documents(spark, with_duplicate_and_null_ids(texts))
            )
        )
        == expected
    )


def test_empty_input(spark):
    assert values(near_duplicates.near_duplicates(documents(spark, {}))) == []
