"""Test pruned cosine similarity search against the full similarity matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns, with_duplicate_and_null_ids
from tests.support import read_extract_rows, values
from tillwright.llm import queries
from tillwright.llm.embeddings import (
    Tile,
    find_similar_pairs,
    find_near_duplicate_vectors,
)
from tillwright.session import create_literal_df

BORDERLINE = [(1, 0.9 + 1e-12), (-1, 0.9 - 1e-12)]


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "vec_id long, embedding array<double>")
    )


@pytest.mark.parametrize(
    ("clusters", "stops"),
    [(1, (8, 16, 24)), (100, (8, 16, 24)), (100, (20, 40)), (100, ())],
)
def test_pruning_keeps_every_pair_that_reaches_the_threshold(clusters, stops):
    rng = np.random.default_rng(clusters)
    vectors = (
        rng.normal(size=(clusters, 32))[np.arange(400) % clusters]
        + rng.normal(size=(400, 32)) / 3
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    tile = Tile(np.arange(400), np.ones(400), vectors, unit_vectors.astype(np.float32))
    expected = np.argwhere(unit_vectors @ unit_vectors.T >= 0.9)
    assert len(expected) > 500 and np.array_equal(
        np.column_stack(find_similar_pairs(tile, tile, stops, 0.9)), expected
    )


def test_sample_duplicates_match_brute_force(spark, sample_dir):
    rows = {
        row["vec_id"]: row["embedding"]
        for row in read_extract_rows(sample_dir, "embeddings")
    }
    assert values(
        queries.embedding_duplicates(spark, sample_dir)
    ) == brute_force.vector_duplicates(rows)


def test_chains_dense_clusters_duplicates_and_invalid_vectors_across_tiles(
    spark, no_broadcast
):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(1500, 8)) * [3, 2, 2, 1, 1, 1, 1, 1]
    dense_cluster = random_vectors[0] + rng.normal(size=(700, 8)) / 50
    borderline = [
        [1.0, 0.0],
        *([cosine, sign * math.sqrt(1 - cosine**2)] for sign, cosine in BORDERLINE),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [None, *[1.0] * 7],
        [math.nan] * 8,
        [math.inf, *[1.0] * 7],
    ]
    vectors = [
        *invalid_vectors * 2,
        [2.0],
        [5.0],
        [-1.0],
        *borderline,
        *random_vectors.tolist(),
        *dense_cluster.tolist(),
    ]
    rows = dict(enumerate([*vectors, *[random_vectors[1].tolist()] * 50], -9))
    result_df = find_near_duplicate_vectors(
        create_vectors_df(spark, with_duplicate_and_null_ids(rows)), tile_rows=100
    )
    assert values(result_df) == brute_force.vector_duplicates(rows)


def test_similarity_is_scale_invariant_at_extreme_magnitudes(spark):
    rows = [(1, [1e300, 2e300]), (2, [1e-300, 2e-300]), (3, [2.0, -1.0])]
    assert values(find_near_duplicate_vectors(create_vectors_df(spark, rows))) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_input(spark):
    assert values(find_near_duplicate_vectors(create_vectors_df(spark, []))) == []
