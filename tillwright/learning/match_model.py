"""Unsupervised Fellegi-Sunter (1969) model of the probability that two records are the same entity.

Spark aggregates all compared pairs into a count per *pattern*: a string with one digit per compared field,
giving its agreement level. There are only ``5 ** num_fields`` patterns, so the model itself is tiny.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

import numpy as np

UNKNOWN, DIFFERENT, LOOSE, CLOSE, EQUAL = LEVELS = range(5)
ITERATIONS = 200


def estimate_match_probabilities(
    candidate_counts: Mapping[str, int],
    random_counts: Mapping[str, int],
    num_records: int,
) -> dict[str, float]:
    """Estimate the match probability of every possible pattern from candidate pairs among ``num_records`` records.

    The u probabilities (level frequencies among non-matches) come from ``random_counts``, the pattern counts
    of random pairs. The m probabilities (level frequencies among matches) and the match prior are fitted by
    expectation maximisation. An unknown level provides no evidence either way.
    """
    if not candidate_counts:
        return {}
    num_fields = len(next(iter(candidate_counts)))
    patterns = list(map("".join, product(map(str, LEVELS), repeat=num_fields)))
    levels, counts = _as_arrays(
        {pattern: candidate_counts.get(pattern, 0) for pattern in patterns}, num_fields
    )
    non_match_likelihoods = _compute_likelihoods(
        levels, _estimate_level_probabilities(*_as_arrays(random_counts, num_fields))
    )
    num_pairs = num_records * (num_records - 1) / 2

    probabilities = np.where((levels >= CLOSE).sum(axis=1) >= 2, 0.9, 0.1)
    for _ in range(ITERATIONS):
        expected_matches = counts * probabilities
        prior = expected_matches.sum() / num_pairs
        joint_match_probs = prior * _compute_likelihoods(
            levels, _estimate_level_probabilities(levels, expected_matches)
        )
        probabilities = joint_match_probs / (
            joint_match_probs + (1 - prior) * non_match_likelihoods
        )
    return dict(zip(patterns, probabilities.tolist(), strict=True))


def _as_arrays(
    pattern_counts: Mapping[str, int], num_fields: int
) -> tuple[np.ndarray, np.ndarray]:
    levels = np.array(
        [list(map(int, pattern)) for pattern in pattern_counts], dtype=int
    ).reshape(-1, num_fields)
    return levels, np.array(list(pattern_counts.values()), dtype=float)


def _estimate_level_probabilities(levels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each field's level probabilities among known comparisons, with additive smoothing to avoid zeros."""
    smoothed_counts = (
        np.array(
            [
                np.bincount(field_levels, counts, len(LEVELS))
                for field_levels in levels.T
            ]
        )
        + 0.5
    )
    level_probs = smoothed_counts / smoothed_counts[:, DIFFERENT:].sum(
        axis=1, keepdims=True
    )
    level_probs[:, UNKNOWN] = 1
    return level_probs


def _compute_likelihoods(levels: np.ndarray, level_probs: np.ndarray) -> np.ndarray:
    return level_probs[np.arange(levels.shape[1]), levels].prod(axis=1)
