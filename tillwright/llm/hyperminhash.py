"""HyperMinHash sketches of shingle sets (Yu and Weber, 2017).

A set's hashes are partitioned into 256 buckets. Each bucket's minimum is stored in a 16-bit floating-point
format: 6 bits for the number of leading zeros and 10 for the mantissa. A set too small to fill every
bucket is rehashed until it does (Dahlgaard, Knudsen and Thorup, 2017), so the probability that two
registers are equal approximates the Jaccard similarity regardless of the set sizes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from tillwright.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, concat_ranges
from tillwright.llm.words import NON_SPACE, TokenizedTexts, hash_ngrams

NUM_BUCKETS = 256
MANTISSA_BITS = 10
# Four 16-bit registers make one 64-bit band.
REGISTERS_PER_BAND = 4
NUM_BANDS = NUM_BUCKETS // REGISTERS_PER_BAND

_FRACTION_BITS = 48
_FRACTION = np.uint64((1 << _FRACTION_BITS) - 1)
_EMPTY = np.uint64((1 << 64) - 1)
_DRAWS_PER_STEP = 2 * NUM_BUCKETS


def build_shingle_sets(
    texts: Sequence[bytes], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one concatenated array, and the offsets of the sets.

    A text of fewer than ``size`` words is a single shingle, and a text without words has none.
    """
    words = TokenizedTexts(texts, NON_SPACE)
    ngrams = words.grams(size)
    shingle_sets = []
    for start, count in zip(
        words.bounds[:-1].tolist(), words.counts.tolist(), strict=True
    ):
        if count >= size:
            shingles = np.sort(ngrams[start : start + count - size + 1])
            duplicates = np.flatnonzero(shingles[1:] == shingles[:-1])
            shingle_sets.append(
                np.delete(shingles, duplicates) if len(duplicates) else shingles
            )
        else:
            shingle_sets.append(
                hash_ngrams(words.hashes[start : start + count], max(count, 1))
            )
    return np.concatenate([ngrams[:0], *shingle_sets]), lengths_to_offsets(
        list(map(len, shingle_sets))
    )


def sketch(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute one row of 16-bit registers per set. The registers of an empty set are undefined."""
    sizes = np.diff(bounds)
    minima = np.full((len(sizes), NUM_BUCKETS), _EMPTY)
    pending, step = np.flatnonzero(sizes), 0
    while len(pending):
        num_passes = -(-_DRAWS_PER_STEP // sizes[pending])
        set_indices = np.repeat(pending, num_passes)
        lengths = sizes[set_indices]
        pass_ids = np.repeat(
            concat_ranges(step * num_passes, num_passes), lengths
        ).view(np.uint64)
        hashes = mix64(
            shingles[concat_ranges(bounds[set_indices], lengths)]
            + pass_ids * GOLDEN_GAMMA
        )
        bucket_indices = np.repeat(set_indices * NUM_BUCKETS, lengths) + (
            hashes >> 56
        ).view(np.int64)
        # The pass number occupies the high bits, so a later pass only fills buckets that are still empty.
        np.minimum.at(
            minima.reshape(-1),
            bucket_indices,
            (pass_ids << _FRACTION_BITS) | (hashes & _FRACTION),
        )
        pending = pending[(minima[pending] == _EMPTY).any(axis=1)]
        step = step + 1

    mantissas, exponents = np.frexp(
        np.maximum(minima & _FRACTION, 1).astype(np.float64)
    )
    leading_zeros = (_FRACTION_BITS - exponents).astype("<u2")
    return (leading_zeros << MANTISSA_BITS) | (
        (2 * mantissas - 1) * (1 << MANTISSA_BITS)
    ).astype("<u2")


def collision_rate(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the probability of a register collision between two disjoint sets of the given sizes."""
    distinct_sizes, indices = np.unique(
        np.concatenate([sizes, other_sizes]), return_inverse=True
    )
    load_factors = distinct_sizes[:, None] / NUM_BUCKETS
    cdf = np.expm1(-load_factors * 0.5 ** np.arange(32)) / np.expm1(-load_factors)
    pmf = -np.diff(cdf, axis=1)
    return np.einsum(
        "ij,ij->i", pmf[indices[: len(sizes)]], pmf[indices[len(sizes) :]]
    ) / (1 << MANTISSA_BITS)


def estimate_jaccard(
    registers: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Estimate each pair's Jaccard similarity as its fraction of equal registers, corrected for random collisions."""
    match_rate = (
        np.count_nonzero(registers[left] == registers[right], axis=1) / NUM_BUCKETS
    )
    collision_prob = collision_rate(sizes[left], sizes[right])
    return (match_rate - collision_prob) / (1 - collision_prob)


@dataclass(frozen=True)
class SimilarityCriteria:
    """The similarity threshold for linking two sets, and the sketch filters applied before exact comparison.

    For a pair exactly at the threshold, each of the two filters has a false negative rate of at most
    ``miss_rate``. The rate is far lower for more similar pairs.
    """

    percent: int
    shingle_words: int
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.min_bands == 0:
            raise ValueError(
                f"{NUM_BANDS} bands cannot be relied on to find pairs that are {self.percent}% similar."
            )

    @property
    def min_bands(self) -> int:
        """The minimum number of matching bands for a candidate pair."""
        return _binomial_floor(
            NUM_BANDS, (self.percent / 100) ** REGISTERS_PER_BAND, self.miss_rate
        )

    def plausible(
        self,
        registers: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the pairs that pass both the set size filter and the estimated similarity filter."""
        min_similarity = (
            _binomial_floor(NUM_BUCKETS, self.percent / 100, self.miss_rate) - 0.5
        ) / NUM_BUCKETS
        smaller, larger = np.sort([sizes[left], sizes[right]], axis=0)
        is_candidate = 100 * smaller >= self.percent * larger
        for start in range(0, len(left), 4096):
            batch = slice(start, start + 4096)
            is_candidate[batch] &= (
                estimate_jaccard(registers, sizes, left[batch], right[batch])
                >= min_similarity
            )
        return is_candidate


@cache
def _binomial_floor(trials: int, chance: float, risk: float) -> int:
    """Return the largest k such that P(X < k) <= ``risk`` for X ~ Binomial(``trials``, ``chance``)."""
    cdf = 0.0
    for successes in range(trials):
        cdf += (
            math.comb(trials, successes)
            * chance**successes
            * (1 - chance) ** (trials - successes)
        )
        if cdf > risk:
            return successes
    return trials
