"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into buckets with an average size of two. Each bucket stores a 32-bit *pilot*: a seed that
maps all its keys to free slots or, for a single-key bucket, the bitwise complement of a free slot index.
n keys fill exactly n slots.
"""

from __future__ import annotations

import numpy as np

from tillwright.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, each with one pilot, for ``num_keys`` keys."""
    return num_keys // 2 + 1


def compute_buckets(hashes: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the bucket index of each hash in a table of ``num_keys`` keys."""
    return (mix64(hashes) % np.uint64(bucket_count(num_keys))).astype(np.int64)


def compute_slots(hashes: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the slot of each hash, given its bucket's pilot. An unknown hash maps to an existing key's slot."""
    seeded_slots = mix64(
        hashes + (pilots.astype(np.uint64) + 1) * GOLDEN_GAMMA
    ) % np.uint64(num_keys)
    return np.where(pilots < 0, ~pilots, seeded_slots.astype(np.int64))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct 64-bit hashes to slots without collisions."""
    num_keys = len(hashes)
    if len(np.unique(hashes)) < num_keys:
        raise ValueError("A perfect hash function needs distinct keys.")
    buckets = compute_buckets(hashes, num_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    bucketed_hashes = hashes[np.argsort(buckets)]
    offsets = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    is_occupied = np.zeros(num_keys, bool)

    # Place the largest buckets first, while most slots are free. The search is vectorized over equal-sized buckets.
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            slots = compute_slots(
                bucketed_hashes[offsets[pending, None] + np.arange(size)],
                pilots[pending, None],
                num_keys,
            )
            candidates = np.flatnonzero(~is_occupied[slots].any(axis=1))
            is_first_occurrence = np.zeros(len(candidates) * size, bool)
            is_first_occurrence[np.unique(slots[candidates], return_index=True)[1]] = (
                True
            )
            placed = candidates[is_first_occurrence.reshape(-1, size).all(axis=1)]
            is_occupied[slots[placed]] = True
            pending = np.delete(pending, placed)
            pilots[pending] += 1

    pilots[sizes == 1] = ~np.flatnonzero(~is_occupied)
    return pilots
