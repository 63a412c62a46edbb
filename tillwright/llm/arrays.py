"""NumPy helpers for the work inside one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    bounds[1:] = np.cumsum(lengths)
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length``, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of integers; 0 for an empty run."""
    totals = np.concatenate(
        [np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)]
    )
    return np.diff(totals[bounds])


def cut(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The slices of ``data`` between each start and its end."""
    return [
        data[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


def find_runs(*keys: np.ndarray) -> list[slice]:
    """The stretches of consecutive rows that agree in every key."""
    if not len(keys[0]):
        return []
    changes = np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    return list(map(slice, [0, *changes.tolist()], [*changes.tolist(), len(keys[0])]))


def merge_components(
    labels: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Merge components along links. ``labels`` gives each node's component as its smallest node."""
    labels = labels.copy()
    while (apart := labels[first] != labels[second]).any():
        first = labels[first[apart]]
        second = labels[second[apart]]
        np.minimum.at(labels, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(parents := labels[labels], labels):
            labels = parents
    return labels


class HashSet:
    """Distinct, well-mixed 64-bit hashes, to be searched for among far more that are mostly absent."""

    def __init__(self, hashes: np.ndarray):
        self.members = np.unique(hashes)
        bits = min(len(self.members).bit_length() + 7, 24)
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[self.members >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions in ``hashes`` that hold a member, and that member's position in ``members``."""
        positions = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        members = np.minimum(
            np.searchsorted(self.members, hashes[positions]), len(self.members) - 1
        )
        equal = self.members[members] == hashes[positions]
        return positions[equal], members[equal]
