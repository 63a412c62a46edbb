"""A size-bounded Bloom filter for dropping unmatched rows before a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

from tillwright.llm.tasks import to_numpy_columns

# At most 2**22 blocks of 64 bits (32 MiB). Exceeding capacity adds false positives, but never false negatives.
MAX_BLOCK_BITS = 22
_PROBE_SHIFTS = (0, 6, 12, 18)


class BloomFilter:
    """A blocked Bloom filter. Each hash sets four bits in the block indexed by its leading bits."""

    def __init__(self, hashes: DataFrame):
        """Build the filter from a single-column DataFrame of 64-bit hashes, which should be cheap to scan twice."""
        prefix_bits = min(hashes.count().bit_length() + 1, MAX_BLOCK_BITS)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _PROBE_SHIFTS
        )
        blocks = hashes.toDF("hash").groupBy(
            shiftrightunsigned("hash", 64 - prefix_bits).alias("block")
        )
        block_indices, masks = to_numpy_columns(
            blocks.agg(bit_or(expr(mask_expr)).alias("mask")).toArrow(), "block", "mask"
        )
        self._shift = np.uint64(64 - prefix_bits)
        self._blocks = np.zeros(1 << prefix_bits, np.uint64)
        self._blocks[block_indices] = masks.view(np.uint64)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of all hashes present in the filter, plus any false positives."""
        blocks = self._blocks[(hashes >> self._shift).view(np.int64)]
        indices = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            hits = np.flatnonzero(
                ((blocks >> ((hashes >> shift) & 63)) & 1).astype(bool)
            )
            indices = indices[hits]
            hashes = hashes[hits]
            blocks = blocks[hits]
        return indices
