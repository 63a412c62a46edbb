"""Vectorized word tokenization and hashing for batches of UTF-8 texts, without a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from tillwright.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, concat_ranges

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a byte-to-class lookup table from one regex per class. A word is a run of bytes of the same class.

    Unclassified bytes are word delimiters. The line feed must be left unclassified.
    """
    table = bytearray(256)
    for class_id, pattern in enumerate(patterns, 1):
        for byte in re.findall(pattern, bytes(range(256))):
            table[ord(byte)] = class_id
    return bytes(table)


# All non-ASCII characters are treated as letters.
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]")
NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0d]")
WORDS_AND_MARKS = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]", rb"[!-/:-@\[-`{-~]")


def sliding_int_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a zero-copy view of the integer at each byte offset of ``data`` where a full value fits."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, data, strides=(1,))


def read_uint64_blocks(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian integer. ``data`` must be right-padded."""
    return sliding_int_view(data, "<u8")[starts] & _LOW_BYTE_MASKS.take(
        lengths, mode="clip"
    )


class TokenizedTexts:
    """A batch of texts split into ASCII-lowercased words.

    Word ``i`` is ``lowered[starts[i]:ends[i]]``, and text ``t`` contains the words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], class_table: bytes):
        self.original = b"\n".join([b"", *texts, b"\n" * 8])
        self.lowered = self.original.lower()
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        byte_classes = np.frombuffer(self.original.translate(class_table), np.uint8)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        start_idx = np.flatnonzero(byte_classes[boundaries])
        self.starts = boundaries[start_idx]
        self.ends = boundaries[start_idx + 1]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    @cached_property
    def heads(self) -> np.ndarray:
        """Up to eight leading bytes of each word, as a little-endian integer."""
        return read_uint64_blocks(self.lowered, self.starts, self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = self.heads + self.lengths.view(np.uint64) * GOLDEN_GAMMA
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, n_extra_blocks)
        offsets = concat_ranges(1, n_extra_blocks) << 3
        blocks = read_uint64_blocks(
            self.lowered,
            self.starts[word_idx] + offsets,
            self.lengths[word_idx] - offsets,
        )
        np.add.at(
            hashes, word_idx, mix64(blocks + offsets.view(np.uint64) * GOLDEN_GAMMA)
        )
        return mix64(hashes)

    def prefixes(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and hashes of the first ``n_bytes`` bytes (at most 16), skipping shorter words."""
        word_idx = np.flatnonzero(self.lengths >= n_bytes)
        hashes = ~(self.heads[word_idx] & _LOW_BYTE_MASKS[min(n_bytes, 8)])
        if n_bytes > 8:
            hashes += mix64(
                read_uint64_blocks(self.lowered, self.starts[word_idx] + 8, n_bytes - 8)
            )
        return word_idx, mix64(hashes)

    def grams(self, n: int) -> np.ndarray:
        """Hash the word n-gram at each position. Use :meth:`within_texts` to exclude those that span texts."""
        return hash_ngrams(self.hashes, n)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def within_texts(self, positions: np.ndarray, n: int) -> np.ndarray:
        """Return whether the n-gram starting at each position lies within a single text."""
        return positions + n <= self.bounds[self.text_of(positions) + 1]

    def code_points(self, text_idx: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the batch to code point offsets within the given texts."""
        starts = self.text_starts[text_idx]
        n_continuations = np.searchsorted(
            self._continuations, offsets
        ) - np.searchsorted(self._continuations, starts)
        return offsets - starts - n_continuations

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.original, np.uint8) >> 6 == 2)


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive hashes."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:count] + np.uint64(n)
    for offset in range(1, n):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + count]
    return mix64(ngram_hashes)
