"""A wrapper around a byte-level BPE tokenizer from the ``tokenizers`` library, optimised for Spark tasks.

Token ids are *packed*: a text's ids are one binary value of little-endian unsigned 32-bit integers, which
``numpy.frombuffer(value, "<u4")`` reads without a copy.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillwright.llm.arrays import lengths_to_offsets, cut, mix64
from tillwright.llm.words import read_uint64_blocks, sliding_int_view

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECES_PER_CALL = 32


class PieceCache:
    """A fixed-size, direct-mapped cache of token ids for short pieces. A collision evicts the existing entry.

    Each slot has a 24-byte key (the piece and its length) and a 24-byte value (the token ids and their count).
    """

    def __init__(self, bits: int, id_type: np.dtype):
        self._bits, self._id_type = bits, id_type
        self._table = np.zeros((1 << self._bits, 6), np.uint64)
        self._places = np.arange(24 // id_type.itemsize - 1)

    def encode(
        self,
        pieces: pa.Array,
        encode_misses: Callable[[pa.Array], tuple[np.ndarray, ...]],
    ) -> pa.Array:
        """Return the packed token ids of each piece. Pieces must be distinct and non-empty."""
        data, offsets = _unpack_binary_array(pieces)
        padded = data + bytes(24)
        lengths = np.diff(offsets)
        keys = np.column_stack(
            [
                read_uint64_blocks(padded, offsets[:-1] + skip, lengths - skip)
                for skip in (0, 8, 16)
            ]
        )
        keys[:, 2] |= lengths.view(np.uint64) << 56
        slots = mix64(keys[:, 0] + mix64(keys[:, 1] + mix64(keys[:, 2]))) >> (
            64 - self._bits
        )
        entries = self._table[slots]
        is_hit = (entries[:, :3] == keys).all(axis=1) & (lengths < 24)
        cached = entries[is_hit, 3:].view(self._id_type)
        miss_idx = np.flatnonzero(~is_hit)

        ids, counts = encode_misses(pieces.take(miss_idx))
        cacheable_idx = np.flatnonzero(
            (lengths[miss_idx] < 24) & (counts <= len(self._places))
        )
        cacheable_idx = cacheable_idx[
            np.unique(slots[miss_idx[cacheable_idx]], return_index=True)[1]
        ]
        insert_idx = miss_idx[cacheable_idx]
        id_offsets = lengths_to_offsets(counts)[cacheable_idx, None]
        values = np.column_stack(
            [ids.take(id_offsets + self._places, mode="clip"), counts[cacheable_idx]]
        )
        self._table[slots[insert_idx]] = np.hstack(
            [keys[insert_idx], values.astype(self._id_type).view(np.uint64)]
        )

        all_ids = np.concatenate(
            [cached[:, :-1][self._places < cached[:, -1:]], ids], dtype="<u4"
        )
        packed = _to_binary_array(
            all_ids, 4 * lengths_to_offsets(np.concatenate([cached[:, -1], counts]))
        )
        return packed.take(
            np.where(is_hit, np.cumsum(is_hit), len(cached) + np.cumsum(~is_hit)) - 1
        )


class Vocabulary:
    """Encodes and decodes exactly as ``tokenizers`` does, without adding special tokens, truncating or padding.

    Text is split into *pieces* at boundaries where the pre-tokenizer always splits, regardless of context.
    Pieces are cached in ``2 ** cache_bits`` slots of 48 bytes, so the tokenizer only encodes cache misses.
    """

    def __init__(self, definition: str, cache_bits: int = 18):
        self.definition = definition
        self.cache_bits = cache_bits

    def __reduce__(self):
        return _get_cached_vocabulary, (self.definition, self.cache_bits)

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a tokenizer file, by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = file.read_text(encoding="utf-8")
        if not _is_plain_byte_level(json.loads(definition)):
            raise ValueError(f"{file.name} is not a plain byte-level BPE tokenizer.")
        return cls(definition)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, single-threaded by default because Spark already runs one task per core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def spellings(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unprintable = [byte for byte in range(256) if byte not in printable]
        char_to_byte = {chr(byte): byte for byte in printable} | {
            chr(256 + n): byte for n, byte in enumerate(unprintable)
        }
        token_to_id = self.tokenizer.get_vocab()
        id_to_bytes = [b""] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            id_to_bytes[token_id] = (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
        return pa.array(id_to_bytes, pa.large_binary())

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """The length of each token in bytes, indexed by token id."""
        return np.diff(_unpack_binary_array(self.spellings)[1])

    def splits(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the piece boundaries in ``data``, a concatenation of texts delimited by ``text_offsets``."""
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._splitting_pairs[sliding_int_view(data, "<u2")]
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as packed token ids."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        piece_offsets = self.splits(data, text_offsets)
        pieces = _to_binary_array(data, piece_offsets).dictionary_encode()
        encoded = self._cache.encode(pieces.dictionary, self._encode_unknown)
        return _concat_groups(
            encoded.take(pieces.indices), np.searchsorted(piece_offsets, text_offsets)
        )

    def decode(self, packed_ids: Sequence[bytes]) -> list[str]:
        """Decode each token id sequence to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        return [text.decode(errors="replace") for text in self.spell(packed_ids)]

    def spell(self, packed_ids: Sequence[bytes]) -> list[bytes]:
        """Decode each token id sequence to raw bytes."""
        ids = np.minimum(
            np.frombuffer(b"".join(packed_ids), "<u4"), len(self.spellings) - 1
        )
        return _concat_groups(
            self.spellings.take(ids),
            lengths_to_offsets([len(value) // 4 for value in packed_ids]),
        )

    def _encode_unknown(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-piece counts for cache misses, batching pieces the tokenizer splits anyway."""
        data, offsets = _unpack_binary_array(pieces)
        is_batch_boundary = np.arange(len(offsets)) % PIECES_PER_CALL == 0
        is_batch_boundary[1:-1] |= ~self._splitting_pairs[
            sliding_int_view(data, "<u2")[offsets[1:-1] - 1]
        ]
        is_batch_boundary[-1] = True
        encode = self.tokenizer.encode_batch_fast
        ids = array("I")
        for text in cut(
            data, offsets[is_batch_boundary][:-1], offsets[is_batch_boundary][1:]
        ):
            ids.extend(encode([text.decode()], add_special_tokens=False)[0].ids)
        return np.asarray(ids), np.diff(
            np.searchsorted(
                lengths_to_offsets(self.token_bytes[np.asarray(ids)]), offsets
            )
        )

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(
            self.cache_bits,
            np.dtype("<u2" if len(self.spellings) <= 1 << 16 else "<u4"),
        )

    @cached_property
    def _splitting_pairs(self) -> np.ndarray:
        """Lookup table marking the byte pairs that the pre-tokenizer always splits.

        It splits before ASCII whitespace that does not follow other whitespace, and between an ASCII letter
        and subsequent ASCII punctuation.
        """
        # Possible final bytes of a UTF-8 encoded control or whitespace character.
        whitespace_end_bytes = {
            *range(0x21),
            *range(0x7F, 0x8F),
            0x9F,
            0xA0,
            0xA8,
            0xA9,
            0xAF,
        }
        table = np.zeros((256, 256), bool)
        table[
            np.ix_(
                list(string.whitespace.encode()),
                list(set(range(256)) - whitespace_end_bytes),
            )
        ] = True
        table[
            np.ix_(
                list(string.punctuation.encode()), list(string.ascii_letters.encode())
            )
        ] = True
        for token in self.tokenizer.get_added_tokens_decoder().values():
            for prev_byte, next_byte in pairwise(token.content.encode()):
                table[next_byte, prev_byte] = False
        return table.reshape(-1)


@lru_cache(1)
def _get_cached_vocabulary(definition: str, cache_bits: int) -> Vocabulary:
    """Return a cached vocabulary, so each worker holds a single tokenizer across jobs."""
    return Vocabulary(definition, cache_bits)


def _is_plain_byte_level(definition: dict) -> bool:
    """Check that the tokenizer uses standard byte-level pre-tokenization and maps each byte into exactly one token."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and definition["normalizer"] is None
        and pre_tokenizer.get("type")
        == (definition["decoder"] or {}).get("type")
        == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in definition["added_tokens"]
        )
    )


def _to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _unpack_binary_array(values: pa.Array) -> tuple[bytes, np.ndarray]:
    _, offsets, data = values.buffers()
    return data.to_pybytes(), np.frombuffer(offsets, np.int64, len(values) + 1)


def _concat_groups(values: pa.Array, group_offsets: np.ndarray) -> list[bytes]:
    """Concatenate the binary values in each group delimited by ``group_offsets``."""
    data, offsets = _unpack_binary_array(values)
    return cut(data, offsets[group_offsets[:-1]], offsets[group_offsets[1:]])
