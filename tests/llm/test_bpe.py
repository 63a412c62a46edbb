"""Test chunked BPE encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    load_sample_texts,
    with_duplicate_and_null_ids,
)
from tests.support import sort_rows, values
from tillwright.llm import bpe, queries, tasks
from tillwright.llm.vocabulary import Vocabulary

VOCABULARY = Vocabulary.load()
# Pre-tokenizer special cases: contractions, whitespace variants, digits and the special token.
FRAGMENTS = [
    *"ast'1.|<é漢😀 \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000"
]
FRAGMENTS += ["'ll", "  ", "<|endoftext|>", " the"]


def expected_ids(texts) -> list[bytes]:
    return list(map(brute_force.packed, brute_force.token_ids(texts)))


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), min_size=0, max_size=80).map("".join),
        max_size=4,
    )
)
def test_token_ids_are_independent_of_chunk_boundaries(texts):
    texts, empty_cache = [*texts, "".join(texts) * 3], bpe.ChunkCache()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "MEAN_CHUNK_BYTES", 3)
        patch.setattr(bpe, "MIN_CHUNK_BYTES", 1)
        assert bpe.encode_by_chunks(
            [text.encode() for text in texts], VOCABULARY, empty_cache
        ) == expected_ids(texts)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=12),
        max_size=4,
    )
)
def test_decode_matches_tokenizers_library(sequences):
    expected = [
        brute_force.tokenizer().decode(ids, skip_special_tokens=False)
        for ids in sequences
    ]
    assert VOCABULARY.decode(list(map(brute_force.packed, sequences))) == expected


def test_cache_eviction_does_not_change_token_ids():
    small_cache_vocab = Vocabulary(VOCABULARY.definition, cache_bits=4)
    shared_prefix_texts = [
        " ".join(
            [
                "a",
                "a\x00",
                *("x" * size + suffix for size in range(20, 26) for suffix in "ab"),
            ]
        )
    ] * 2
    for text in (
        *shared_prefix_texts,
        *(generate_text(seed % 3, 100) for seed in range(9)),
    ):
        assert small_cache_vocab.encode([text.encode()]) == expected_ids([text])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_repeated_passage_hits_chunk_cache_at_any_offset(spark, monkeypatch):
    passage = generate_text(0, 2000)
    texts = [f"{generate_text(seed, seed)} {passage}" for seed in range(1, 9)]
    chunk_cache = bpe.build_chunk_cache(
        documents(spark, assign_doc_ids(texts)),
        tasks.share(spark, VOCABULARY),
        bpe.CHUNK_CACHE_BYTES,
    )
    original_encode = VOCABULARY.encode
    cache_misses = []
    monkeypatch.setattr(
        VOCABULARY,
        "encode",
        lambda chunks: cache_misses.extend(chunks) or original_encode(chunks),
    )
    assert bpe.encode_by_chunks(
        [texts[0].encode()], VOCABULARY, chunk_cache
    ) == expected_ids(texts[:1])
    assert sum(map(len, cache_misses)) < 0.3 * len(passage)


def test_sample_round_trip_matches_reference(spark, sample_dir):
    assert values(
        queries.bpe_round_trip(spark, sample_dir)
    ) == brute_force.bpe_round_trip(load_sample_texts(sample_dir))


@pytest.mark.parametrize("shared_bytes", [0, 2000])
def test_edge_case_rows_round_trip_with_small_or_empty_cache(spark, shared_bytes):
    rows = with_duplicate_and_null_ids(
        assign_doc_ids(
            [
                *EDGE_CASE_TEXTS,
                "漢字かな" * 3000,
                generate_text(1, 200_000),
                *[generate_text(2, 900)] * 3,
            ]
        )
    )
    encoded_df = bpe.encode(
        documents(spark, rows), VOCABULARY, shared_bytes=shared_bytes
    )
    ids, texts = zip(*rows, strict=True)
    assert values(encoded_df) == sort_rows(zip(ids, expected_ids(texts), strict=True))
    assert values(bpe.decode(encoded_df, VOCABULARY)) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_empty_input(spark):
    assert values(bpe.round_trip(documents(spark, {}), VOCABULARY)) == []
