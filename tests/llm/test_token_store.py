"""Tests for the perfect hash function and token store round trips."""

from __future__ import annotations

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
from tillwright.llm import perfect_hash, queries
from tillwright.llm.token_store import TokenStore
from tillwright.llm.vocabulary import Vocabulary

VOCABULARY = Vocabulary.load()


@pytest.mark.parametrize("keys", [*range(1, 12), 1000, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(keys):
    hashes = np.random.default_rng(keys).integers(1 << 64, size=keys, dtype=np.uint64)
    pilots = perfect_hash.find_pilots(hashes)
    slots = perfect_hash.compute_slots(
        hashes, pilots[perfect_hash.compute_buckets(hashes, keys)], keys
    )
    assert np.array_equal(np.sort(slots), np.arange(keys))


def test_stored_tokens_match_reference_tokenizer(spark, sample_dir):
    assert values(
        queries.stored_tokens(spark, sample_dir)
    ) == brute_force.stored_tokens(load_sample_texts(sample_dir))


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_store_supports_sequential_keyed_and_bulk_reads(
    spark, tmp_path, end_id, id_type
):
    texts = {-(2**63): "first", 2**63 - 1: "last"} | assign_doc_ids(
        [*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(60))]
    )
    expected = {
        key: [*ids, end_id]
        for key, ids in zip(texts, brute_force.token_ids(texts.values()), strict=True)
    }
    store_dir = tmp_path / "my tokens"
    TokenStore.write(
        documents(spark, with_duplicate_and_null_ids(texts)),
        str(store_dir),
        VOCABULARY,
        end_id=end_id,
    )
    # Simulate a partial shard left behind by a failed task.
    (store_dir / "shards" / "0000000-unfinished.ids").write_bytes(b"\xff" * 10)
    store = TokenStore.open(spark, str(store_dir))

    token_stream = np.concatenate(
        [np.fromfile(store_dir / name, id_type) for name, _ in store.shards]
    )
    assert len(store.shards) > 1 and token_stream.tolist() == [
        token for _, ids in sorted(expected.items()) for token in ids
    ]
    assert {doc_id: store.get(doc_id).tolist() for doc_id in texts} == expected
    unknown_ids = [doc_id for doc_id in range(300) if doc_id not in texts]
    assert all(store.get(doc_id) is None for doc_id in unknown_ids)

    selected_ids = list(texts)[::3]
    result_df = store.read(
        documents(
            spark,
            [
                (doc_id, None)
                for doc_id in (*selected_ids, *selected_ids, *unknown_ids, None)
            ],
        )
    )
    assert values(result_df, "doc_id", "token_ids") == sorted(
        (key, brute_force.packed(expected[key])) for key in selected_ids
    )
    assert all(
        token_stream[row.start :][: row.n_tokens].tolist() == expected[row.doc_id]
        for row in result_df.collect()
    )


def test_empty_store_has_no_keys_and_rejects_overwrite(spark, tmp_path):
    store = TokenStore.write(documents(spark, {}), str(tmp_path), VOCABULARY)
    assert store.get(1) is None and values(store.read(documents(spark, {1: "a"}))) == []
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(spark, {1: "a"}), str(tmp_path), VOCABULARY)
