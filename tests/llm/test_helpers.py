"""Test word hashing, filters, connected components and temporary workspaces."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import CONFLICTING_COLUMNS, documents
from tests.support import get_physical_plan, values
from tillwright.llm import bloom, components, keyed, tasks
from tillwright.llm.arrays import HashSet, mix64
from tillwright.llm.words import WORDS_AND_MARKS, TokenizedTexts
from tillwright.session import create_literal_df


@settings(database=None, deadline=None)
@given(st.lists(st.text("aAaab1é漢 \n.!\x00", max_size=60), max_size=5))
def test_words_map_one_to_one_to_hashes(texts):
    expected = [
        re.findall(rb"[0-9a-z\x80-\xff]+|[.!]+", text.encode().lower())
        for text in texts
    ]
    tokenized = TokenizedTexts([text.encode() for text in texts], WORDS_AND_MARKS)
    all_words = [word for doc_words in expected for word in doc_words]
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert (
        len(set(all_words))
        == len(set(tokenized.hashes.tolist()))
        == len(set(zip(all_words, tokenized.hashes.tolist(), strict=True)))
    )


@pytest.mark.parametrize("size", [0, 1, 300])
def test_hash_set_membership_is_exact(size):
    hashes = mix64(np.arange(100_000, dtype=np.uint64))
    hash_set = HashSet(hashes[:size])
    positions, member_indices = hash_set.find(hashes)
    assert (
        positions.tolist() == list(range(size))
        and (hash_set.members[member_indices] == hashes[:size]).all()
    )


@pytest.mark.parametrize(("max_bits", "most_passing"), [(22, 1020), (3, 50_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_bits, most_passing
):
    monkeypatch.setattr(bloom, "MAX_BLOCK_BITS", max_bits)
    hashes = mix64(np.arange(50_000, dtype=np.uint64))
    members_df = create_literal_df(
        spark, zip(hashes[:1000].view(np.int64).tolist()), "hash long"
    )
    candidate_indices = bloom.BloomFilter(members_df).passing(hashes)
    assert (
        candidate_indices[:1000].tolist() == list(range(1000))
        and len(candidate_indices) <= most_passing
    )


@pytest.mark.parametrize(
    ("partitions", "links_per_batch"), [(1, 1000), (1, 10), (5, 1000)]
)
def test_components_are_independent_of_partitioning_and_batch_size(
    spark, partitions, links_per_batch
):
    rng = Random(1)
    edges = [(rng.randrange(-40, 40), rng.randrange(-40, 40)) for _ in range(30)] + [
        (99, 99)
    ]
    edges += [(node, node + 1) for node in range(100, 130)] + [
        (250, leaf) for leaf in range(200, 240)
    ]
    edges_df = create_literal_df(spark, edges, "first long, second long").repartition(
        partitions
    )
    with tasks.workspace(spark, "test") as workspace:
        actual = dict(
            values(components.components(edges_df, workspace, links_per_batch))
        )
    assert actual == brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert not Path(workspace.folder.removeprefix("file:")).exists()


def test_merging_edges_from_map_in_arrow_uses_one_python_worker_per_task(
    spark, monkeypatch
):
    plans, original_store = [], tasks.Workspace.store

    def capture_plan_and_store(workspace, df):
        plans.append(get_physical_plan(df))
        return original_store(workspace, df)

    monkeypatch.setattr(tasks.Workspace, "store", capture_plan_and_store)
    input_df = create_literal_df(spark, [(1, 2)], "first long, second long")
    with tasks.workspace(spark, "test") as workspace:
        edges_df = input_df.mapInArrow(lambda batches: batches, input_df.schema)
        assert values(components.components(edges_df, workspace)) == [(1, 1), (2, 1)]
    assert max(plan.count("MapInArrow") for plan in plans) == get_physical_plan(
        edges_df
    ).count("MapInArrow")


def test_exclude_ids_preserves_columns_duplicates_and_null_ids(spark, no_broadcast):
    docs = documents(spark, [(1, "a"), (2, "b"), (2, "b"), (3, None), (None, "c")])
    filtered_df = keyed.exclude_ids(
        docs, create_literal_df(spark, [(1,), (9,)], "doc_id long")
    )
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert values(filtered_df, "doc_id", "text") == [
        (None, "c"),
        (2, "b"),
        (2, "b"),
        (3, None),
    ]


def test_deduplicate_by_id_keeps_first_text_in_sort_order(spark):
    docs = documents(
        spark, [(1, "b"), (1, None), (1, "a"), (1, "a"), (2, None), (None, "c")]
    )
    deduplicated_df = keyed.deduplicate_by_id(docs)
    assert deduplicated_df.columns == docs.columns and values(
        deduplicated_df, "doc_id", "text"
    ) == [(1, "a"), (2, None)]
