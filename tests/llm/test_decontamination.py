"""Test benchmark contamination detection against a brute-force n-gram search."""

from __future__ import annotations

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    load_benchmark_items,
    load_sample_texts,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from tests.support import values
from tillwright.llm import queries
from tillwright.llm.decontamination import detect_contamination
from tillwright.session import create_literal_df

ITEM = generate_text(1, 40).split()


def benchmark(spark, items):
    return with_conflicting_columns(
        create_literal_df(spark, items, "item_id long, text string")
    )


def test_sample_contamination_matches_brute_force(spark, sample_dir):
    expected = brute_force.contamination(
        load_sample_texts(sample_dir), load_benchmark_items(sample_dir)
    )
    assert any(row[-1] for row in expected)
    assert values(queries.benchmark_contamination(spark, sample_dir)) == expected


def test_edge_case_items_and_documents(spark, no_broadcast):
    item_text = " ".join(ITEM)
    items = [
        (10, item_text),
        (10, item_text),
        (9, " ".join(ITEM[5:25])),
        (2, "two WORDS"),
        (3, "X"),
        (4, "again " * 20),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, "one two three four five"),
        (7, "École"),
        (8, "a b c"),
        (11, "a b c d"),
    ]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *(
                " ".join(ITEM[start : start + size])
                for start in (0, 14, 27)
                for size in (12, 13)
            ),
            " -\n".join(ITEM).upper(),
            " ".join([*ITEM[:20], "changed", *ITEM[21:]]),
            " ".join(reversed(ITEM)),
            *(
                f"{generate_text(2, n_clean_words)} {' '.join(ITEM[:13])}"
                for n_clean_words in (247, 248)
            ),
            f"{generate_text(3, 60_000)} {item_text} {generate_text(4, 60_000)} {item_text}",
            *(
                "a b",
                "c d",
                "a b c",
                "b c d a b c d a b",
                "zero one two three four five",
            ),
        ]
    )
    results = detect_contamination(
        documents(spark, with_duplicate_and_null_ids(texts)), benchmark(spark, items)
    ).collect()
    digests = {
        row.doc_id: brute_force.sha256(",".join(sorted(map(str, row.item_ids))))
        for row in results
    }
    summary = [
        (*row[:3], len(row.item_ids), digests[row.doc_id], row.contaminated)
        for row in results
    ]
    assert sorted(summary) == brute_force.contamination(texts, items)
    assert all(
        sum(end - start for start, end in row.passages) == row.n_hit for row in results
    )
    assert [(60_000, 60_040), (120_040, 120_080)] in [
        list(map(tuple, row.passages)) for row in results
    ]


def test_empty_tables(spark):
    result_df = detect_contamination(documents(spark, {1: "a b"}), benchmark(spark, []))
    assert values(result_df) == [(1, 2, 0, [], [], False)]
    assert (
        values(
            detect_contamination(documents(spark, {}), benchmark(spark, [(1, "a b")]))
        )
        == []
    )
