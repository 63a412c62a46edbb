"""Tests for the generic operators, including comparisons with brute-force reference implementations."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rand, spark_partition_id, xxhash64

from tests import brute_force
from tests.support import sort_rows, get_physical_plan, values
from tillwright import scratch
from tillwright.operators import graphs, keys, sampling
from tillwright.operators.columns import (
    snake_case_columns,
    split_blank,
    trim_text_columns,
)
from tillwright.operators.joins import lookup_join, semi_join, anti_join
from tillwright.operators.outliers import find_sigma_clipped_rows
from tillwright.operators.ranking import quantile_scores, running_total
from tillwright.operators.sampling import select_sample_candidates, stratified_sample
from tillwright.operators.similarity import SHORT_TEXT_LENGTH, find_similar_pairs
from tillwright.operators.sizes import is_small
from tillwright.session import create_literal_df, settings_changed


def test_snake_case_columns_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="order_id"):
        snake_case_columns(
            spark.range(1).selectExpr("id AS `Order ID`", "id AS `Order-ID`")
        )


def test_trims_only_spaces_and_splits_blank_rows(spark):
    df = create_literal_df(
        spark, [(1, "  a "), (2, "\t"), (3, "   "), (4, None)], "`a.b` int, text string"
    )
    non_blank_df, blank_df = split_blank(trim_text_columns(df), "text")
    assert (values(non_blank_df), values(blank_df)) == (
        [(1, "a"), (2, "\t")],
        [(3, ""), (4, None)],
    )


def test_null_keys_are_grouped_but_never_matched(spark):
    df = create_literal_df(
        spark,
        [("a", None), ("a", 2), ("b", None), (None, 5), (None, 4)],
        "key string, value int",
    )
    deduplicated_df = keys.first_per_key(
        df, "key", [keys.nulls_last("value")], copies=F.count("*")
    )
    assert values(deduplicated_df) == [(None, 4, 2), ("a", 2, 2), ("b", None, 1)]
    assert values(keys.find_duplicate_keys(df, "key")) == [(None, 2), ("a", 2)]
    assert values(keys.rows_with_duplicate_key(df, "key")) == [("a", None), ("a", 2)]
    assert values(keys.rows_with_unique_key(df, "key")) == [
        (None, 4),
        (None, 5),
        ("b", None),
    ]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_broadcast_and_salted_joins_return_same_rows(spark, threshold, null_safe):
    rows = [(row_id, [None, 7, row_id % 50][row_id % 3]) for row_id in range(600)]
    names = {None: "nobody"} | {key: f"name {key}" for key in range(1, 40, 2)}
    matches = {key: name for key, name in names.items() if null_safe or key is not None}
    df = create_literal_df(spark, rows, "id int, key int")
    lookup_df = create_literal_df(spark, names.items(), "key long, name string")
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = lookup_join(df, lookup_df, "key", null_safe=null_safe)
        assert ("_salt" in get_physical_plan(joined_df)) == (threshold == "-1")
        assert values(joined_df) == [
            (row_id, key, matches.get(key)) for row_id, key in rows
        ]
        duplicated_df = lookup_df.union(lookup_df)
        assert values(semi_join(df, duplicated_df, "key", null_safe=null_safe)) == [
            row for row in rows if row[1] in matches
        ]
        unmatched_df = anti_join(df, duplicated_df, "key", null_safe=null_safe)
        assert values(unmatched_df) == [row for row in rows if row[1] not in matches]


def test_small_input_prefilters_large_lookup_with_broadcast_semi_join(spark):
    lookup_df = spark.range(100_000).selectExpr("id AS key", "-id AS value")
    df = create_literal_df(spark, [(None,), (-1,), (5,), (5,)], "key long")
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined_df = lookup_join(df, lookup_df, "key")
        assert any(
            "BroadcastHashJoin" in node and "LeftSemi" in node
            for node in get_physical_plan(joined_df).splitlines()
        )
        assert values(joined_df) == [(None, None), (-1, None), (5, -5), (5, -5)]
        assert values(anti_join(df, lookup_df, "key")) == [(None,), (-1,)]


def test_lookup_join_scans_large_table_without_materialising_it(
    spark, tmp_path, no_broadcast
):
    spark.range(10).selectExpr("id", "-id AS value", "0 AS other").write.parquet(
        str(tmp_path / "table")
    )
    joined_df = lookup_join(
        spark.range(3),
        spark.read.parquet(str(tmp_path / "table")).select("id", "value"),
        "id",
    )
    assert "FileScan parquet" in get_physical_plan(joined_df) and values(joined_df) == [
        (0, 0),
        (1, -1),
        (2, -2),
    ]


def test_lookup_join_spreads_identical_hot_key_rows_across_partitions(
    spark, no_broadcast
):
    skewed_df = spark.range(60_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    lookup_df = spark.range(-1, 60_000).selectExpr("id AS key", "id AS value")
    with settings_changed(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        partition_counts = (
            lookup_join(skewed_df, lookup_df, "key")
            .groupBy(spark_partition_id())
            .agg(F.count("value"))
            .collect()
        )
    assert sum(count for _, count in partition_counts) == 60_000
    assert max(count for _, count in partition_counts) < 5000


def test_lookup_join_spreads_hot_key_from_single_input_partition(spark, no_broadcast):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key", "map(id, id) AS unhashable"
    )
    lookup_df = spark.range(-1, 60_000).selectExpr("id AS key", "id AS value")
    with settings_changed(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = lookup_join(skewed_df.repartition("key"), lookup_df, "key")
        partition_counts = (
            joined_df.groupBy(spark_partition_id()).agg(F.count("value")).collect()
        )
    assert sum(count for _, count in partition_counts) == 60_000
    assert max(count for _, count in partition_counts) < 5000


def test_checkpoint_size_estimate_reflects_materialised_data(spark):
    large_df = spark.range(2_000_000).select(xxhash64("id").alias("key"))
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert not is_small(large_df.filter("key % 9999 = 0"))
        assert is_small(scratch.checkpoint(large_df.filter("key % 9999 = 0")))
        assert not is_small(scratch.checkpoint(large_df.filter("key % 20 = 0")))


def test_running_totals_continue_across_range_partitions(spark):
    amounts = [random.Random(seed).randint(-50, 99) for seed in range(500)]
    df = create_literal_df(spark, enumerate(amounts), "id int, amount long")
    with settings_changed(spark, {"spark.sql.adaptive.enabled": "false"}):
        ranked_df = running_total(df, [desc("amount"), "id"], col("amount"))
        assert "SinglePartition" not in get_physical_plan(ranked_df)
        expected = enumerate(accumulate(sorted(amounts, reverse=True)), 1)
        assert values(ranked_df, "place", "running", "overall") == [
            (*row, sum(amounts)) for row in expected
        ]


@pytest.mark.parametrize(
    "amounts", [[4], [1, 2], [3] * 9, [1] * 70 + list(range(30)), list(range(23))]
)
def test_quantile_scores_count_strictly_lower_rows(spark, amounts):
    df = create_literal_df(spark, [(amount,) for amount in amounts], "amount int")
    scored_df = quantile_scores(df, {"high": col("amount"), "low": -col("amount")}, 5)

    def expected_score(amount: int, sign: int) -> int:
        return 1 + 5 * sum(sign * other < sign * amount for other in amounts) // len(
            amounts
        )

    assert values(scored_df) == sorted(
        (amount, expected_score(amount, 1), expected_score(amount, -1))
        for amount in amounts
    )


def test_stratified_sample_counts_duplicates_and_is_order_independent(spark):
    rows = [(stratum, max(i, 0)) for stratum in range(40) for i in range(-100, 200)] + [
        (None, 1)
    ] * 3
    df = create_literal_df(spark, rows, "stratum int, value int")
    sample = values(stratified_sample(df, ["stratum"], 30))
    assert Counter((stratum, size) for stratum, _, size in sample) == {(None, 3): 3} | {
        (n, 300): 30 for n in range(40)
    }
    assert Counter(row[:2] for row in sample) <= Counter(rows)
    assert statistics.mean(value == 0 for _, value, _ in sample) == pytest.approx(
        1 / 3, abs=0.05
    )
    assert sample == values(
        stratified_sample(df.orderBy(rand(1)).repartition(7), ["stratum"], 30)
    )


def test_sample_candidates_are_pruned_without_shuffle(spark, monkeypatch):
    df = spark.range(90_000).selectExpr(
        "id % 2 AS stratum", "if(id % 3 = 0, id % 300, id) AS value"
    )
    candidates_df = select_sample_candidates(
        df.filter("value >= 300"), ["stratum"], 10, 0
    )
    assert (
        "hashpartitioning" not in get_physical_plan(candidates_df)
        and 20 <= candidates_df.count() < 1500
    )
    sample = values(stratified_sample(df, ["stratum"], 10))
    monkeypatch.setattr(sampling, "CELLS_PER_DRAW", 1)
    assert sample == values(stratified_sample(df, ["stratum"], 10))


def test_finds_all_similar_pairs_in_small_and_large_blocks(spark):
    rng = random.Random(5)
    letters = "abcdeé \U0001d400"

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *letters])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    lengths = [
        0,
        2,
        3,
        9,
        9,
        SHORT_TEXT_LENGTH - 1,
        SHORT_TEXT_LENGTH,
        SHORT_TEXT_LENGTH + 1,
        70,
    ]
    texts = [
        add_typos(base_text)
        for base_text in ["".join(rng.choices(letters, k=length)) for length in lengths]
        * 14
    ]
    records = list(
        enumerate(
            [("crowded", text) for text in texts + ["abc"] * 80]
            + [("quiet", t) for t in texts[:40]]
        )
    )
    df = create_literal_df(
        spark,
        [(row_id, *record) for row_id, record in records],
        "id int, area string, name string",
    )
    expected = [
        (left_id, right_id, distance)
        for (left_id, (left_area, left_text)), (
            right_id,
            (right_area, right_text),
        ) in combinations(records, 2)
        if left_area == right_area
        and (distance := brute_force.edit_distance(left_text, right_text)) <= 2
    ]
    assert values(find_similar_pairs(df, "area", col("id"), col("name"), 2)) == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(400)] + [
        (1500, leaf) for leaf in range(1000, 1300)
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    components_df = graphs.connected_components(
        create_literal_df(spark, edges, "first int, second int")
    )
    assert dict(components_df.collect()) == brute_force.connected_components(edges)


def test_page_rank_is_unchanged_when_high_degree_node_is_salted(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(graphs, "LINKS_PER_LANE", 4)
    edges = [(0, leaf, 2 + leaf % 3) for leaf in range(1, 30)] + [
        (1, 2, 9),
        (40, 41, 2),
    ]
    ranked_rows = graphs.page_rank(
        create_literal_df(spark, edges, "first int, second int, weight int"), 7
    ).collect()
    assert {row.node: row.score for row in ranked_rows} == pytest.approx(
        brute_force.page_rank(edges, 7), rel=1e-12
    )
    assert {row.node: row.degree for row in ranked_rows} == Counter(
        node for edge in edges for node in edge[:2]
    )


def test_sigma_clipping_detects_outliers_iteratively(spark):
    groups = {
        "layered": [0.1, -0.1] * 100 + [10.0**power for power in range(1, 13)],
        "equal": [0.1] * 50,
        "on the limit": [0.1] * 16 + [0.7],
        "just beyond": [0.1] * 17 + [0.7],
    }
    df = create_literal_df(
        spark,
        [(name, x) for name, xs in groups.items() for x in xs],
        "kind string, x double",
    )
    outliers = defaultdict(list)
    for kind, x, iteration in values(find_sigma_clipped_rows(df, "kind", "x", 4, 10)):
        outliers[kind].append((x, iteration))
    assert outliers == {
        "layered": sort_rows((10.0 ** (13 - n), n) for n in range(1, 11)),
        "just beyond": [(0.7, 1)],
    }
