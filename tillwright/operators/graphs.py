"""Connected components and PageRank over an undirected edge list with columns ``first`` and ``second``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillwright import scratch
from tillwright.operators.joins import lookup_join

LINKS_PER_LANE = 2000
ITERATIONS_PER_CHECKPOINT = 5


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list with its ``component``, identified by the component's smallest node.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node is mapped to the node with the
    lowest hash among itself and its neighbours, until no edges remain. The graph shrinks by a constant
    factor per iteration, so even a long chain takes only a logarithmic number of iterations.
    """
    mappings = []
    links, metrics = scratch.checkpoint_and_measure(
        links.select("first", "second"), links=count("*")
    )
    while metrics["links"] or not mappings:
        priority = struct(xxhash64("neighbour", lit(len(mappings))), "neighbour")
        neighbours_df = _symmetrize_edges(links).select(
            "node", explode(array("node", "neighbour")).alias("neighbour")
        )
        mapping_df = scratch.checkpoint(
            neighbours_df.groupBy("node").agg(
                min_by("neighbour", priority).alias("label")
            )
        )
        contracted_df = lookup_join(links, mapping_df.toDF("first", "one"), "first")
        contracted_df = lookup_join(
            contracted_df, mapping_df.toDF("second", "other"), "second", keys_like=links
        ).filter("one != other")
        links, metrics = scratch.checkpoint_and_measure(
            contracted_df.selectExpr(
                "least(one, other) AS first", "greatest(one, other) AS second"
            ).distinct(),
            links=count("*"),
        )
        mappings.append(mapping_df)

    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        resolved_df = lookup_join(mapping_df, labels_df.toDF("label", "final"), "label")
        labels_df = scratch.checkpoint(
            resolved_df.select("node", coalesce("final", "label").alias("label"))
        )
    component_ids_df = labels_df.groupBy("label").agg(F.min("node").alias("component"))
    return lookup_join(labels_df, component_ids_df, "label").drop("label")


def with_components(
    nodes: DataFrame, key: str, links: DataFrame, name: str
) -> DataFrame:
    """Add each node's component ID as column ``name``. An isolated node forms its own component."""
    components_df = connected_components(links).toDF(key, name)
    return nodes.join(components_df, key, "left").withColumn(name, coalesce(name, key))


def page_rank(links: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each ``node`` in the edge list with its ``degree`` and PageRank ``score``.

    Edges must be distinct and have a positive ``weight``. They are partitioned once, after which only scores
    are shuffled. A high-degree node's edges are salted by ``lane``, and its score is replicated to each salt.
    """
    directed_edges_df = _symmetrize_edges(scratch.checkpoint(links), "weight")
    nodes, metrics = scratch.checkpoint_and_measure(
        directed_edges_df.groupBy("node").agg(
            count("*").alias("degree"), F.sum("weight").alias("strength")
        ),
        nodes=count("*"),
    )
    initial_score = 1 / max(metrics["nodes"], 1)
    num_salts = ceil(col("degree") / LINKS_PER_LANE)
    targets_df = nodes.selectExpr("node AS neighbour", "degree AS neighbour_degree")
    transitions_df = lookup_join(
        lookup_join(directed_edges_df, nodes, "node"),
        targets_df,
        "neighbour",
        keys_like=directed_edges_df,
    ).select(
        "node",
        pmod(xxhash64("neighbour"), num_salts).alias("lane"),
        *targets_df.columns,
        (col("weight") / col("strength")).alias("share"),
    )
    transitions_df = (
        transitions_df.repartition("node", "lane")
        .sortWithinPartitions("node", "lane")
        .persist()
    )

    scores_df = nodes.select("node", "degree", lit(initial_score).alias("score"))
    updated_score = (1 - damping) * initial_score + damping * F.sum(
        col("score") * col("share")
    )
    try:
        for iteration in range(1, iterations + 1):
            contributions_df = scores_df.withColumn(
                "lane", explode(sequence(lit(0), num_salts - 1))
            ).join(transitions_df, ["node", "lane"])
            scores_df = (
                contributions_df.groupBy(*targets_df.columns)
                .agg(updated_score)
                .toDF("node", "degree", "score")
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores_df = scratch.checkpoint(scores_df)
    finally:
        transitions_df.unpersist()
    return scores_df


def _symmetrize_edges(links: DataFrame, *passthrough_cols: str) -> DataFrame:
    return links.selectExpr(
        "stack(2, first, second, second, first) AS (node, neighbour)", *passthrough_cols
    )
