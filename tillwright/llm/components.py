"""Connected components over the edges produced by similarity operators."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tillwright.llm import tasks
from tillwright.llm.arrays import merge_components
from tillwright.operators.graphs import connected_components
from tillwright.operators.joins import lookup_join

# Number of edges a task merges at a time (16 MB of ids).
EDGES_PER_BATCH = 1_000_000


def components(
    edges: DataFrame, workspace: tasks.Workspace, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``node`` of the ``first``-``second`` edges with its ``component``, the smallest reachable node.

    Each task merges its local edges into trees. Only the bridges between trees that share a node are then
    contracted across the cluster, so the edges never have to be collected on one machine.
    """
    # The edges come from a Python operator. A second one in the same task would double the executors' Python workers.
    edges = workspace.store(edges.select("first", "second"))
    trees = workspace.store(
        tasks.map_arrow_batches(
            edges, partial(_merge_edge_batches, edges_per_batch), "node long, root long"
        )
    )
    min_roots = workspace.store(trees.groupBy("node").agg(F.min("root").alias("home")))
    conflicting_roots = lookup_join(trees, min_roots, "node").filter("root != home")
    bridges = workspace.store(
        conflicting_roots.selectExpr("root AS first", "home AS second").distinct()
    )
    if bridges.isEmpty():
        return min_roots.toDF("node", "component")
    labelled = lookup_join(
        min_roots,
        workspace.store(connected_components(bridges)).toDF("home", "component"),
        "home",
    )
    return workspace.store(
        labelled.select("node", coalesce("component", "home").alias("component"))
    )


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each node to its smallest reachable node, preserving the connected components."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    return (
        nodes,
        nodes[
            merge_components(
                np.arange(len(nodes)), indices[: len(src)], indices[len(src) :]
            )
        ],
    )


def _merge_edge_batches(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    return (
        to_star_edges(*tasks.to_numpy_columns(batch, "first", "second"))
        for batch in tasks.rebatch(batches, size)
    )
