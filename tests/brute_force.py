"""Pure-Python reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance in code points."""
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    component_ids = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in component_ids:
                component_ids[node] = start
                frontier += neighbours[node]
    return component_ids


def page_rank(edges: list[tuple], iterations: int) -> dict:
    """Compute weighted PageRank over undirected edges with a damping factor of 0.85."""
    directed_edges = edges + [
        (target, source, weight) for source, target, weight in edges
    ]
    weighted_degree = Counter()
    for source, _, weight in directed_edges:
        weighted_degree[source] += weight
    scores = {node: 1 / len(weighted_degree) for node in weighted_degree}
    for _ in range(iterations):
        prev_scores = scores
        scores = {node: 0.15 / len(weighted_degree) for node in weighted_degree}
        for source, target, weight in directed_edges:
            scores[target] += (
                0.85 * prev_scores[source] * weight / weighted_degree[source]
            )
    return scores
