"""Brute-force reference implementations of the graph algorithms."""

from collections import Counter
from collections.abc import Iterable


def least_reachable(groups: Iterable[Iterable[int]]) -> dict[int, int]:
    """Merge overlapping groups and map each node to the lowest ID in its connected component."""
    components: list[set[int]] = []
    for group in map(set, groups):
        overlapping = [component for component in components if component & group]
        components = [component for component in components if not component & group]
        components.append(group.union(*overlapping))
    return {node: min(component) for component in components for node in component}


def reference_pagerank(
    edges: list[tuple[int, int]], iterations: int
) -> dict[int, float]:
    """Compute PageRank iteratively with a damping factor of 0.85. Duplicate edges add weight."""
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if node not in out_degree)
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores
