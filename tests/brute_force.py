"""Single-machine reference implementations used to validate the distributed graph algorithms."""

import heapq
from collections import Counter, defaultdict

import numpy as np


def page_rank(
    nodes: list[str], edges: list[tuple[str, str, int]], damping: float = 0.85
) -> dict[str, float]:
    """Compute exact PageRank scores by solving the linear system."""
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        if source != target:
            weights[node_index[target], node_index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )


def shortest_paths(
    costs: dict[tuple[str, str], int],
) -> dict[tuple[str, str], tuple[int, int]]:
    """Return (cost, hops) for each connected pair using Dijkstra's algorithm, breaking cost ties by fewest hops."""
    adjacency = defaultdict(list)
    for (source, target), cost in costs.items():
        adjacency[source].append((target, cost))
    distances = {}
    for source in list(adjacency):
        queue = [(0, 0, source)]
        while queue:
            cost, hops, node = heapq.heappop(queue)
            if (source, node) not in distances:
                distances[source, node] = (cost, hops)
                for target, edge_cost in adjacency[node]:
                    heapq.heappush(queue, (cost + edge_cost, hops + 1, target))
    return {
        (source, target): value
        for (source, target), value in distances.items()
        if source != target
    }


def components(edges: list[tuple[str, str]]) -> dict[str, str]:
    """Map each node to the smallest node id in its connected component."""
    node_components: dict[str, set[str]] = {}
    for a, b in edges:
        merged = node_components.get(a, {a}) | node_components.get(b, {b})
        node_components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in node_components.items()}


def modularity(edges: list[tuple[str, str, int]], communities: dict[str, str]) -> float:
    """Compute the modularity of a community assignment on a weighted, undirected graph."""
    total_weight = sum(weight for _, _, weight in edges)
    strengths = Counter()
    for a, b, weight in edges:
        strengths[communities[a]] += weight
        strengths[communities[b]] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if communities[a] == communities[b]
    )
    return internal_weight / total_weight - sum(
        (strength / (2 * total_weight)) ** 2 for strength in strengths.values()
    )
