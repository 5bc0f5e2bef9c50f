"""Brute-force reference implementations of graph metrics."""

import numpy as np


def exact_betweenness(neighbours: dict[str, set[str]]) -> dict[str, float]:
    """Return each node's betweenness centrality: the mean fraction of shortest paths through it, over pairs of other nodes."""
    nodes = list(neighbours)
    node_count = len(neighbours)
    adjacency = np.array(
        [[other in neighbours[node] for other in nodes] for node in nodes], dtype=float
    )
    distance = np.where(np.eye(node_count), 0, np.inf)
    path_counts = np.eye(node_count)
    frontier, depth = path_counts, 0
    while frontier.any():
        depth += 1
        frontier = (frontier @ adjacency) * (path_counts == 0)
        distance[frontier > 0] = depth
        path_counts = path_counts + frontier
    betweenness = {}
    for i, node in enumerate(nodes):
        paths_via_node = (distance[:, [i]] + distance[[i], :] == distance) * np.outer(
            path_counts[:, i], path_counts[i, :]
        )
        paths_via_node[i, :] = paths_via_node[:, i] = 0
        betweenness[node] = float(
            (paths_via_node / np.maximum(path_counts, 1)).sum()
            / ((node_count - 1) * (node_count - 2))
        )
    return betweenness
