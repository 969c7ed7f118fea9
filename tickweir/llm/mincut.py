"""Minimum-cost binary labelling of graph nodes via max-flow/min-cut (Greig, Porteous and Seheult, 1989)."""

from collections import Counter
from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties favour the smallest source side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an edge from the node to
    the sink. An undirected edge ``(u, v, capacity)`` costs its capacity if the cut separates its endpoints.
    """
    excess = list(terminal_capacities)
    residual = [Counter() for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] += capacity
        residual[v][u] += capacity

    # A node that is reachable from the source but cannot reach the sink stays that way, so later searches skip it.
    is_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            predecessors, queue = {start: start}, [start]
            for node in queue:
                if excess[node] < 0:
                    _augment_path(node, predecessors, residual, excess)
                    break
                for neighbor, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbor not in predecessors
                        and not is_source_side[neighbor]
                    ):
                        predecessors[neighbor] = node
                        queue.append(neighbor)
            else:
                for node in queue:
                    is_source_side[node] = True
    return is_source_side


def _augment_path(
    end: int, predecessors: dict[int, int], residual: list[Counter], excess: list[int]
) -> None:
    """Push the bottleneck flow along the augmenting path found by BFS, updating ``residual`` and ``excess``."""
    path_edges, start = [], end
    while predecessors[start] != start:
        path_edges.append((predecessors[start], start))
        start = predecessors[start]
    flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path_edges))
    excess[start] -= flow
    excess[end] += flow
    for u, v in path_edges:
        residual[u][v] -= flow
        residual[v][u] += flow
