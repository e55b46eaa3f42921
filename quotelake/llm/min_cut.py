"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_weights: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the node labels of a minimum s-t cut: true for the source side, false for the sink side.

    A positive terminal weight is the capacity of an edge from the source, which is cut if the node is labelled false.
    A negative one gives the capacity of an edge to the sink. ``edges`` are undirected ``(node, node, capacity)``
    tuples. If there are several minimum cuts, the one with the fewest true nodes is returned.

    Flow is pushed along shortest augmenting paths. If a search cannot reach the sink, no later augmentation can create
    a path from the nodes it visited, so they are permanently assigned to the source side and not searched again.
    """
    excess = list(terminal_weights)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            end, parents = _find_augmenting_path(start, residual, excess, source_side)
            if end is None:
                for node in parents:
                    source_side[node] = True
            else:
                _augment(start, end, parents, residual, excess)
    return source_side


def _find_augmenting_path(
    start: int,
    residual: list[dict[int, int]],
    excess: list[int],
    source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    """Search breadth-first for a node with residual capacity to the sink. Return it (or None) and the parent map."""
    parents, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return neighbour, parents
                queue.append(neighbour)
    return None, parents


def _augment(
    start: int,
    end: int,
    parents: dict[int, int],
    residual: list[dict[int, int]],
    excess: list[int],
) -> None:
    path, node = [], end
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(
        excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
    )
    excess[start] -= flow
    excess[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
