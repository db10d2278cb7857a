"""Minimum-cost binary labeling of graph nodes via max-flow/min-cut (Greig, Porteous and Seheult, 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the nodes on the source side of a minimum cut, choosing the smallest set if several cuts tie.

    A positive terminal capacity is an edge from the source to the node; a negative one is from the node to the sink.
    Edges (a, b, capacity) are undirected. Each node in turn pushes its excess along shortest augmenting paths. If a
    search can't reach the sink, none of the nodes it visited ever will, so later searches skip them.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    source_side: set[int] = set()
    for node in range(len(excess)):
        while excess[node] > 0 and node not in source_side:
            parents, end = _find_augmenting_path(node, residual, excess, source_side)
            if end is None:
                source_side.update(parents)
            else:
                _augment_flow(node, end, parents, residual, excess)
    return source_side


def _find_augmenting_path(
    start: int, residual: list[dict[int, int]], excess: list[int], source_side: set[int]
) -> tuple[dict[int, int], int | None]:
    """Run a BFS from `start`. Return the parent map and the nearest node with residual sink capacity, or None."""
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbor, capacity in residual[node].items():
            if capacity and neighbor not in parents and neighbor not in source_side:
                parents[neighbor] = node
                if excess[neighbor] < 0:
                    return parents, neighbor
                queue.append(neighbor)
    return parents, None


def _augment_flow(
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
    flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
    excess[start] -= flow
    excess[end] += flow
    for a, b in path:
        residual[a][b] -= flow
        residual[b][a] += flow
