"""Minimum-cost binary labelling of graph nodes using Dinic's maximum flow algorithm."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the sink side.

    A positive terminal is the capacity from the source to that node, and a negative one is the
    capacity from that node to the sink. Edges are undirected (a, b, capacity) tuples.
    """
    supply = list(terminals)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    while True:
        sources = [node for node, amount in enumerate(supply) if amount > 0]
        level_graph = _build_level_graph(sources, residual)
        if all(supply[node] >= 0 for node in level_graph):
            return [node in level_graph for node in range(len(supply))]
        for source in sources:
            _push_blocking_flow(source, supply, residual, level_graph)


def _build_level_graph(
    sources: list[int], residual: list[dict[int, int]]
) -> dict[int, list[int]]:
    """Map each reachable node in the residual graph to its neighbours on the next BFS level."""
    level = dict.fromkeys(sources, 0)
    queue = list(sources)
    level_graph = {}
    for node in queue:
        level_graph[node] = []
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in level:
                level[neighbour] = level[node] + 1
                queue.append(neighbour)
            if capacity and level[neighbour] > level[node]:
                level_graph[node].append(neighbour)
    return level_graph


def _push_blocking_flow(
    source: int,
    supply: list[int],
    residual: list[dict],
    level_graph: dict[int, list[int]],
) -> None:
    """Push flow from `source` until its supply runs out or the level graph has no augmenting path."""
    path = [source]
    while path and supply[source] > 0:
        node = path[-1]
        if supply[node] < 0:
            edges = list(zip(path, path[1:]))
            bottleneck = min(
                supply[source], -supply[node], *(residual[a][b] for a, b in edges)
            )
            supply[source] -= bottleneck
            supply[node] += bottleneck
            for a, b in edges:
                residual[a][b] -= bottleneck
                residual[b][a] += bottleneck
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
