"""Brute-force reference implementations of the library's distributed algorithms."""

from collections.abc import Callable, Hashable, Iterable
from itertools import combinations


def edit_distance(a: str, b: str) -> int:
    previous_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
        previous_row = row
    return previous_row[-1]


def find_near_pairs(texts: Iterable[tuple[Hashable, str]]) -> list[tuple]:
    """Return all pairs of texts in the same group with an edit distance of 1 or 2."""
    pairs = (
        (group, a, b)
        for (group, a), (other_group, b) in combinations(sorted(set(texts)), 2)
        if group == other_group
    )
    scored_pairs = (
        (group, a, b, edit_distance(a, b))
        for group, a, b in pairs
        if abs(len(a) - len(b)) <= 2
    )
    return [pair for pair in scored_pairs if pair[-1] <= 2]


def build_adjacency(nodes: Iterable, has_edge: Callable) -> dict:
    """Map each node to its set of neighbours according to `has_edge`."""
    adjacency = {node: set() for node in nodes}
    for a, b in combinations(adjacency, 2):
        if has_edge(a, b):
            adjacency[a].add(b)
            adjacency[b].add(a)
    return adjacency


def bfs_distances(start, graph: dict) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in graph[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def find_components(graph: dict) -> list[tuple]:
    """Return each node with the smallest node and the size of its connected component."""
    components = {}
    for node in graph:
        if node not in components:
            members = bfs_distances(node, graph)
            components |= dict.fromkeys(members, (min(members), len(members)))
    return sorted((node, *component) for node, component in components.items())


def nearest(graph: dict, sources: Iterable) -> list[tuple]:
    """Return (node, distance, nearest source) for each reachable node. Ties go to the smallest source."""
    best = {}
    for source in sources:
        for node, distance in bfs_distances(source, graph).items():
            best[node] = min(best.get(node, (distance, source)), (distance, source))
    return sorted((node, *match) for node, match in best.items())
