"""Minimum-cost binary labelling of a graph using a minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence


def _find_augmenting_path(
    start: int,
    residual: list[dict[int, int]],
    terminal_caps: list[int],
    in_source: list[bool],
) -> tuple:
    """Return the nearest node with residual capacity to the sink (or None) and the BFS predecessor map."""
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in predecessors and not in_source[neighbour]:
                predecessors[neighbour] = node
                if terminal_caps[neighbour] < 0:
                    return neighbour, predecessors
                queue.append(neighbour)
    return None, predecessors


def source_side(
    terminal_caps: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties are assigned to the sink side.

    A positive `terminal_caps[i]` is the capacity from the source to node i; a negative value gives the capacity
    from node i to the sink. `edges` are undirected (node, node, capacity) tuples.

    Flow is pushed from one node at a time along shortest augmenting paths. If a node has excess flow but no path,
    all nodes reachable from it are on the source side. No later path can use them, so later searches skip them.
    """
    terminal_caps, in_source = list(terminal_caps), [False] * len(terminal_caps)
    residual: list[dict[int, int]] = [{} for _ in terminal_caps]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    for start in range(len(terminal_caps)):
        while terminal_caps[start] > 0 and not in_source[start]:
            end, predecessors = _find_augmenting_path(
                start, residual, terminal_caps, in_source
            )
            if end is None:
                for node in predecessors:
                    in_source[node] = True
                break
            path = [(predecessors[end], end)]
            while (node := path[-1][0]) != start:
                path.append((predecessors[node], node))
            flow = min(
                terminal_caps[start],
                -terminal_caps[end],
                *(residual[u][v] for u, v in path),
            )
            terminal_caps[start] -= flow
            terminal_caps[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return in_source
