"""Minimum-cost binary labelling of graph nodes via max-flow/min-cut (Dinic's algorithm)."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    unary_scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Assign each node a boolean label so that the total cost is minimized.

    A positive unary score favours true and a negative one false; the opposite label costs the score's absolute value.
    An edge ``(u, v, cost)`` adds its cost if its endpoints have different labels. Ties are broken in favour of the
    labelling with the fewest true labels.
    """
    network = _FlowNetwork(len(unary_scores))
    for node, score in enumerate(unary_scores):
        if score > 0:
            network.room[network.source][node], network.room[node][network.source] = (
                score,
                0,
            )
        else:
            network.room[node][network.sink], network.room[network.sink][node] = (
                -score,
                0,
            )
    for u, v, cost in edges:
        network.room[u][v] = network.room[v][u] = network.room[u].get(v, 0) + cost

    while network.sink in (distances := network.distances()):
        network.saturate(distances)
    return [node in distances for node in range(len(unary_scores))]


class _FlowNetwork:
    """Residual graph, where ``room[u][v]`` is the residual capacity from ``u`` to ``v``."""

    def __init__(self, num_nodes: int) -> None:
        self.source, self.sink = num_nodes, num_nodes + 1
        self.room: list[dict[int, int]] = [{} for _ in range(num_nodes + 2)]

    def distances(self) -> dict[int, int]:
        """Return the BFS distance from the source to each node reachable in the residual graph."""
        distances, queue = {self.source: 0}, [self.source]
        for node in queue:
            for neighbour, residual in self.room[node].items():
                if residual and neighbour not in distances:
                    distances[neighbour] = distances[node] + 1
                    queue.append(neighbour)
        return distances

    def saturate(self, distances: dict[int, int]) -> None:
        """Push a blocking flow: augment along shortest paths until each has a saturated edge."""
        level_graph = {
            node: [
                neighbour
                for neighbour in self.room[node]
                if distances.get(neighbour) == distance + 1
            ]
            for node, distance in distances.items()
        }
        path = [self.source]
        while path:
            node = path[-1]
            if node == self.sink:
                edges = list(zip(path, path[1:]))
                flow = min(self.room[u][v] for u, v in edges)
                for u, v in edges:
                    self.room[u][v] -= flow
                    self.room[v][u] += flow
                path = [self.source]
            elif not level_graph[node]:
                path.pop()
            elif self.room[node][next_node := level_graph[node][-1]] and (
                next_node == self.sink or level_graph[next_node]
            ):
                path.append(next_node)
            else:
                level_graph[node].pop()
