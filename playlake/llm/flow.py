"""Allocate tokens from overlapping sources to per-source quotas while minimizing repetition."""

from collections import deque
from collections.abc import Sequence


def solve_min_cost_flow(
    patterns: Sequence[Sequence[int]],
    sizes: Sequence[int],
    quotas: Sequence[int],
    max_epochs: int,
    steps: int = 8,
) -> list[dict[int, int]]:
    """Solve a min-cost max-flow problem and return each membership pattern's token allocation per source.

    Pattern `p` is supplied through `steps` parallel arcs per epoch, each carrying an equal share of `sizes[p]`
    at a higher cost per token than the previous arc. Arcs from patterns to their sources have zero cost, and
    source `s` accepts up to `quotas[s]`. Flow is augmented along successive shortest paths. Only the first arc of a
    path has a cost, so the shortest paths start at the cheapest remaining arcs, and the result is optimal for any
    convex repetition cost.
    """
    network = _FlowNetwork(patterns, quotas)
    for step in range(max_epochs * steps):
        for pattern, size in enumerate(sizes):
            supply = size * (step + 1) // steps - size * step // steps
            while supply and (pushed := network.push(pattern, supply)):
                supply -= pushed
    return network.flow


class _FlowNetwork:
    def __init__(
        self, patterns: Sequence[Sequence[int]], quotas: Sequence[int]
    ) -> None:
        self.flow = [dict.fromkeys(sources, 0) for sources in patterns]
        self.unmet = list(quotas)
        self.feeders: list[list[int]] = [[] for _ in quotas]
        for pattern, sources in enumerate(patterns):
            for source in sources:
                self.feeders[source].append(pattern)
        # Sources with no residual path to an unmet quota. Adding flow never creates one, so they can be skipped.
        self.closed: set[int] = set()

    def push(self, start: int, supply: int) -> int:
        """Push up to `supply` from pattern `start` to an unmet quota, rerouting other patterns' flow if needed."""
        path = self._path(start)
        if not path:
            return 0
        end = path[0][2]
        amount = min(
            supply,
            self.unmet[end],
            *(self.flow[pattern][from_source] for from_source, pattern, _ in path[:-1]),
        )
        self.unmet[end] -= amount
        for from_source, pattern, to_source in path:
            self.flow[pattern][to_source] += amount
            if from_source is not None:
                self.flow[pattern][from_source] -= amount
        return amount

    def _path(self, start: int) -> list[tuple[int | None, int, int]]:
        """Find an augmenting path by BFS and return its (from_source, pattern, to_source) hops in reverse order."""
        hop_to: dict[int, tuple[int | None, int, int]] = {}
        queue, seen = deque([(None, start)]), {start}
        while queue:
            from_source, pattern = queue.popleft()
            for source in self.flow[pattern]:
                if source in hop_to or source in self.closed:
                    continue
                hop_to[source] = from_source, pattern, source
                if self.unmet[source]:
                    path = [hop_to[source]]
                    while path[-1][0] is not None:
                        path.append(hop_to[path[-1][0]])
                    return path
                reroutable = [
                    other
                    for other in self.feeders[source]
                    if other not in seen and self.flow[other][source]
                ]
                seen.update(reroutable)
                queue.extend((source, other) for other in reroutable)
        self.closed.update(hop_to)
        return []
