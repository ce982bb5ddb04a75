"""Allocate tokens from overlapping sources to per-source quotas while minimizing repetition.

The flow network has one node per membership pattern (the set of sources a document belongs to) and
one per source. A pattern can supply any of its sources. It is fed by parallel edges of equal capacity
with per-token costs of 1, 2, 3 and so on. This makes its cost convex, so all documents eligible for a
quota are used once before any of them is used twice.

The network size scales with the number of patterns, not the number of documents.
"""

from collections import Counter, deque
from collections.abc import Mapping

# Number of parallel edges per epoch (one pass over a pattern's documents).
STEPS_PER_EPOCH = 8

Source = str | None
Pattern = tuple[Source, ...]


def min_cost_flow(
    pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Solve the min-cost max-flow problem and return the tokens each pattern supplies to each source.

    Uses successive shortest paths. Only the first edge of a path has a cost, so any augmenting path
    from the cheapest usable edge is a shortest path. Ties are broken by the order of ``pattern_sizes``.
    """
    graph = _ResidualGraph(quotas)
    used: Counter[Pattern] = Counter()
    for cost in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        for pattern, size in pattern_sizes.items():
            while amount := graph.augment(
                pattern, size * cost // STEPS_PER_EPOCH - used[pattern]
            ):
                used[pattern] += amount
    return {
        pattern: {
            source: amount
            for source in pattern
            if source in quotas and (amount := graph.flow[source][pattern])
        }
        for pattern in pattern_sizes
    }


class _ResidualGraph:
    """Residual graph of the current flow. A saturated source can accept tokens if a supplier is rerouted."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.flow: dict[Source, Counter[Pattern]] = {
            source: Counter() for source in quotas
        }
        self._unmet = dict(quotas)
        self._open = set(quotas)

    def augment(self, start: Pattern, capacity: int) -> int:
        """Push up to ``capacity`` tokens along one path from ``start`` to an unmet quota and return the amount."""
        path = self._path_from(start) if capacity else []
        if not path:
            return 0
        reverse_edges = [
            (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
        ]
        end = path[-1][1]
        amount = min(
            capacity,
            self._unmet[end],
            *(self.flow[source][pattern] for pattern, source in reverse_edges),
        )
        for pattern, source in path:
            self.flow[source][pattern] += amount
        for pattern, source in reverse_edges:
            self.flow[source][pattern] -= amount
        self._unmet[end] -= amount
        return amount

    def _path_from(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path by BFS and return its forward edges, or an empty list if none exists."""
        queue = deque([(start, [])])
        visited_patterns = {start}
        visited_sources = set()
        while queue:
            pattern, prefix = queue.popleft()
            for source in pattern:
                if source in self._open and source not in visited_sources:
                    visited_sources.add(source)
                    path = [*prefix, (pattern, source)]
                    if self._unmet[source]:
                        return path
                    suppliers = [
                        p
                        for p, amount in self.flow[source].items()
                        if amount and p not in visited_patterns
                    ]
                    visited_patterns.update(suppliers)
                    queue.extend((supplier, path) for supplier in suppliers)
        # Prune these sources: no later search can reach an unmet quota through them either.
        self._open -= visited_sources
        return []
