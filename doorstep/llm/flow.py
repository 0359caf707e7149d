"""Allocate per-source quotas and fill them at minimum cost from documents that may belong to several sources.

Both steps operate on totals per source and per *pattern*, the set of sources that a document belongs to.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping

Source = str | None
Pattern = tuple[Source, ...]

# Number of times a pattern's marginal token cost increases per epoch (one pass over its documents).
COST_STEPS_PER_EPOCH = 8


def allocate_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, float], total: float
) -> dict[Source, float]:
    """Allocate ``total`` in proportion to ``weights``, capping each source and redistributing the excess by weight."""
    targets = dict.fromkeys(caps, 0.0)
    sources = sorted(
        (source for source in caps if weights.get(source, 0) > 0),
        key=lambda s: caps[s] / weights[s],
    )
    remaining_weight = sum(weights[source] for source in sources)
    for source in sources:
        targets[source] = float(
            min(caps[source], total * weights[source] / remaining_weight)
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def _find_augmenting_path(
    start: Pattern,
    flows: Mapping[Source, Counter],
    deficits: Mapping[Source, int],
    closed: set[Source],
) -> list[tuple[Pattern, Source]]:
    """Return the arcs of a path from ``start`` to a source below its quota, or an empty list if there is none.

    Each later pattern on the path reroutes its flow to free capacity in the preceding source. Sources that cannot
    reach an unmet quota never will again, so they are added to ``closed``.
    """
    paths = {source: [(start, source)] for source in start if source not in closed}
    queue = list(paths)
    for source in queue:
        if deficits[source]:
            return paths[source]
        for pattern in +flows[source]:
            for next_source in pattern:
                if next_source not in paths and next_source not in closed:
                    paths[next_source] = [*paths[source], (pattern, next_source)]
                    queue.append(next_source)
    closed.update(paths)
    return []


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the number of tokens each pattern supplies to each of its sources in a min-cost max-flow solution.

    A pattern's supply is modelled as parallel arcs of increasing cost, each with the capacity of one epoch step; all
    other arcs have zero cost. For any convex cost, the shortest augmenting paths therefore start at the cheapest step
    with residual capacity. No token is repeated while an unused one could replace it, even by rerouting through other
    sources.
    """
    flows: dict[Source, Counter] = defaultdict(Counter)
    deficits = Counter(quotas)
    used = Counter()
    closed = set()
    for step in range(1, max_epochs * COST_STEPS_PER_EPOCH + 1):
        for start, size in sizes.items():
            capacity = size * step // COST_STEPS_PER_EPOCH
            while used[start] < capacity and (
                path := _find_augmenting_path(start, flows, deficits, closed)
            ):
                reverse_arcs = [
                    (pattern, source)
                    for (_, source), (pattern, _) in zip(path, path[1:], strict=False)
                ]
                amount = min(
                    capacity - used[start],
                    deficits[path[-1][1]],
                    *[flows[s][p] for p, s in reverse_arcs],
                )
                for pattern, source in path:
                    flows[source][pattern] += amount
                for pattern, source in reverse_arcs:
                    flows[source][pattern] -= amount
                used[start] += amount
                deficits[path[-1][1]] -= amount
    return {
        pattern: {source: flows[source][pattern] for source in pattern}
        for pattern in sizes
    }
