"""Min-cost flow from word pools to source quotas, with a convex cost for reusing a pool.

Each pool's supply is split into steps, each a fraction of its word count, and a word in step k
costs k. All other arcs have zero cost, so the shortest augmenting path always starts at the
cheapest remaining step. The successive shortest path algorithm therefore processes the steps in
order and finds each path by breadth-first search.

Infeasible quotas are scaled down first, so that sources competing for the same words all receive
the same fraction of their quota.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from itertools import accumulate, pairwise

Pool = tuple[str, ...]

STEPS_PER_PASS = 32


def solve_min_cost_flow(
    pool_sizes: Mapping[Pool, int],
    quotas: Mapping[str, int],
    max_passes: int,
    steps_per_pass: int = STEPS_PER_PASS,
) -> dict[tuple[Pool, str], int]:
    """Return the min-cost max flow, keyed by pool and source. A pool is a tuple of its sources.

    No pool supplies more than ``max_passes`` times its size. Ties go to the pool that sorts first.
    """
    pools = sorted(pool_sizes)
    network = _ResidualNetwork(
        compute_fair_quotas(
            {pool: max_passes * pool_sizes[pool] for pool in pools}, quotas
        )
    )
    for step in range(max_passes * steps_per_pass):
        unblocked_pools = []
        for pool in pools:
            low, high = (
                pool_sizes[pool] * bound // steps_per_pass for bound in (step, step + 1)
            )
            if network.send(pool, high - low):
                unblocked_pools.append(pool)
        pools = unblocked_pools
    return {
        (pool, source): flow
        for source, inflows in network.received.items()
        for pool, flow in inflows.items()
        if flow
    }


def compute_fair_quotas(
    supplies: Mapping[Pool, int], quotas: Mapping[str, int]
) -> dict[str, int]:
    """Return each source's allocation in a maximum flow that is max-min fair by quota fraction.

    First try to give every source the same fraction of its quota. If that is infeasible, the
    minimum cut separates sources with surplus supply from those that exhaust all their pools, and
    each side is solved independently.
    """
    fair_quotas = {}
    subproblems = [(supplies, dict(sorted(quotas.items())))]
    while subproblems:
        supplies, quotas = subproblems.pop()
        scaled_quotas = _scale_down_quotas(quotas, sum(supplies.values()))
        network = _ResidualNetwork(scaled_quotas)
        for pool, supply in supplies.items():
            network.send(pool, supply)
        if not any(network.unmet.values()):
            fair_quotas |= scaled_quotas
            continue
        deficit_quotas = {
            source: quotas[source]
            for source in quotas
            if source not in network.dead_ends
        }
        surplus_quotas = {
            source: quotas[source] for source in quotas if source in network.dead_ends
        }
        deficit_supplies, surplus_supplies = Counter(), {}
        for pool, supply in supplies.items():
            if deficit_sources := tuple(
                source for source in pool if source in deficit_quotas
            ):
                deficit_supplies[deficit_sources] += supply
            else:
                surplus_supplies[pool] = supply
        subproblems += (
            (deficit_supplies, deficit_quotas),
            (surplus_supplies, surplus_quotas),
        )
    return fair_quotas


def _scale_down_quotas(quotas: Mapping[str, int], total_supply: int) -> dict[str, int]:
    """Scale quotas proportionally to integers that sum to ``total_supply``, if they exceed it."""
    total_demand = sum(quotas.values())
    if total_demand <= total_supply:
        return dict(quotas)
    bounds = (
        prefix_sum * total_supply // total_demand
        for prefix_sum in accumulate(quotas.values(), initial=0)
    )
    return {
        source: high - low
        for source, (low, high) in zip(quotas, pairwise(bounds), strict=True)
    }


class _ResidualNetwork:
    """Residual network that tracks each source's unmet demand and its reversible inflow per pool.

    ``dead_ends`` holds sources with no path to a source with unmet demand.
    """

    def __init__(self, quotas: Mapping[str, int]):
        self.unmet = dict(quotas)
        self.received: dict[str, Counter[Pool]] = defaultdict(Counter)
        self.dead_ends: set[str] = set()

    def send(self, pool: Pool, amount: int) -> bool:
        """Push up to ``amount`` words. Return False if any remain: the pool then stays blocked."""
        while amount:
            if not (path := self._path(pool)):
                return False
            deficit_source = path[0][1]
            reverse_arcs = [
                (arc_pool, source) for (arc_pool, _), (_, source) in zip(path, path[1:])
            ]
            capacities = (
                self.received[source][arc_pool] for arc_pool, source in reverse_arcs
            )
            bottleneck = min(amount, self.unmet[deficit_source], *capacities)
            for arcs, delta in ((path, bottleneck), (reverse_arcs, -bottleneck)):
                for arc_pool, source in arcs:
                    self.received[source][arc_pool] += delta
            self.unmet[deficit_source] -= bottleneck
            amount -= bottleneck
        return True

    def _path(self, start: Pool) -> list[tuple[Pool, str]]:
        """Return an augmenting path's forward arcs, from an unsatisfied source back to ``start``."""
        source_parents = {}
        pool_parents = {start: None}
        queue = deque([start])
        while queue:
            pool = queue.popleft()
            for source in pool:
                if source in source_parents or source in self.dead_ends:
                    continue
                source_parents[source] = pool
                if self.unmet[source]:
                    path = [(pool, source)]
                    while (prev_source := pool_parents[path[-1][0]]) is not None:
                        path.append((source_parents[prev_source], prev_source))
                    return path
                for supplier, flow in self.received[source].items():
                    if flow and supplier not in pool_parents:
                        pool_parents[supplier] = source
                        queue.append(supplier)
        self.dead_ends.update(source_parents)
        return []
