"""Plan byte transfers between shards as a minimum-cost flow problem. The network has a few arcs per shard."""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple

SOURCE = "source"
TRANSIT = "transit"
SINK = "sink"

Arc = tuple[Hashable, Hashable]


class Transfer(NamedTuple):
    old_shard: int
    new_shard: int
    size: int


def plan_min_cost_transfers(
    sizes: Mapping[int, int], capacities: Sequence[int]
) -> list[Transfer]:
    """Plan transfers that move the fewest bytes while leaving shard ``i`` with at most ``capacities[i]`` bytes.

    Bytes that stay in their shard cost nothing. Moved bytes pass through a single transit node at a cost of 1 each.
    """
    if sum(sizes.values()) > sum(capacities):
        raise ValueError(
            f"{sum(sizes.values())} bytes do not fit into shards of {sum(capacities)} bytes in all"
        )
    arcs: dict[Arc, tuple[int, int]] = {}
    for shard, size in sorted(sizes.items()):
        arcs[SOURCE, ("old", shard)] = arcs[("old", shard), ("new", shard)] = (size, 0)
        arcs[("old", shard), TRANSIT] = (size, 1)
    for shard, capacity in enumerate(capacities):
        arcs[TRANSIT, ("new", shard)] = arcs[("new", shard), SINK] = (capacity, 0)
    flow = minimum_cost_flow(arcs, SOURCE, SINK)

    transfers, receiver = [], 0
    for donor in sorted(sizes):
        while outflow := flow[("old", donor), TRANSIT]:
            while not (inflow := flow[TRANSIT, ("new", receiver)]):
                receiver += 1
            transfers.append(Transfer(donor, receiver, min(outflow, inflow)))
            flow[("old", donor), TRANSIT] -= transfers[-1].size
            flow[TRANSIT, ("new", receiver)] -= transfers[-1].size
    return transfers


def minimum_cost_flow(
    arcs: Mapping[Arc, tuple[int, int]], source: Hashable, sink: Hashable
) -> dict[Arc, int]:
    """Compute a minimum-cost maximum flow from each arc's capacity and cost. Antiparallel arcs are not allowed.

    Each phase computes shortest distances in the residual network, then augments along the shortest paths.
    """
    residual: dict[Hashable, dict[Hashable, int]] = defaultdict(dict)
    costs: dict[Arc, int] = {}
    for (tail, head), (capacity, cost) in arcs.items():
        residual[tail][head], residual[head][tail] = capacity, 0
        costs[tail, head], costs[head, tail] = cost, -cost

    def find_shortest_distances() -> dict[Hashable, int]:
        dist, queue = {source: 0}, deque([source])
        while queue:
            tail = queue.popleft()
            for head, residual_capacity in residual[tail].items():
                if residual_capacity and dist[tail] + costs[tail, head] < dist.get(
                    head, math.inf
                ):
                    dist[head] = dist[tail] + costs[tail, head]
                    queue.append(head)
        return dist

    def augment(
        path: list[Hashable], bottleneck: float, adjacency: dict[Hashable, deque]
    ) -> int:
        tail = path[-1]
        if tail == sink:
            return int(bottleneck)
        while adjacency[tail]:
            head = adjacency[tail][0]
            can_extend = residual[tail][head] and head not in path
            if can_extend and (
                pushed := augment(
                    [*path, head], min(bottleneck, residual[tail][head]), adjacency
                )
            ):
                residual[tail][head] -= pushed
                residual[head][tail] += pushed
                return pushed
            adjacency[tail].popleft()
        return 0

    while sink in (distances := find_shortest_distances()):
        admissible_graph = {
            tail: deque(
                head
                for head in residual[tail]
                if distance + costs[tail, head] == distances.get(head)
            )
            for tail, distance in distances.items()
        }
        while augment([source], math.inf, admissible_graph):
            pass
    return {(tail, head): residual[head][tail] for tail, head in arcs}
