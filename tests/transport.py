"""Exact solver for small transportation problems, used as a reference for district assignments."""

from __future__ import annotations

import numpy as np

_INFINITE_COST = np.iinfo(np.int64).max // 4


def solve_transportation_problem(
    supply: np.ndarray, cost: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost integer flow from zones to districts, and each district's dual price.

    `cost` is an integer matrix indexed by zone and district. Each district receives at most `capacity`,
    and total capacity must exceed total supply. Each zone is first assigned to its cheapest district.
    Excess load is then moved along the shortest augmenting path to a district with spare capacity.
    A district's price is the cost of its shortest path.
    """
    num_districts = cost.shape[1]
    flow = np.zeros_like(cost)
    flow[np.arange(len(supply)), cost.argmin(axis=1)] = supply
    # For each pair of districts, the minimum marginal cost of transferring one call, and that call's zone.
    transfer_cost = np.full((num_districts, num_districts), _INFINITE_COST)
    transfer_zone = np.zeros_like(transfer_cost)
    changed_districts = range(num_districts)
    while True:
        for district in changed_districts:
            zones = np.flatnonzero(flow[:, district])
            marginal_cost = cost[zones] - cost[zones, district, None]
            transfer_cost[district] = marginal_cost.min(axis=0, initial=_INFINITE_COST)
            transfer_zone[district] = (
                zones[marginal_cost.argmin(axis=0)] if len(zones) else 0
            )
        load = flow.sum(axis=0)
        prices, successor = _find_shortest_paths(
            transfer_cost, is_full=load >= capacity
        )
        if load.max() <= capacity:
            return flow, prices

        path = [load.argmax()]
        while successor[path[-1]] >= 0:
            path.append(successor[path[-1]])
        sources, targets = path[:-1], path[1:]
        zones = transfer_zone[sources, targets]
        amount = min(
            load[path[0]] - capacity,
            capacity - load[path[-1]],
            flow[zones, sources].min(),
        )
        flow[zones, sources] -= amount
        flow[zones, targets] += amount
        changed_districts = path


def _find_shortest_paths(
    transfer_cost: np.ndarray, is_full: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each district's Bellman-Ford distance to one with spare capacity, and its successor (-1 if none)."""
    distance = np.where(is_full, _INFINITE_COST, 0)
    successor = np.full(len(is_full), -1)
    while True:
        candidates = transfer_cost + distance
        improved = is_full & (candidates.min(axis=1) < distance)
        if not improved.any():
            return distance, successor
        distance[improved], successor[improved] = candidates[improved].min(
            axis=1
        ), candidates[improved].argmin(axis=1)
