"""Local search for assigning a bounded number of stores to warehouses, run within a single task.

``costs`` is a store-by-warehouse matrix, infinite where there is no lane. ``assignment`` holds each store's warehouse
index, ``loads`` the capacity each store uses, and ``free_capacity`` each warehouse's remaining capacity.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np

# Gains in tonne-kilometres below this are rounding noise.
_GAIN_TOLERANCE = 1e-6
_MAX_PRICE_ITERATIONS = 400


def _total_cost(costs: np.ndarray, assignment: np.ndarray) -> float:
    return costs[np.arange(len(assignment)), assignment].sum()


def compute_shadow_prices(
    costs: np.ndarray,
    loads: np.ndarray,
    assignment: np.ndarray,
    free_capacity: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return each warehouse's shadow price per unit of capacity, and a lower bound on any feasible assignment's cost.

    Uses subgradient ascent on the Lagrangian dual, raising prices at overloaded warehouses (Held and Karp, 1971).
    """
    capacities = free_capacity + np.bincount(assignment, loads, len(free_capacity))
    upper_bound = _total_cost(costs, assignment)
    prices = np.zeros(len(free_capacity))
    best = (np.zeros(len(free_capacity)), 0.0)
    for step in range(_MAX_PRICE_ITERATIONS):
        penalized_costs = costs + loads[:, None] * prices
        relaxed_assignment = penalized_costs.argmin(axis=1)
        lower_bound = (
            _total_cost(penalized_costs, relaxed_assignment) - prices @ capacities
        )
        best = max(best, (prices, lower_bound), key=lambda candidate: candidate[1])
        excess = np.bincount(relaxed_assignment, loads, len(free_capacity)) - capacities
        excess[(prices == 0) & (excess < 0)] = 0
        if not excess.any():
            break
        prices = np.maximum(
            prices
            + 0.985**step * (upper_bound - lower_bound) / (excess @ excess) * excess,
            0,
        )
    return best


def _assign_by_regret(
    penalized_costs: np.ndarray, loads: np.ndarray, capacities: np.ndarray
) -> np.ndarray | None:
    """Assign stores greedily by descending regret (second-best minus best cost); return None if one does not fit."""
    lowest_costs = np.sort(penalized_costs, axis=1)[:, :2]
    assignment = np.zeros(len(loads), np.int64)
    free_capacity = capacities.copy()
    for store in np.argsort(lowest_costs[:, 0] - lowest_costs[:, -1], kind="stable"):
        feasible_costs = np.where(
            free_capacity >= loads[store], penalized_costs[store], np.inf
        )
        if feasible_costs.min() == np.inf:
            return None
        assignment[store] = feasible_costs.argmin()
        free_capacity[assignment[store]] -= loads[store]
    return assignment


def _apply_ejection_moves(
    costs: np.ndarray,
    loads: np.ndarray,
    assignment: np.ndarray,
    free_capacity: np.ndarray,
) -> bool:
    """Move stores to cheaper warehouses, using free capacity or ejecting another store; return whether any moved.

    An ejected store can go to any warehouse with capacity, including the vacated one, so full warehouses can swap.
    """
    initial_assignment = assignment.copy()
    max_gains = costs[np.arange(len(assignment)), assignment] - costs.min(axis=1)
    for store in np.argsort(-max_gains, kind="stable")[
        : np.count_nonzero(max_gains > _GAIN_TOLERANCE)
    ]:
        gains = costs[store, assignment[store]] - costs[store]
        free_capacity[assignment[store]] += loads[store]
        direct_gains = np.where(free_capacity >= loads[store], gains, -np.inf)
        candidates = np.flatnonzero(
            (gains[assignment] > _GAIN_TOLERANCE)
            & (free_capacity[assignment] + loads >= loads[store])
        )
        ejection_gains = (
            gains[assignment[candidates]] + costs[candidates, assignment[candidates]]
        )[:, None] - costs[candidates]
        ejection_gains[free_capacity < loads[candidates, None]] = -np.inf
        ejection_gains[np.arange(len(candidates)), assignment[candidates]] = -np.inf
        if ejection_gains.max(initial=0) > max(direct_gains.max(), _GAIN_TOLERANCE):
            ejected, destination = np.unravel_index(
                ejection_gains.argmax(), ejection_gains.shape
            )
            ejected = candidates[ejected]
            free_capacity[[assignment[ejected], destination]] += [
                loads[ejected],
                -loads[ejected],
            ]
            assignment[store], assignment[ejected] = assignment[ejected], destination
        elif direct_gains.max() > _GAIN_TOLERANCE:
            assignment[store] = direct_gains.argmax()
        free_capacity[assignment[store]] -= loads[store]
    return (assignment != initial_assignment).any()


def _apply_three_way_swaps(
    costs: np.ndarray,
    loads: np.ndarray,
    assignment: np.ndarray,
    free_capacity: np.ndarray,
    prices: np.ndarray,
) -> bool:
    """Apply cost-reducing cyclic swaps of three stores across three warehouses; return whether any store moved.

    A feasible swap's gain is bounded by its reduction in penalized cost plus the shadow value of the free capacity.
    This bound prunes most stores, and the remaining combinations are searched exhaustively.
    """
    penalized_costs = costs + loads[:, None] * prices
    initial_assignment = assignment.copy()
    for sources in (
        list(triple)
        for triple in permutations(np.unique(assignment), 3)
        if triple[0] == min(triple)
    ):
        targets = [*sources[1:], sources[0]]
        store_groups = [np.flatnonzero(assignment == source) for source in sources]
        net_gains = [
            penalized_costs[stores, source] - penalized_costs[stores, target]
            for stores, source, target in zip(store_groups, sources, targets)
        ]
        gain_bound = (
            sum(gains.max() for gains in net_gains)
            + prices[targets] @ free_capacity[targets]
        )
        if gain_bound <= _GAIN_TOLERANCE:
            continue
        first_candidates, *other_candidates = (
            stores[gains.max() - gains < gain_bound]
            for stores, gains in zip(store_groups, net_gains)
        )
        for first_store in first_candidates:
            store_grid = (first_store, *np.ix_(*other_candidates))
            swap_gains = sum(
                np.where(
                    loads[store] - loads[ejected] <= free_capacity[target],
                    costs[store, source] - costs[store, target],
                    -np.inf,
                )
                for store, ejected, source, target in zip(
                    store_grid, (*store_grid[1:], first_store), sources, targets
                )
            )
            if swap_gains.max() > _GAIN_TOLERANCE:
                swap_stores = [
                    first_store,
                    *map(
                        np.take,
                        other_candidates,
                        np.unravel_index(swap_gains.argmax(), swap_gains.shape),
                    ),
                ]
                free_capacity[sources] += loads[swap_stores]
                free_capacity[targets] -= loads[swap_stores]
                assignment[swap_stores] = targets
                break
    return (assignment != initial_assignment).any()


def optimize_assignment(
    costs: np.ndarray,
    loads: np.ndarray,
    assignment: np.ndarray,
    free_capacity: np.ndarray,
) -> np.ndarray:
    """Return an assignment no costlier than the input and locally optimal under moves, swaps and three-way swaps.

    The search starts from a greedy assignment using the prices from ``compute_shadow_prices``, if that is cheaper.
    """
    prices, _ = compute_shadow_prices(costs, loads, assignment, free_capacity)
    capacities = free_capacity + np.bincount(assignment, loads, len(free_capacity))
    greedy_assignment = _assign_by_regret(
        costs + loads[:, None] * prices, loads, capacities
    )
    assignment = (
        greedy_assignment
        if greedy_assignment is not None
        and _total_cost(costs, greedy_assignment)
        < _total_cost(costs, assignment) - _GAIN_TOLERANCE
        else assignment.copy()
    )
    free_capacity = capacities - np.bincount(assignment, loads, len(free_capacity))
    while _apply_ejection_moves(
        costs, loads, assignment, free_capacity
    ) or _apply_three_way_swaps(costs, loads, assignment, free_capacity, prices):
        pass
    return assignment
