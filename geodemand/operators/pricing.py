"""Station prices that move calls away from overloaded stations, computed from per-station aggregates only.

Each cell splits its calls across stations in proportion to exp(-(distance + price) / temperature). The prices that
keep every load within capacity maximise a concave function, the smoothed dual of the transportation problem (Cuturi,
2013). They are found by damped Newton steps, annealing the temperature until the assignment is nearly hard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

_COOLING_FACTOR = 4
_MAX_STEPS_PER_TEMPERATURE = 30
_MIN_TEMPERATURE_KM = 1e-9
_ACTIVE_SET_ROUNDS, _SOLVER_ROUNDS = 12, 300


class FlowStats(NamedTuple):
    """Assignment statistics at a given set of prices, summed over all cells.

    `km` is the total distance; `soft_cost` and `least_cost` are the soft and exact minimum of distance plus price.
    The largest contributions to each station's `load` are stored as sparse triplets: the `flow` to station `name`
    from the cells whose cheapest station is `favourite`.
    """

    km: float
    soft_cost: float
    least_cost: float
    load: np.ndarray
    name: np.ndarray
    favourite: np.ndarray
    flow: np.ndarray


class DualPrices(NamedTuple):
    """A price in km for each station, and the softmax temperature (`softness`)."""

    prices: np.ndarray
    softness: float


def anneal_prices(
    compute_stats: Callable[[DualPrices], FlowStats],
    num_stations: int,
    capacity: int,
    temperature: float,
    slack: float,
) -> Iterator[tuple[DualPrices, FlowStats]]:
    """Yield prices and flow stats at decreasing temperatures, misassigning at most about `slack` of all calls."""
    duals = DualPrices(np.zeros(num_stations), temperature)
    damping = 1 / temperature
    while duals.softness >= _MIN_TEMPERATURE_KM:
        stats = compute_stats(duals)
        for _ in range(_MAX_STEPS_PER_TEMPERATURE):
            excess = stats.load - capacity
            if (
                np.abs(excess[(duals.prices > 0) | (excess > 0)]).sum()
                <= slack * stats.load.sum()
            ):
                break
            step, predicted_gain = _newton_step(
                stats, excess, duals, damping * np.maximum(stats.load, capacity)
            )
            trial_stats = compute_stats(
                trial_duals := duals._replace(prices=duals.prices + step)
            )
            actual_gain = (
                trial_stats.soft_cost - stats.soft_cost - capacity * step.sum()
            )
            if actual_gain > 0:
                duals, stats = trial_duals, trial_stats
            damping = (
                damping / 4
                if actual_gain > predicted_gain / 2
                else damping * (2 if actual_gain > 0 else 16)
            )
        yield duals, stats
        duals = duals._replace(softness=duals.softness / _COOLING_FACTOR)
        damping = damping * _COOLING_FACTOR


def _newton_step(
    stats: FlowStats, excess: np.ndarray, duals: DualPrices, damping: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the price update predicted to remove the excess load, and its predicted gain. Prices stay non-negative."""
    num_stations = len(excess)
    source_flow = np.bincount(stats.favourite, stats.flow, num_stations)

    def load_reduction(delta: np.ndarray) -> np.ndarray:
        mean_delta = np.bincount(
            stats.favourite, stats.flow * delta[stats.name], num_stations
        ) / source_flow.clip(1e-300)
        inflow = np.bincount(
            stats.name, stats.flow * mean_delta[stats.favourite], num_stations
        )
        return (stats.load * delta - inflow) / duals.softness + damping * delta

    step = np.zeros(num_stations)
    is_free = (duals.prices > 0) | (excess > 0)
    for _ in range(_ACTIVE_SET_ROUNDS):
        step = _solve_conjugate_gradient(
            load_reduction, excess, np.where(is_free, step, -duals.prices), is_free
        )
        was_free = is_free
        is_free = np.where(
            is_free, duals.prices + step > 0, excess > load_reduction(step)
        )
        if (is_free == was_free).all():
            break
    step = np.maximum(step, -duals.prices)
    return step, step @ (excess - load_reduction(step) / 2)


def _solve_conjugate_gradient(
    matvec: Callable, rhs: np.ndarray, x: np.ndarray, is_free: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` for the free entries by conjugate gradients; the others keep their initial values."""
    direction = residual = (rhs - matvec(x)) * is_free
    for _ in range(_SOLVER_ROUNDS):
        if (squared_error := residual @ residual) <= 1e-8 * (rhs * is_free) @ rhs:
            break
        product = matvec(direction) * is_free
        step_size = squared_error / (direction @ product)
        x = x + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / squared_error * direction
    return x
