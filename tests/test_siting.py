import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from geodemand.operators.districts import assign_districts
from geodemand.plans import geography
from geodemand.storage import create_small_table
from tests.compare import run_query, distances_km, collect_sorted_rows
from tests.odd_city import call_row, map_row, write_tables
from tests.transport import solve_transportation_problem


@pytest.fixture(params=["odd_city", "tiny_city"])
def city(request):
    return request.getfixturevalue(request.param)


def test_new_sites_match_brute_force_greedy_search(spark, city):
    calls = run_query(
        city, "SELECT latitude, longitude, km FROM local_calls"
    ).to_numpy()
    candidates = run_query(
        city, "SELECT DISTINCT latitude, longitude FROM city_map ORDER BY ALL"
    ).dropna()
    candidate_distances = distances_km(calls[:, :2], candidates)
    expected = []
    cost = distances_km(
        calls[:, :2], run_query(city, "SELECT latitude, longitude FROM stations")
    ).min(axis=1, keepdims=True)
    for pick_no in range(1, 6):
        savings = np.maximum(cost - candidate_distances, 0)
        best_idx = savings.sum(axis=0).argmax()
        expected.append(
            (
                pick_no,
                *candidates.iloc[best_idx],
                np.count_nonzero(savings[:, best_idx]),
                savings[:, best_idx].sum(),
            )
        )
        cost = np.minimum(cost, candidate_distances[:, [best_idx]])
    np.testing.assert_allclose(
        collect_sorted_rows(geography.choose_new_sites(spark, city)),
        expected,
        rtol=1e-9,
    )


def test_site_selection_breaks_ties_by_coordinates_and_stops_at_zero_gain(
    spark, tmp_path
):
    city_map = [
        map_row("A", 0.1, 0.0),
        map_row("East", 0.0, 0.01, "Parks"),
        map_row("West", 0.0, -0.01, "Parks"),
    ]
    city = write_tables(
        tmp_path, {"city_map": city_map, "call_log": [call_row("F1", 0.0, 0.0)] * 2}
    )
    assert [
        row[:4] for row in collect_sorted_rows(geography.choose_new_sites(spark, city))
    ] == [(1, 0.0, -0.01, 2)]


def test_relocation_matches_ten_lloyd_iterations(spark, city):
    calls = run_query(city, "SELECT latitude, longitude FROM local_calls").to_numpy()
    initial_centroids = run_query(
        city, "SELECT DISTINCT latitude, longitude FROM stations ORDER BY ALL"
    ).to_numpy()
    centroids = initial_centroids.copy()
    for _ in range(10):
        assignments = distances_km(calls, centroids).argmin(axis=1)
        for cluster in np.unique(assignments):
            centroids[cluster] = calls[assignments == cluster].mean(axis=0)
    expected = np.column_stack(
        [
            initial_centroids,
            centroids,
            np.bincount(assignments, minlength=len(initial_centroids)),
        ]
    )
    np.testing.assert_allclose(
        collect_sorted_rows(geography.relocate_stations(spark, city)),
        expected,
        atol=1e-9,
    )


def lagrangian_lower_bound(call_counts, distances, capacity):
    """Return a lower bound on the minimum total distance. It holds for any non-negative dual prices, however obtained."""
    prices = np.maximum(
        solve_transportation_problem(
            call_counts.astype(int), (distances * 1e6).astype(int), capacity
        )[1]
        / 1e6,
        0,
    )
    return call_counts @ (distances + prices).min(axis=1) - capacity * prices.sum()


def test_districts_allocate_every_cell_within_capacity_at_near_optimal_distance(
    spark, city
):
    cell_key_sql = "floor(latitude * 256), floor(longitude * 256)"
    cells = run_query(
        city,
        f"SELECT {cell_key_sql}, count(*) FROM local_calls GROUP BY ALL ORDER BY ALL",
    ).to_numpy()
    stations = run_query(city, "SELECT station_name, latitude, longitude FROM stations")
    names = sorted(set(stations.station_name))
    site_distances = distances_km(
        (cells[:, :2] + 0.5) / 256, stations[["latitude", "longitude"]]
    )
    distances = np.column_stack(
        [site_distances[:, stations.station_name == name].min(axis=1) for name in names]
    )
    capacity = math.ceil(1.5 * cells[:, 2].sum() / len(names))
    index_by_cell = {(row, col): i for i, (row, col, _) in enumerate(cells)}

    allocations = np.zeros_like(distances)
    for row, col, name, call_count, distance in geography.balanced_districts(
        spark, city
    ).collect():
        idx = index_by_cell[row, col], names.index(name)
        assert call_count > 0 == allocations[idx] and distance == pytest.approx(
            distances[idx]
        )
        allocations[idx] = call_count
    assert (allocations.sum(axis=1) == cells[:, 2]).all() and allocations.sum(
        axis=0
    ).max() <= capacity
    assert (allocations * distances).sum() <= 1.05 * lagrangian_lower_bound(
        cells[:, 2], distances, capacity
    )


def test_hot_cell_is_split_across_many_stations_within_capacity_and_near_lower_bound(
    spark,
):
    """Dual prices that decay linearly with distance from the hot cell give a lower bound independent of the library."""
    sites = np.random.default_rng(2).uniform(0, 24 / 256, (2000, 2))
    cells = np.array(list(itertools.product(range(24), repeat=2)))
    call_counts = np.where((cells == 12).all(axis=1), 200_000, 700)
    station_schema = (
        "station_name string, station_latitude double, station_longitude double"
    )
    stations_df = create_small_table(
        spark, [(str(i), *site) for i, site in enumerate(sites)], station_schema
    )
    points_df = create_small_table(
        spark,
        zip(*((cells + 0.5) / 256).T, call_counts),
        "latitude double, longitude double, calls int",
    )
    allocations = assign_districts(
        points_df.selectExpr("*", "explode(sequence(1, calls))"), stations_df
    ).toPandas()

    capacity = math.ceil(1.5 * call_counts.sum() / 2000)
    distances = distances_km((cells + 0.5) / 256, sites)
    assert allocations.groupby("station_name").calls.sum().max() <= capacity
    assert (
        allocations.groupby(["cell_row", "cell_col"]).calls.sum().tolist()
        == call_counts.tolist()
    )
    assert (
        allocations.calls @ allocations.distance_km
        <= 1.05 * supergradient_lower_bound(call_counts, distances, capacity)
    )


def supergradient_lower_bound(call_counts, distances, capacity):
    """Return the best lower bound found by supergradient ascent, which raises the prices of overloaded stations."""
    hot_cell_distances = distances[call_counts.argmax()]
    candidate_prices = (
        np.maximum(radius - hot_cell_distances, 0)
        for radius in np.linspace(0, hot_cell_distances.max(), 30)
    )
    prices = max(
        candidate_prices,
        key=lambda prices: call_counts @ (distances + prices).min(axis=1)
        - capacity * prices.sum(),
    )
    best_bound, momentum = 0, 0
    for step_size in np.geomspace(0.02, 0.0005, 600):
        cost = distances + prices
        assignments = cost.argmin(axis=1)
        best_bound = max(
            best_bound,
            call_counts @ cost[np.arange(len(call_counts)), assignments]
            - capacity * prices.sum(),
        )
        momentum = 0.8 * momentum + 0.2 * np.clip(
            np.bincount(assignments, call_counts, distances.shape[1]) / capacity - 1,
            -1,
            5,
        )
        prices = np.maximum(prices + step_size * momentum, 0)
        prices = np.maximum(
            prices,
            np.sort(hot_cell_distances + prices)[call_counts.max() // capacity]
            - hot_cell_distances,
        )
    return best_bound


ZONE_STRATEGY = strategies.tuples(
    strategies.integers(1, 2), *[strategies.integers(0, 6)] * 3
)


@settings(deadline=None, database=None, derandomize=True)
@given(strategies.lists(ZONE_STRATEGY, min_size=1, max_size=4))
def test_transportation_solver_matches_exhaustive_search(zones):
    supply = np.array(zones)[:, 0]
    cost = np.array(zones)[:, 1:]
    capacity = supply.sum() // 3 + 1
    call_costs = cost.repeat(supply, axis=0)
    feasible = (
        assignment
        for assignment in itertools.product(range(3), repeat=len(call_costs))
        if max(np.bincount(assignment)) <= capacity
    )
    min_cost = min(
        call_costs[range(len(call_costs)), assignment].sum() for assignment in feasible
    )

    flow, prices = solve_transportation_problem(supply, cost, capacity)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == supply).all()
        and flow.sum(axis=0).max() <= capacity
    )
    assert (
        (flow * cost).sum()
        == min_cost
        == supply @ (cost + prices).min(axis=1) - capacity * prices.sum()
    )
