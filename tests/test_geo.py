import math

import pytest

from geodemand.functions.geo import haversine_km
from geodemand.storage import create_small_table

EXPECTED_KM_BY_POINTS = {
    (47.6, -122.3, 47.6, -122.3): 0.0,
    (0.0, 0.0, 0.0, 1.0): 111.226343,
    (0.0, 179.5, 0.0, -179.5): 111.226343,
    (36.12, -86.67, 33.94, -118.40): 2887.259951,
    (0.0, 0.0, 90.0, 0.0): 10010.370831,
    (0.0, 0.0, 0.0, 180.0): 20020.741663,
    (-12.0, 0.0, 12.0, 180.0): 20020.741663,
}


def compute_distances(spark, pairs):
    df = create_small_table(spark, pairs, "a double, b double, c double, d double")
    return df.select(
        haversine_km("a", "b", "c", "d"), haversine_km("c", "d", "a", "b")
    ).collect()


def test_known_distances_in_both_directions(spark):
    for (forward, reverse), expected in zip(
        compute_distances(spark, EXPECTED_KM_BY_POINTS), EXPECTED_KM_BY_POINTS.values()
    ):
        assert (forward, reverse) == pytest.approx((expected, expected), abs=1e-6)


def test_null_or_non_finite_coordinates_return_null_or_nan(spark):
    pairs = [(value, 1.0, 2.0, 3.0) for value in (None, math.nan, math.inf)]
    null_result, nan_result, inf_result = (
        forward for forward, _ in compute_distances(spark, pairs)
    )
    assert null_result is None and math.isnan(nan_result) and math.isnan(inf_result)
