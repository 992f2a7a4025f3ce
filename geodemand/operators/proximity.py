"""Distance-range joins on the sphere, implemented as equi-joins on a 3D grid of cubes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodemand.functions.geo import EARTH_RADIUS_KM, haversine_km, to_unit_vector
from geodemand.operators.columns import with_column_computed_once
from geodemand.operators.skew import skew_aware_join
from geodemand.storage import materialize

# Cubes at level l have sides of 2^l km. At the finest level, the index along each axis fits in 18 bits.
_FINEST_LEVEL = -3
_AXIS_POSITIONS = 1 << 18
_AXES = ("_x", "_y", "_z")
_ROUNDING_MARGIN_KM = 1e-3


def with_cartesian_position(
    points: DataFrame, latitude: str = "latitude", longitude: str = "longitude"
) -> DataFrame:
    """Append the earth-centred Cartesian coordinates `_x`, `_y` and `_z`, in km."""
    vector = to_unit_vector(latitude, longitude)
    position = F.struct(
        *[
            (component * EARTH_RADIUS_KM).alias(axis)
            for axis, component in zip(_AXES, vector)
        ]
    )
    return points.select("*", F.inline(F.array(position)))


def containing_cube_id(level: Column) -> Column:
    """Return the id of the cube at `level` that contains the row's Cartesian position."""
    side_km = F.pow(2.0, level)
    return _cube_id(level, *[F.floor(F.col(axis) / side_km) for axis in _AXES])


def with_cubes_in_radius(
    positions: DataFrame, radius_km: Column, level: Column
) -> DataFrame:
    """Explode each Cartesian position into one row per `_cube` at `level` that may contain a point within the radius.

    No cube is missed, because the chord between two points is never longer than their great-circle distance.
    """
    exploded = positions.withColumns(
        {"_side": F.pow(2.0, level), "_reach": radius_km + _ROUNDING_MARGIN_KM}
    )
    for axis in _AXES:
        indices_sql = f"sequence(floor(({axis} - _reach) / _side), floor(({axis} + _reach) / _side))"
        exploded = exploded.withColumn(
            f"{axis}_step", F.expr(f"explode({indices_sql})")
        )
    cube_id = _cube_id(level, *[F.col(f"{axis}_step") for axis in _AXES])
    return exploded.select(*positions.columns, cube_id.alias("_cube"))


def _cube_id(level: Column, x: Column, y: Column, z: Column) -> Column:
    return (
        (level.cast("long") * _AXIS_POSITIONS + x) * _AXIS_POSITIONS + y
    ) * _AXIS_POSITIONS + z


class RangeIndex:
    """Spatial index for finding all sites within a radius of each point. The radius may vary by point.

    Sites are indexed once per power of two between `least_km` and `most_km`, and each point probes a few
    cubes at the level that matches its radius. Radii outside that range still work, but are slower.
    """

    def __init__(
        self,
        sites: DataFrame,
        latitude: str,
        longitude: str,
        least_km: float,
        most_km: float,
    ):
        self._site_columns = sites.columns
        self._site_point = (latitude, longitude)
        self._finest, self._coarsest = (
            F.lit(math.floor(math.log2(max(2 * km, 2.0**_FINEST_LEVEL))))
            for km in (least_km, most_km)
        )
        indexed = with_cartesian_position(sites, latitude, longitude)
        indexed = indexed.withColumn(
            "_level", F.explode(F.sequence(self._finest, self._coarsest))
        ).select(
            *sites.columns,
            containing_cube_id(F.col("_level")).alias("_cube"),
            *[F.col(axis).alias(f"_site{axis}") for axis in _AXES],
        )
        self._filed = materialize(indexed, "filed-sites")

    def within(self, points: DataFrame, radius_km: Column) -> DataFrame:
        """Return one row per point-site pair at most `radius_km` apart, with its `distance_km`."""
        level = F.least(
            F.greatest(F.floor(F.log2(radius_km * 2)), self._finest), self._coarsest
        )
        positions = with_column_computed_once(
            with_cartesian_position(points), "_level", level
        )
        pairs = skew_aware_join(
            with_cubes_in_radius(positions, radius_km, F.col("_level")),
            self._filed,
            ["_cube"],
        )
        chord_km = F.expr(
            f"sqrt({' + '.join(f'({a} - _site{a}) * ({a} - _site{a})' for a in _AXES)})"
        )
        nearby = pairs.filter(chord_km <= radius_km + _ROUNDING_MARGIN_KM)
        nearby = with_column_computed_once(
            nearby,
            "distance_km",
            haversine_km(*self._site_point, "latitude", "longitude"),
        )
        return nearby.filter(F.col("distance_km") <= radius_km).select(
            *points.columns, *self._site_columns, "distance_km"
        )
