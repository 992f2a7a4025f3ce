"""Geometry on the sphere. Coordinates are in degrees and distances in kilometres."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from geodemand.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

from geodemand.functions.values import as_column

EARTH_RADIUS_KM = 6372.8


def haversine_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """The great-circle distance between two points. Null and NaN coordinates carry through."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    north, east = lat2 - lat1, lon2 - lon1
    total = _haversine(north) + _haversine(east) * F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    )
    # Rounding can push the total just outside [0, 1]. Clamping alone would turn null and NaN into
    # distances, so a term that is zero for real coordinates brings them back.
    clamped = F.least(F.greatest(total, F.lit(0.0)), F.lit(1.0))
    return F.asin(F.sqrt(clamped)) * (2 * EARTH_RADIUS_KM) + north * 0.0 * east


def to_unit_vector(
    latitude: Column | str, longitude: Column | str
) -> tuple[Column, Column, Column]:
    """The point as x, y and z on the unit sphere, where poles and the date line are nothing special."""
    latitude = F.radians(latitude)
    longitude = F.radians(longitude)
    return (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )


def is_valid_coordinate(latitude: Column | str, longitude: Column | str) -> Column:
    """Whether the latitude is within ±90 and the longitude within ±180."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def grid_cell(
    cells_per_degree: int, latitude: str = "latitude", longitude: str = "longitude"
) -> list[Column]:
    """The `cell_row` and `cell_col` of a point on a regular grid."""
    return [
        F.floor(F.col(latitude) * cells_per_degree).cast("int").alias("cell_row"),
        F.floor(F.col(longitude) * cells_per_degree).cast("int").alias("cell_col"),
    ]


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) * 0.5), 2)


def haversine_km_numpy(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    """`haversine_km` for NumPy arrays inside a task."""
    north_south, east_west = (
        np.sin(np.radians(degrees) / 2) ** 2 for degrees in (lat2 - lat1, lon2 - lon1)
    )
    total = north_south + east_west * np.cos(np.radians(lat1)) * np.cos(
        np.radians(lat2)
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(total, 0, 1)))
