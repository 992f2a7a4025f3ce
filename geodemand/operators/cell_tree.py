"""A spatial index that partitions the globe into cells, each listing the nearest-site candidates for its points.

Cells form a tree: the root is the whole globe, and a cell with too many candidates splits into 4 x 4
children. A site is pruned from a child when other sites dominate it, i.e. are nearer everywhere in that
child. With unit vectors, site t is nearer than site s within chord distance r of the center c if
dot(c, t - s) > r * |t - s| (the filtering test of Kanungo et al., 2002). Stopping early only produces longer
candidate lists, so the cover is exact at any depth.

Sites have the columns `kind, name, latitude, longitude`, and each kind is indexed separately. Leaves have the
columns `cell, kind, candidates`, where `candidates` is an array of `name, latitude, longitude, copies` sorted by name.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from geodemand.functions.geo import EARTH_RADIUS_KM, to_unit_vector
from geodemand.operators.columns import union_all
from geodemand.operators.skew import core_count, skew_aware_join
from geodemand.storage import materialize

# A cell id packs the level, then the row and column of the cell's corner at the deepest level.
_MAX_LEVEL = 12
_AXIS_BITS = 2 * _MAX_LEVEL
_STEPS_PER_DEGREE = (1 << _AXIS_BITS) / 360
_LEVEL_BITMASK = 15

# Avoids pruning sites that could tie due to floating-point rounding in the distance formula.
_ROUNDING_TOLERANCE = 1e-12
# A leaf may hold this many candidates beyond the number of neighbors requested. Short lists make lookups fast
# but need about twenty cells per site, which is only worthwhile for small site tables.
_SPARE_OF_FEW_SITES, _SPARE_OF_MANY_SITES = 3, 23
# A cell far from every site contains few query points, so it is allowed more candidates.
_REMOTE_CELL_SITES = 32
_REMOTE_RADII = 2
_REMOTE_MARGIN = 5 / EARTH_RADIUS_KM
# Stop splitting once open (non-leaf) cells exceed this many candidates per site, e.g. with indistinguishable sites.
_OPEN_CANDIDATES_PER_SITE = 256
_OPEN_CANDIDATES_PER_TASK = 500_000


class CellCover(NamedTuple):
    """The leaves of a cell tree, the levels at which they occur, and a size that most candidate lists do not exceed."""

    leaves: DataFrame
    levels: Sequence[int]
    usual_size: int


@functools.cache
def position_code(latitude: str, longitude: str) -> Column:
    """Encode a point so that applying `level_mask` gives the id of its cell at any level.

    Out-of-range coordinates wrap over the poles and around the globe, as in the distance formula.
    Null coordinates get a code that matches no cell.
    """
    from_south_pole = F.pmod(F.col(latitude) + 90, 360.0)
    row = F.least(from_south_pole, 360 - from_south_pole)
    col = F.pmod(
        F.col(longitude) + F.when(from_south_pole > 180, 180).otherwise(0), 360.0
    )
    code = _cell_id(
        _LEVEL_BITMASK,
        F.floor(row * _STEPS_PER_DEGREE),
        F.floor(col * _STEPS_PER_DEGREE) % _cell_side_length(0),
    )
    return F.coalesce(code, F.lit(0))


def level_mask(level: int) -> int:
    """Return the bitmask that extracts the cell id at `level` from a `position_code`."""
    corner_bits = _cell_side_length(0) - _cell_side_length(level)
    return _cell_id(level, corner_bits, corner_bits)


def level_of(cell_col: str) -> Column:
    """Extract the level from the cell id or level mask in `cell_col`."""
    return F.shiftright(cell_col, 2 * _AXIS_BITS).cast("int")


# These helpers are shared by both builders and accept scalars, NumPy arrays or Spark columns.


def _cell_id(level, row, col):
    return row * _cell_side_length(0) + col + (level << 2 * _AXIS_BITS)


def _cell_side_length(level: int) -> int:
    return 4 ** (_MAX_LEVEL - level)


def _cell_radius(level: int) -> float:
    """Return an upper bound on the chord distance from a cell's center to any point in the cell."""
    return math.radians(_cell_side_length(level) / _STEPS_PER_DEGREE) / math.sqrt(2)


def _cell_centre(level, row, col):
    half_side = _cell_side_length(level) / 2
    return (row + half_side) / _STEPS_PER_DEGREE - 90, (
        col + half_side
    ) / _STEPS_PER_DEGREE


def _child_offsets(level: int) -> list[int]:
    return [step * _cell_side_length(level) for step in range(4)]


def _is_valid_row(row):
    return row <= _cell_side_length(0) // 2


def _is_dominated(level, closeness_gap, site_distance):
    """Check whether another site, closer to the cell's center by `closeness_gap`, is nearer throughout the cell."""
    return closeness_gap > _cell_radius(level) * site_distance + _ROUNDING_TOLERANCE


def _is_leaf_cell(level, leaf_size, num_points, max_closeness):
    """Check whether a cell with candidates at `num_points` distinct points needs no further splitting.

    Closeness is the dot product of the unit vectors of a site and the cell's center.
    """
    is_remote = (
        2 - 2 * max_closeness
        > (_REMOTE_RADII * _cell_radius(level) + _REMOTE_MARGIN) ** 2
    )
    return (num_points <= leaf_size) | (is_remote & (num_points <= _REMOTE_CELL_SITES))


class _SiteArrays(NamedTuple):
    """Distinct sites as arrays, with kinds, names and points encoded as integers."""

    vectors: np.ndarray
    kind: np.ndarray
    name: np.ndarray
    point: np.ndarray


def build_cover_in_memory(
    sites: DataFrame, rows: Sequence[Row], num_neighbors: int
) -> CellCover:
    """Build the cover on the driver from `rows`, the collected contents of a small `sites` table."""
    site_counts = Counter(sorted(rows))
    kind, name, latitude, longitude = (
        pa.array(
            [site[position] for site in site_counts], to_arrow_type(field.dataType)
        )
        for position, field in enumerate(sites.schema)
    )
    distinct_sites = _SiteArrays(
        _unit_vectors(latitude.to_numpy(), longitude.to_numpy()),
        _factorize(site.kind for site in site_counts),
        _factorize(site.name for site in site_counts),
        _factorize((site.kind, site.latitude, site.longitude) for site in site_counts),
    )
    leaf_size = num_neighbors + _SPARE_OF_FEW_SITES
    cell_ids, site_idx = _build_tree(distinct_sites, num_neighbors, leaf_size)

    leaf_starts = np.flatnonzero(
        _flag_group_starts(cell_ids, distinct_sites.kind[site_idx])
    )
    candidates = pa.StructArray.from_arrays(
        [name, latitude, longitude, pa.array(list(site_counts.values()), pa.int64())],
        ["name", "latitude", "longitude", "copies"],
    )
    leaves = {
        "cell": cell_ids[leaf_starts],
        "kind": kind.take(site_idx[leaf_starts]),
        "candidates": pa.ListArray.from_arrays(
            np.append(leaf_starts, len(site_idx)), candidates.take(site_idx)
        ),
    }
    levels = np.unique(cell_ids >> 2 * _AXIS_BITS).tolist()
    return CellCover(
        sites.sparkSession.createDataFrame(pa.table(leaves)), levels or [0], leaf_size
    )


def _build_tree(sites: _SiteArrays, num_neighbors: int, leaf_size: int) -> np.ndarray:
    """Return all leaf candidates as a 2 x N array of cell ids and site indices, sorted by cell and then site."""
    is_first_at_point = np.isin(
        np.arange(len(sites.point)), np.unique(sites.point, return_index=True)[1]
    )
    site_idx = np.arange(len(sites.point))
    row = col = np.zeros_like(site_idx)
    leaf_candidates = [np.empty((2, 0), np.int64)]
    for level in range(1, _MAX_LEVEL + 1):
        if not len(site_idx):
            break
        row, col, site_idx, closeness = _expand_to_children(
            sites, level, row, col, site_idx
        )
        is_cell_start = _flag_group_starts(row, col, sites.kind[site_idx])
        cell_idx = np.cumsum(is_cell_start) - 1
        is_candidate = ~_flag_dominated_candidates(
            sites, level, num_neighbors, cell_idx, site_idx, closeness
        )

        point_counts = np.bincount(cell_idx, is_candidate & is_first_at_point[site_idx])
        is_open = (
            is_candidate
            & ~_is_leaf_cell(level, leaf_size, point_counts, closeness[is_cell_start])[
                cell_idx
            ]
        )
        if level == _MAX_LEVEL or is_open.sum() > _OPEN_CANDIDATES_PER_SITE * len(
            sites.point
        ):
            is_open[:] = False
        leaf_candidates.append(
            np.stack([_cell_id(level, row, col), site_idx])[:, is_candidate & ~is_open]
        )
        row = row[is_open]
        col = col[is_open]
        site_idx = site_idx[is_open]
    candidates = np.concatenate(leaf_candidates, axis=1)
    return candidates[:, np.lexsort(candidates[::-1])]


def _expand_to_children(
    sites: _SiteArrays,
    level: int,
    row: np.ndarray,
    col: np.ndarray,
    site_idx: np.ndarray,
):
    """Replicate each candidate to its cell's 16 children, sorted by child, kind and descending closeness."""
    offsets = np.array(_child_offsets(level))
    row = (row[:, None] + offsets.repeat(4)).ravel()
    col = (col[:, None] + np.tile(offsets, 4)).ravel()
    site_idx = site_idx.repeat(16)
    closeness = (
        _unit_vectors(*_cell_centre(level, row, col)) * sites.vectors[site_idx]
    ).sum(axis=1)
    order = np.lexsort((-closeness, sites.kind[site_idx], _cell_id(level, row, col)))
    order = order[_is_valid_row(row[order])]
    return row[order], col[order], site_idx[order], closeness[order]


def _flag_dominated_candidates(
    sites: _SiteArrays,
    level: int,
    num_neighbors: int,
    cell_idx: np.ndarray,
    site_idx: np.ndarray,
    closeness: np.ndarray,
) -> np.ndarray:
    """Flag candidates dominated by each of the `num_neighbors` distinctly named sites nearest to their cell's center."""
    is_dominated = np.ones(len(site_idx), bool)
    is_eligible = np.ones(len(site_idx), bool)
    for _ in range(num_neighbors):
        eligible_idx = np.flatnonzero(is_eligible)
        eligible_idx = eligible_idx[_flag_group_starts(cell_idx[eligible_idx])]
        nearest_by_cell = np.full(cell_idx[-1] + 1, -1)
        nearest_by_cell[cell_idx[eligible_idx]] = eligible_idx
        nearest_idx = nearest_by_cell[cell_idx]
        site_distance = np.linalg.norm(
            sites.vectors[site_idx[nearest_idx]] - sites.vectors[site_idx], axis=1
        )
        is_dominated &= (nearest_idx >= 0) & _is_dominated(
            level, closeness[nearest_idx] - closeness, site_distance
        )
        is_eligible &= sites.name[site_idx] != sites.name[site_idx[nearest_idx]]
    return is_dominated


def _unit_vectors(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    latitude = np.radians(latitude)
    longitude = np.radians(longitude)
    return np.stack(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ],
        1,
    )


def _factorize(values) -> np.ndarray:
    codes = {}
    return np.array([codes.setdefault(value, len(codes)) for value in values], np.int64)


def _flag_group_starts(*keys: np.ndarray) -> np.ndarray:
    return np.any([np.diff(key, prepend=-1) != 0 for key in keys], axis=0)


def build_cover_distributed(sites: DataFrame, num_neighbors: int) -> CellCover:
    """Build the cover with joins, one level at a time, for a `sites` table of any size."""
    distinct_sites = sites.groupBy(*sites.columns).agg(F.count("*").alias("copies"))
    distinct_sites = materialize(
        distinct_sites.withColumns(
            dict(zip("xyz", to_unit_vector("latitude", "longitude")))
        ),
        "sites",
    )
    site_count = distinct_sites.count()
    pending_df = distinct_sites.selectExpr("*", "0L AS row", "0L AS col")
    pending_count = site_count
    leaf_dfs = []
    for level in range(1, _MAX_LEVEL + 1):
        num_partitions = max(
            core_count(sites), pending_count // _OPEN_CANDIDATES_PER_TASK
        )
        children_df = _split_cells(
            materialize(pending_df.repartition(num_partitions), "open-cells"),
            level,
            num_neighbors,
        )
        pending_df = children_df.where(~F.col("settled")).select(*pending_df.columns)
        pending_count = pending_df.count()
        is_last_level = (
            level == _MAX_LEVEL
            or not 0 < pending_count <= _OPEN_CANDIDATES_PER_SITE * site_count
        )
        leaf_dfs.append(children_df if is_last_level else children_df.where("settled"))
        if is_last_level:
            break
    candidates = F.sort_array(
        F.collect_list(F.struct("name", "latitude", "longitude", "copies"))
    )
    leaves = materialize(
        union_all(leaf_dfs).groupBy("cell", "kind").agg(candidates.alias("candidates")),
        "cover",
    )
    return CellCover(
        leaves,
        range(1, level + 1),
        usual_size=num_neighbors + _SPARE_OF_MANY_SITES // 2,
    )


def _split_cells(pending_df: DataFrame, level: int, num_neighbors: int) -> DataFrame:
    """Split open cells and return their children's non-dominated candidates, with `settled` true for leaves."""
    cell_keys = ["cell", "kind"]
    row = F.col("row")
    col = F.col("col")
    center = to_unit_vector(*_cell_centre(level, row, col))
    children_df = (
        pending_df.withColumn(
            "row",
            F.explode(F.array(*[row + offset for offset in _child_offsets(level)])),
        )
        .withColumn(
            "col",
            F.explode(F.array(*[col + offset for offset in _child_offsets(level)])),
        )
        .where(_is_valid_row(row))
        .withColumns(
            {
                "cell": _cell_id(level, row, col),
                "closeness": sum(
                    F.col(axis) * component for axis, component in zip("xyz", center)
                ),
                "outdone": F.lit(True),
                "may_lead": F.lit(True),
            }
        )
    )
    site_distance = F.expr(
        "sqrt(pow(leader.x - x, 2) + pow(leader.y - y, 2) + pow(leader.z - z, 2))"
    )
    is_dominated = _is_dominated(
        level, F.col("leader.closeness") - F.col("closeness"), site_distance
    )
    # Aggregating only numeric fields lets Spark use a hash aggregate instead of a sort aggregate.
    fields = {
        "name_hash": F.xxhash64("name"),
        **{name: F.col(name) for name in ("closeness", "x", "y", "z")},
    }
    nearest_site = F.struct(
        *[F.max_by(field, "closeness").alias(name) for name, field in fields.items()]
    ).alias("leader")
    for _ in range(num_neighbors):
        nearest_df = materialize(
            children_df.where("may_lead").groupBy(*cell_keys).agg(nearest_site),
            "leaders",
        )
        children_df = (
            skew_aware_join(children_df, nearest_df, cell_keys, "left")
            .withColumn(
                "outdone", F.col("outdone") & F.coalesce(is_dominated, F.lit(False))
            )
            .withColumn(
                "may_lead", F.expr("may_lead AND xxhash64(name) <> leader.name_hash")
            )
            .drop("leader")
        )
    candidates_df = materialize(
        children_df.where(~F.col("outdone")).select(
            *pending_df.columns, "cell", "closeness"
        ),
        "cells",
    )
    num_points = F.count_distinct("latitude", "longitude")
    is_leaf = _is_leaf_cell(
        level, num_neighbors + _SPARE_OF_MANY_SITES, num_points, F.max("closeness")
    )
    return skew_aware_join(
        candidates_df,
        materialize(
            candidates_df.groupBy(*cell_keys).agg(is_leaf.alias("settled")), "settled"
        ),
        cell_keys,
    )
