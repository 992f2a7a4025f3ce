"""Capacity-constrained districting that minimizes the total distance from calls to stations.

This is a transportation problem from grid cells to station names. Cell data stays on the executors: given dual
prices (see `pricing`), each tile of cells is softly assigned to its candidate stations, and only a few aggregates
per station are collected. Near convergence, assignments are rounded to whole calls, and any overflow is reassigned
to stations with spare capacity. The prices also give a lower bound on the optimum, which certifies the optimality gap.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geodemand.functions.geo import haversine_km_numpy, grid_cell
from geodemand.operators.cleaning import STATION_COLUMNS
from geodemand.operators.pricing import FlowStats, DualPrices, anneal_prices
from geodemand.operators.skew import skew_aware_join
from geodemand.shipping import register_pickle_by_value
from geodemand.storage import materialize, create_small_table

register_pickle_by_value(__name__)
register_pickle_by_value(DualPrices.__module__)

_CELL_KEYS = ["cell_row", "cell_col"]
_TILE_BITS = 3
# A station whose cost exceeds the minimum by this multiple of the temperature (`softness`) gets a share below 1e-9.
_MAX_SCALED_COST_GAP = 21
_SOURCES_PER_NAME = 32
_FLOW_STATS_COLUMNS = ("flow", "km", "soft_cost", "least_cost")
_SHARE_SCHEMA = (
    "cell_row int, cell_col int, name_no bigint, calls bigint, distance_km double"
)


class _StationGrid(NamedTuple):
    """Station coordinates sorted by station name ID (`name_no`), plus the grid resolution."""

    name_no: np.ndarray
    latitude: np.ndarray
    longitude: np.ndarray
    cells_per_degree: int


class _TileAssignment(NamedTuple):
    """A tile's cells and candidate station IDs, with cell-by-station matrices of distance, cost and share."""

    cells: pa.RecordBatch
    names: np.ndarray
    km: np.ndarray
    cost: np.ndarray
    share: np.ndarray


def assign_districts(
    calls: DataFrame,
    stations: DataFrame,
    load_factor: float = 1.5,
    tolerance: float = 0.045,
    cells_per_degree: int = 256,
) -> DataFrame:
    """Allocate each grid cell's calls to station names.

    Each name's capacity is `load_factor` times the mean load, rounded up. The total distance from
    the cell centres is guaranteed to be within a relative `tolerance` of the optimum.
    """
    if load_factor <= 1 or tolerance <= 0:
        raise ValueError("The load factor must be above 1, and the tolerance above 0.")
    spark = calls.sparkSession
    tile_keys = [F.shiftright(key, _TILE_BITS) for key in _CELL_KEYS]
    cells = calls.groupBy(*grid_cell(cells_per_degree)).agg(F.count("*").alias("calls"))
    cells = materialize(
        cells.repartition(*tile_keys).sortWithinPartitions(*tile_keys, *_CELL_KEYS),
        "cells",
    )
    station_table = (
        stations.select(*STATION_COLUMNS).distinct().toArrow().sort_by("station_name")
    )
    encoded_names = station_table["station_name"].combine_chunks().dictionary_encode()
    total_calls = cells.agg(F.sum("calls")).first()[0]

    shares = create_small_table(spark, [], _SHARE_SCHEMA)
    if total_calls and len(station_table):
        coordinates = (
            station_table[column].to_numpy() for column in STATION_COLUMNS[1:]
        )
        sites = _StationGrid(
            encoded_names.indices.to_numpy().astype(np.int64),
            *coordinates,
            cells_per_degree,
        )
        capacity = math.ceil(
            Fraction(load_factor) * total_calls / len(encoded_names.dictionary)
        )
        shares = _solve_assignment(cells, sites, capacity, tolerance)
    name_lookup = create_small_table(
        spark,
        enumerate(encoded_names.dictionary.to_pylist()),
        "name_no bigint, station_name string",
    )
    return skew_aware_join(shares, name_lookup, ["name_no"]).select(
        *_CELL_KEYS, "station_name", "calls", "distance_km"
    )


def _solve_assignment(
    cells: DataFrame, sites: _StationGrid, capacity: int, tolerance: float
) -> DataFrame:
    """Anneal the temperature until the integer assignment is within `tolerance` of the dual lower bound."""
    median_km = np.median(
        haversine_km_numpy(
            sites.latitude[0], sites.longitude[0], sites.latitude, sites.longitude
        )
    )
    compute_stats = functools.partial(_aggregate_flow_stats, cells, sites)
    station_count = sites.name_no[-1] + 1
    lower_bound_km = 0.0
    temperature = max(median_km / math.sqrt(station_count), 0.01)
    for tariff, stats in anneal_prices(
        compute_stats, station_count, capacity, temperature, slack=tolerance / 5
    ):
        lower_bound_km = max(
            lower_bound_km, stats.least_cost - capacity * tariff.prices.sum()
        )
        if stats.km <= (1 + tolerance / 2) * lower_bound_km:
            shares = _compute_integer_shares(cells, sites, tariff, capacity)
            if (
                shares.agg(F.sum(F.col("calls") * F.col("distance_km"))).first()[0]
                <= (1 + tolerance) * lower_bound_km
            ):
                return shares
    raise ArithmeticError(
        f"No districts could be proven to lie within {tolerance:%} of the best; allow more."
    )


def _aggregate_flow_stats(
    cells: DataFrame, sites: _StationGrid, tariff: DualPrices
) -> FlowStats:
    """Compute flow statistics in a single Spark aggregation that collects one row per station name."""
    schema = "name_no bigint, favourite bigint, " + ", ".join(
        f"{column} double" for column in _FLOW_STATS_COLUMNS
    )
    flows = cells.mapInArrow(functools.partial(_sum_flows, sites, tariff), schema)
    sources = F.sort_array(
        F.collect_list(F.struct("flow", "name_no", "favourite")), asc=False
    )
    top_sources = F.slice(sources, 1, _SOURCES_PER_NAME)
    sums = [F.sum(column).alias(column) for column in _FLOW_STATS_COLUMNS]
    totals = (
        flows.groupBy("name_no")
        .agg(*sums, top_sources.alias("sources"))
        .toArrow()
        .sort_by("name_no")
    )
    flow, station_ids, preferred_ids = (
        field.to_numpy()
        for field in totals["sources"].combine_chunks().flatten().flatten()
    )
    load = np.bincount(totals["name_no"], totals["flow"], len(tariff.prices))
    return FlowStats(
        *(totals[column].to_numpy().sum() for column in _FLOW_STATS_COLUMNS[1:]),
        load,
        station_ids,
        preferred_ids,
        flow,
    )


def _compute_integer_shares(
    cells: DataFrame, sites: _StationGrid, tariff: DualPrices, capacity: int
) -> DataFrame:
    """Round the soft assignments, then reassign the farthest calls of over-capacity stations until all loads fit."""
    distance_window = Window.partitionBy("name_no").orderBy("distance_km", *_CELL_KEYS)
    preceding_window = distance_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_capacity = F.greatest(
        F.lit(0), capacity - F.coalesce(F.sum("calls").over(preceding_window), F.lit(0))
    )
    retained_shares = create_small_table(cells.sparkSession, [], _SHARE_SCHEMA)
    prices = tariff.prices.copy()
    while True:
        new_shares = cells.mapInArrow(
            functools.partial(_round_shares, sites, tariff._replace(prices=prices)),
            _SHARE_SCHEMA,
        )
        shares = retained_shares.union(new_shares).groupBy(*_CELL_KEYS, "name_no")
        shares = shares.agg(
            F.sum("calls").alias("calls"), F.min("distance_km").alias("distance_km")
        )
        shares = materialize(shares, "shares")
        station_ids, load = (
            column.to_numpy()
            for column in shares.groupBy("name_no").sum("calls").toArrow().columns
        )
        if load.max() <= capacity:
            return shares
        prices[station_ids[load >= capacity]] = np.inf
        capped_shares = shares.withColumn(
            "staying", F.least("calls", remaining_capacity)
        )
        retained_shares = capped_shares.filter("staying > 0").select(
            *_CELL_KEYS, "name_no", F.col("staying").alias("calls"), "distance_km"
        )
        cells = capped_shares.filter("staying < calls").selectExpr(
            *_CELL_KEYS, "calls - staying AS calls"
        )


def _compute_soft_assignments(
    sites: _StationGrid, tariff: DualPrices, batches: Iterator[pa.RecordBatch]
) -> Iterator[_TileAssignment]:
    """Yield each tile's softmax assignment of cells to candidate stations.

    Candidates are pruned using the first cell: within a tile, a station's cost differs from its cost
    at that cell by at most the tile's radius.
    """
    for batch in batches:
        cell_indices = np.stack([batch[key].to_numpy() for key in _CELL_KEYS])
        tile_offsets = [
            0,
            *np.flatnonzero(np.diff(cell_indices >> _TILE_BITS).any(axis=0)) + 1,
            len(batch),
        ]
        for start, end in zip(tile_offsets, tile_offsets[1:]):
            centres = (cell_indices[:, start:end] + 0.5) / sites.cells_per_degree
            tile_radius_km = haversine_km_numpy(*centres[:, 0], *centres).max()
            approx_cost = (
                haversine_km_numpy(*centres[:, 0], sites.latitude, sites.longitude)
                + tariff.prices[sites.name_no]
            )
            within_bound = (
                approx_cost
                <= approx_cost.min()
                + 2 * tile_radius_km
                + _MAX_SCALED_COST_GAP * tariff.softness
            )
            is_candidate = np.isin(sites.name_no, sites.name_no[within_bound])
            station_ids, station_offsets = np.unique(
                sites.name_no[is_candidate], return_index=True
            )
            site_distance_km = haversine_km_numpy(
                *centres[..., None],
                sites.latitude[is_candidate],
                sites.longitude[is_candidate],
            )
            distance_km = np.minimum.reduceat(site_distance_km, station_offsets, axis=1)
            cost = distance_km + tariff.prices[station_ids]
            weights = np.exp((cost.min(axis=1, keepdims=True) - cost) / tariff.softness)
            yield _TileAssignment(
                batch[start:end],
                station_ids,
                distance_km,
                cost,
                weights / weights.sum(axis=1, keepdims=True),
            )


def _sum_flows(
    sites: _StationGrid, tariff: DualPrices, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_flows = []
        for cells, station_ids, distance_km, cost, share in _compute_soft_assignments(
            sites, tariff, [batch]
        ):
            flow, min_cost = cells["calls"].to_numpy()[:, None] * share, cost.min(
                axis=1, keepdims=True
            )
            softmin_cost = min_cost + tariff.softness * np.log(
                share.max(axis=1, keepdims=True)
            )
            preferred_ids, group_idx = np.unique(
                station_ids[cost.argmin(axis=1)], return_inverse=True
            )
            sums = [
                (np.eye(len(preferred_ids))[:, group_idx] @ (flow * value)).ravel()
                for value in (1, distance_km, softmin_cost, min_cost)
            ]
            keys = [
                np.tile(station_ids, len(preferred_ids)),
                np.repeat(preferred_ids, len(station_ids)),
            ]
            flows = pa.record_batch(
                [*keys, *sums], ["name_no", "favourite", *_FLOW_STATS_COLUMNS]
            )
            tile_flows.append(flows.filter(sums[0] > 1e-12))
        by_source = pa.Table.from_batches(tile_flows).group_by(
            ["name_no", "favourite"], use_threads=False
        )
        totals = by_source.aggregate(
            [(column, "sum") for column in _FLOW_STATS_COLUMNS]
        )
        yield from totals.rename_columns(
            [name.removesuffix("_sum") for name in totals.column_names]
        ).to_batches()


def _round_shares(
    sites: _StationGrid, tariff: DualPrices, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply systematic rounding to the shares, with a per-cell offset to avoid bias between tied stations."""
    for cells, station_ids, distance_km, _, share in _compute_soft_assignments(
        sites, tariff, batches
    ):
        row, col, calls = (
            cells[name].to_numpy()[:, None] for name in (*_CELL_KEYS, "calls")
        )
        offset = (
            row * math.sqrt(2) + col * math.sqrt(3) + math.log(tariff.softness)
        ) % 1
        cumulative_share = np.cumsum(share, axis=1)
        rounded_calls = np.diff(
            np.floor(
                calls * (cumulative_share / cumulative_share[:, -1:]) + 0.999 * offset
            ),
            prepend=0,
        ).astype(np.int64)
        cell_idx, station_idx = np.nonzero(rounded_calls)
        shares = {
            "name_no": station_ids[station_idx],
            "calls": rounded_calls[cell_idx, station_idx],
            "distance_km": distance_km[cell_idx, station_idx],
        }
        yield pa.record_batch(
            {**{key: cells[key].take(cell_idx) for key in _CELL_KEYS}, **shares}
        )
