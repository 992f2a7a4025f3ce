"""Spatiotemporal as-of join of each report to the latest other incident within a radius and lookback window."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodemand.functions.geo import EARTH_RADIUS_KM, haversine_km_numpy
from geodemand.operators.proximity import (
    containing_cube_id,
    with_cubes_in_radius,
    with_cartesian_position,
)
from geodemand.operators.skew import top_n_per_key, skew_aware_join, task_count
from geodemand.shipping import register_pickle_by_value
from geodemand.storage import materialize

register_pickle_by_value(__name__)

REPORTS_PER_SALT = 50_000

# Approximate block size, as a multiple of the search radius in space and of the lookback in time.
_BLOCK_WIDTH = 10
_ROUNDING_MARGIN_KM = 1e-9
_BLOCK_KEYS = ["_cube", "_period"]
_GROUP_KEYS = [*_BLOCK_KEYS, "_lanes"]
_TIME_LOCATION_KEYS = ["second", "latitude", "longitude"]
_CANDIDATES_PER_TIME_LOCATION = 3
_QUERY_COLUMNS = ["incident_number", *_TIME_LOCATION_KEYS, "place"]
_RESULT_SCHEMA = (
    "incident_number string, second bigint, latitude double, longitude double, place int, "
    "earlier_incident string, gap_seconds int"
)


def find_latest_predecessors(
    calls: DataFrame,
    radius_km: float = 0.2,
    lookback_seconds: int = 600,
    lane_reports: int = REPORTS_PER_SALT,
) -> DataFrame:
    """Return one row per distinct report that has a predecessor, with its `earlier_incident` and `gap_seconds`.

    A predecessor has a different incident number, lies within `radius_km` and is 0 to `lookback_seconds`
    older. The latest one is selected, with ties broken by the smallest incident number.

    Report pairs are never materialized. Reports are partitioned into space-time blocks, each searched with a
    k-d tree. Among reports with the same location and second, all but the one with the smallest incident number
    share a predecessor, so only the first three are searched and the rest reuse the result of the third.
    Skewed blocks are salted so that no task searches much more than twice `lane_reports` reports at once.
    """
    reports = calls.withColumn("second", F.unix_seconds("call_time")).select(
        "incident_number", *_TIME_LOCATION_KEYS
    )
    reports = materialize(reports.distinct(), "reports")
    candidates = top_n_per_key(
        reports, _TIME_LOCATION_KEYS, ["incident_number"], _CANDIDATES_PER_TIME_LOCATION
    )
    search = functools.partial(_search_blocks, radius_km, lookback_seconds)
    to_blocks = functools.partial(
        _replicate_to_blocks, radius_km=radius_km, lookback_seconds=lookback_seconds
    )
    salt_counts = (
        to_blocks(reports)
        .groupBy(*_BLOCK_KEYS)
        .agg(F.ceil(F.count("*") / lane_reports).alias("lane_count"))
    )
    groups = _salt_skewed_blocks(
        to_blocks(candidates),
        materialize(salt_counts.filter("lane_count > 1"), "crowds"),
    )
    groups = groups.repartition(task_count(calls), *_GROUP_KEYS)
    groups = groups.sortWithinPartitions(
        *_GROUP_KEYS, F.desc("second"), "incident_number"
    )
    partial_results = groups.mapInArrow(search, _RESULT_SCHEMA).groupBy(*_QUERY_COLUMNS)
    results = partial_results.agg(
        F.min(F.struct("gap_seconds", "earlier_incident")).alias("best")
    ).select(*_QUERY_COLUMNS, "best.*")
    results = materialize(results, "forerunners")

    last_candidates = results.filter(
        F.col("place") == _CANDIDATES_PER_TIME_LOCATION
    ).withColumnRenamed("incident_number", "last")
    propagated_results = skew_aware_join(
        reports, materialize(last_candidates, "crowded-spots"), _TIME_LOCATION_KEYS
    ).filter("incident_number > last")
    return results.unionByName(propagated_results.drop("last")).select(
        "incident_number",
        F.timestamp_seconds("second").alias("call_time"),
        "latitude",
        "longitude",
        "earlier_incident",
        "gap_seconds",
    )


def _replicate_to_blocks(
    reports: DataFrame, radius_km: float, lookback_seconds: int
) -> DataFrame:
    """Replicate each report to every block where it could be a predecessor. `at_home` flags the block containing it."""
    level = F.lit(max(0, round(math.log2(radius_km * _BLOCK_WIDTH))))
    period_seconds = max(1, lookback_seconds) * _BLOCK_WIDTH
    report_period = F.floor(F.col("second") / period_seconds)
    periods = F.sequence(
        report_period, F.floor((F.col("second") + lookback_seconds) / period_seconds)
    )
    return (
        with_cubes_in_radius(with_cartesian_position(reports), F.lit(radius_km), level)
        .withColumn("_period", F.explode(periods))
        .withColumn(
            "at_home",
            (F.col("_cube") == containing_cube_id(level))
            & (F.col("_period") == report_period),
        )
        .select(*_BLOCK_KEYS, "at_home", *reports.columns)
    )


def _salt_skewed_blocks(blocks: DataFrame, salt_counts: DataFrame) -> DataFrame:
    """Salt skewed blocks and replicate their rows so that each pair of salts forms one search group."""
    salted = skew_aware_join(blocks, salt_counts, _BLOCK_KEYS, "left").fillna(
        {"lane_count": 1}
    )
    salted = salted.withColumn(
        "other_lane", F.explode(F.sequence(F.lit(0), F.col("lane_count") - 1))
    )
    salts = F.pmod(
        F.hash("incident_number", *_TIME_LOCATION_KEYS), "lane_count"
    ), F.col("other_lane")
    salt_pair_id = F.least(*salts) * F.col("lane_count") + F.greatest(*salts)
    return salted.select(*blocks.columns, salt_pair_id.alias("_lanes"))


def _search_blocks(
    radius_km: float, lookback_seconds: int, batches: Iterator[pa.RecordBatch]
):
    """Realign sorted batches to block boundaries and search each resulting batch."""
    buffer = []
    for batch in batches:
        block_starts = np.flatnonzero(_flag_block_starts(batch))
        if len(block_starts) > 1:
            yield _find_predecessors(
                pa.concat_batches([*buffer, batch[: block_starts[-1]]]),
                radius_km,
                lookback_seconds,
            )
            buffer, batch = [], batch[block_starts[-1] :]
        buffer.append(batch)
    if buffer:
        yield _find_predecessors(pa.concat_batches(buffer), radius_km, lookback_seconds)


def _find_predecessors(
    batch: pa.RecordBatch, radius_km: float, lookback_seconds: int
) -> pa.RecordBatch:
    """Find predecessors for the `at_home` rows. Each block must be sorted latest first, then by incident number."""
    epoch_seconds, latitude, longitude = (
        batch[name].to_numpy() for name in _TIME_LOCATION_KEYS
    )
    incident_ids = batch["incident_number"].dictionary_encode().indices.to_numpy()
    # Monotonic key that grows with age within a block and jumps by more than the lookback between blocks.
    time_key = np.cumsum(
        np.where(
            _flag_block_starts(batch),
            lookback_seconds + 1,
            -np.diff(epoch_seconds, prepend=0),
        )
    )
    start = np.searchsorted(time_key, time_key)
    end = np.searchsorted(time_key, time_key + lookback_seconds, "right")
    query_idx = np.flatnonzero(batch["at_home"].to_numpy(zero_copy_only=False))
    predecessor_idx = _find_first_in_radius(
        query_idx, start, end, incident_ids, np.stack((latitude, longitude)), radius_km
    )

    matched_idx = np.flatnonzero(predecessor_idx < end)
    return (
        batch.select(_QUERY_COLUMNS)
        .take(matched_idx)
        .append_column(
            "earlier_incident",
            batch["incident_number"].take(predecessor_idx[matched_idx]),
        )
        .append_column(
            "gap_seconds",
            pa.array(
                epoch_seconds[matched_idx]
                - epoch_seconds[predecessor_idx[matched_idx]],
                pa.int32(),
            ),
        )
    )


def _find_first_in_radius(
    query_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    incident_ids: np.ndarray,
    points: np.ndarray,
    radius_km: float,
) -> np.ndarray:
    """For each query row, find the first row from `start` within the radius with a different incident; else `end`.

    A query tests only the first eligible row of each k-d tree node. If that row is too far, the node is split, and
    children that are outside the radius or cannot improve on the best match are pruned. A dense cluster outside
    the radius therefore costs a single test.
    """
    lat_rad, lon_rad = np.radians(points)
    cos_lat = np.cos(lat_rad)
    xyz = EARTH_RADIUS_KM * np.column_stack(
        (cos_lat * np.cos(lon_rad), cos_lat * np.sin(lon_rad), np.sin(lat_rad))
    )
    best_idx, candidate_idx, query_node = (
        end.copy(),
        start[query_idx],
        np.zeros(len(query_idx), np.int64),
    )
    row_idx, row_node = np.arange(len(start)), np.zeros(len(start), np.int64)
    while len(query_idx):
        is_run_start = _flag_run_starts(incident_ids[row_idx])
        next_run_start = np.append(np.flatnonzero(is_run_start), len(row_idx))[
            np.cumsum(is_run_start)
        ]
        offset = np.searchsorted(
            row_node << 32 | row_idx, query_node << 32 | candidate_idx
        )
        is_same_incident = (
            incident_ids[row_idx].take(offset, mode="clip") == incident_ids[query_idx]
        )
        offset = np.where(
            is_same_incident, next_run_start.take(offset, mode="clip"), offset
        )
        candidate_idx = np.append(row_idx, 0)[offset]
        can_improve = (np.append(row_node, -1)[offset] == query_node) & (
            candidate_idx < best_idx[query_idx]
        )
        query_idx, candidate_idx, query_node = (
            query_idx[can_improve],
            candidate_idx[can_improve],
            query_node[can_improve],
        )
        in_radius = (
            haversine_km_numpy(*points[:, candidate_idx], *points[:, query_idx])
            <= radius_km
        )
        np.minimum.at(best_idx, query_idx[in_radius], candidate_idx[in_radius])

        node_starts = np.flatnonzero(_flag_run_starts(row_node))
        bbox_min, bbox_max = (
            ufunc.reduceat(xyz[row_idx], node_starts)
            for ufunc in (np.minimum, np.maximum)
        )
        bbox_delta = xyz[query_idx] - xyz[query_idx].clip(
            bbox_min[query_node], bbox_max[query_node]
        )
        should_descend = (candidate_idx < best_idx[query_idx]) & (
            np.linalg.norm(bbox_delta, axis=1) <= radius_km + _ROUNDING_MARGIN_KM
        )
        split_axis = (bbox_max - bbox_min).argmax(axis=1)[row_node]
        row_child = 2 * row_node + (
            xyz[row_idx, split_axis] > (bbox_min + bbox_max)[row_node, split_axis] / 2
        )
        query_children = np.append(
            2 * query_node[should_descend], 2 * query_node[should_descend] + 1
        )
        is_active = (np.bincount(query_children, minlength=2 * len(bbox_min)) > 0) & (
            np.bincount(row_child, minlength=2 * len(bbox_min)) > 0
        )
        order = np.argsort(row_child, kind="stable")
        new_node_ids = np.cumsum(is_active) - 1
        order = order[is_active[row_child[order]]]
        row_idx, row_node = row_idx[order], new_node_ids[row_child[order]]
        query_idx, candidate_idx = (
            np.tile(values[should_descend], 2)[is_active[query_children]]
            for values in (query_idx, candidate_idx + 1)
        )
        query_node = new_node_ids[query_children[is_active[query_children]]]
    return best_idx


def _flag_block_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.logical_or.reduce(
        [_flag_run_starts(batch[name].to_numpy()) for name in _GROUP_KEYS]
    )


def _flag_run_starts(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]
