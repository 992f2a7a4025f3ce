"""Hot spot detection: connected components of grid cells with high call counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodemand.functions.geo import grid_cell
from geodemand.operators.skew import skew_aware_join
from geodemand.shipping import register_pickle_by_value
from geodemand.storage import materialize

register_pickle_by_value(__name__)

# Cell ids are in row-major order. The offset makes both the row and column index positive.
_CELL_INDEX_OFFSET = 1 << 29
_ROW_STRIDE = 2 * _CELL_INDEX_OFFSET
_FIRST_TILE_CELLS = 32
_TILE_GROWTH = 16
# East, north-west, north and north-east only, so that each adjacent pair is generated once.
_NEIGHBOUR_OFFSETS = [1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1]


def find_dense_cells(
    calls: DataFrame, cells_per_degree: int = 1024, factor: int = 2
) -> DataFrame:
    """Return the cells whose `calls` count is at least `factor` times the mean over non-empty cells."""
    cells = materialize(
        calls.groupBy(*grid_cell(cells_per_degree)).agg(F.count("*").alias("calls")),
        "cells",
    )
    cell_count, call_count = cells.selectExpr(
        "greatest(count(*), 1)", "coalesce(sum(calls), 0)"
    ).first()
    return cells.filter(F.col("calls") >= -(-factor * call_count // cell_count))


def label_regions(cells: DataFrame) -> DataFrame:
    """Group cells that share a side or corner into regions, and append each region's first cell and totals.

    Connected components are first found within square tiles, one task per tile. Each component is then
    contracted to a single node, and edges that cross a tile boundary are resolved in tiles 16 times as
    wide, until none remain. This bounds each task's work by its tile, and a long, thin region takes no
    more iterations than a compact one.
    """
    cells = cells.withColumn(
        "part",
        (F.col("cell_row").cast("long") + _CELL_INDEX_OFFSET) * _ROW_STRIDE
        + F.col("cell_col")
        + _CELL_INDEX_OFFSET,
    )
    edges = (
        cells.select(
            F.col("part").alias("a"), F.explode(F.lit(_NEIGHBOUR_OFFSETS)).alias("step")
        )
        .selectExpr("a", "a + step AS b")
        .join(cells.selectExpr("part AS b"), "b", "left_semi")
    )
    tile_size = _FIRST_TILE_CELLS
    while not (edges := materialize(edges, "links")).isEmpty():
        tiled_edges = edges.withColumns(
            {"tile": _tile_id("a", tile_size), "other_tile": _tile_id("b", tile_size)}
        )
        edges_by_tile = tiled_edges.filter("tile = other_tile").groupBy("tile")
        roots = materialize(
            edges_by_tile.applyInArrow(
                _merge_connected_components, "part bigint, root bigint"
            ),
            "merges",
        )
        cells = _relabel_components(cells, "part", roots)
        boundary_edges = tiled_edges.filter("tile <> other_tile").select("a", "b")
        edges = _relabel_components(
            _relabel_components(boundary_edges, "a", roots), "b", roots
        ).distinct()
        tile_size *= _TILE_GROWTH

    regions = cells.groupBy("part").agg(
        F.count("*").alias("region_cells"), F.sum("calls").alias("region_calls")
    )
    return skew_aware_join(cells, materialize(regions, "regions"), ["part"]).selectExpr(
        "cell_row",
        "cell_col",
        "calls",
        f"int(part div {_ROW_STRIDE} - {_CELL_INDEX_OFFSET}) AS region_row",
        f"int(part % {_ROW_STRIDE} - {_CELL_INDEX_OFFSET}) AS region_col",
        "region_cells",
        "region_calls",
    )


def _tile_id(cell_id: str, tile_size: int) -> Column:
    row = f"{cell_id} div {_ROW_STRIDE}"
    col = f"{cell_id} % {_ROW_STRIDE}"
    return F.expr(f"({row}) div {tile_size} * {_ROW_STRIDE} + ({col}) div {tile_size}")


def _relabel_components(
    df: DataFrame, component_col: str, roots: DataFrame
) -> DataFrame:
    """Replace each id in `component_col` with the root of the component it was merged into."""
    joined = skew_aware_join(
        df, roots.toDF(component_col, "root"), [component_col], "left"
    )
    return joined.withColumn(component_col, F.coalesce("root", component_col)).drop(
        "root"
    )


def _merge_connected_components(links: pa.Table) -> pa.Table:
    """Map each node in a tile to the smallest node id in its connected component."""
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"part": nodes, "root": nodes[root]})
