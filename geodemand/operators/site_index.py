"""Exact nearest-neighbour joins on the sphere."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodemand.functions.geo import haversine_km
from geodemand.operators import cell_tree
from geodemand.operators.cleaning import STATION_COLUMNS
from geodemand.operators.columns import drop_incomplete, with_column_computed_once
from geodemand.operators.skew import fits_broadcast, task_count

MAX_BROADCAST_SITES = 5_000

# Maximum number of rows that salting may add to one level of a shuffled index.
_SALTED_LEAVES = 100_000
_SALTS_PER_TASK = 4
# Candidates are sorted by name, so taking the first at the minimum distance breaks ties by name.
_NEAREST_INDEX_EXPR = "int(array_position(_distances, distance_km)) - 1"


class SiteIndex:
    """Spatial index for finding the nearest sites to rows with a finite `latitude` and `longitude`.

    A lookup is an equi-join on a grid cell, which lists the few candidate sites that can be nearest there.
    With up to `broadcast_sites` sites, the index is built in memory and broadcast, so the input is not
    shuffled. Beyond that it is built as a distributed table, and shuffled if it is too large to broadcast.
    In both cases streaming input is supported, there is no distance limit, and an empty index returns no rows.

    `columns` lists the site name, latitude and longitude columns; sites missing any of them are dropped.
    `names_wanted` is the number of neighbours that `ranked` returns. If `per` is set, each row is looked up
    once for each value of that site column.
    """

    def __init__(
        self,
        sites: DataFrame,
        columns: Sequence[str] = STATION_COLUMNS,
        names_wanted: int = 1,
        per: str | None = None,
        broadcast_sites: int = MAX_BROADCAST_SITES,
    ):
        self._name = columns[0]
        self._names_wanted = names_wanted
        self.per_columns = [per] if per else []
        sites = sites.select(F.col(per) if per else F.lit(0), *columns).toDF(
            "kind", "name", "latitude", "longitude"
        )
        sites = drop_incomplete(sites)
        site_rows = sites.take(broadcast_sites + 1)
        fits_in_memory = len(site_rows) <= broadcast_sites
        if fits_in_memory:
            cover = cell_tree.build_cover_in_memory(sites, site_rows, names_wanted)
        else:
            cover = cell_tree.build_cover_distributed(sites, names_wanted)
        leaves = cover.leaves.toDF("_cell", "_kind", "_candidates")
        can_broadcast = fits_in_memory or fits_broadcast(leaves)
        self._leaves, self._is_its_copy = (
            (F.broadcast(leaves), F.lit(True))
            if can_broadcast
            else _salt_leaves(leaves)
        )
        self._levels = cover.levels
        self._usual_size = cover.usual_size

    def nearest(self, df: DataFrame) -> DataFrame:
        """Append the nearest site's name and `distance_km`. Ties are broken by the smallest name."""
        site_name = F.expr(f"_candidates[{_NEAREST_INDEX_EXPR}].name")
        return self._with_least_distance(df).select(
            *self._kept(df), site_name.alias(self._name), "distance_km"
        )

    def all_nearest(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and site at the minimum distance, including duplicate sites.

        Appends the site's name, `distance_km` and `first_match`, which is true exactly once per input row.
        """
        return (
            self._with_least_distance(df)
            .selectExpr("*", "posexplode_outer(_distances) AS (_place, _distance)")
            .filter("_distance = distance_km")
            .selectExpr(
                "*",
                "posexplode(array_repeat(true, int(_candidates[_place].copies))) AS (_copy, _unused)",
            )
            .select(
                *self._kept(df),
                F.expr("_candidates[_place].name").alias(self._name),
                "distance_km",
                F.expr(f"_copy = 0 AND _place = {_NEAREST_INDEX_EXPR} AS first_match"),
            )
        )

    def ranked(self, df: DataFrame) -> DataFrame:
        """Append `ranked`, an array of `name, distance_km` structs for the nearest distinct site names.

        The array is sorted by distance, then by name. A name shared by several sites uses the nearest one.
        """
        result = self._with_distances(df).selectExpr(
            "*",
            "slice(_distances, 1, size(_candidates)) AS _km",
            "_candidates.name AS _name",
        )
        result = with_column_computed_once(
            result, "_sorted", F.sort_array(F.arrays_zip("_km", "_name"))
        )
        result = with_column_computed_once(
            result, "_names", F.array_distinct("_sorted._name")
        )
        neighbours_sql = ", ".join(
            f"struct(get(_names, {i}) AS name, "
            f"get(_sorted, int(array_position(_sorted._name, get(_names, {i}))) - 1)._km AS distance_km)"
            for i in range(self._names_wanted)
        )
        result = with_column_computed_once(
            result, "ranked", F.expr(f"slice(array({neighbours_sql}), 1, size(_names))")
        )
        return result.select(*self._kept(df), "ranked")

    def _with_distances(self, df: DataFrame) -> DataFrame:
        """Probe each row's cell at every level (exactly one is a leaf) and compute distances to its candidates."""
        masks = ", ".join(str(cell_tree.level_mask(level)) for level in self._levels)
        return (
            df.withColumn("_code", cell_tree.position_code("latitude", "longitude"))
            .withColumn("_mask", F.expr(f"explode(array({masks}))"))
            .join(self._leaves, F.expr("_code & _mask = _cell") & self._is_its_copy)
            .withColumn("_distances", _candidate_distances(self._usual_size))
        )

    def _with_least_distance(self, df: DataFrame) -> DataFrame:
        return with_column_computed_once(
            self._with_distances(df), "distance_km", F.array_min("_distances")
        )

    def _kept(self, df: DataFrame) -> list[Column | str]:
        return [*df.columns, *[F.col("_kind").alias(name) for name in self.per_columns]]


def _salt_leaves(leaves: DataFrame) -> tuple[DataFrame, Column]:
    """Return the leaves salted for a shuffle join, and the join condition that matches each row to one salt.

    At a coarse level, a whole city falls in one cell. Such levels have few leaves, so replicating them is cheap.
    """
    leaf_counts = dict(leaves.groupBy(cell_tree.level_of("_cell")).count().collect())
    max_salts = _SALTS_PER_TASK * task_count(leaves)
    salts_by_level = {
        level: max(1, min(max_salts, _SALTED_LEAVES // count))
        for level, count in leaf_counts.items()
    }
    salt_counts = F.create_map(*map(F.lit, itertools.chain(*salts_by_level.items())))
    salted = leaves.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), salt_counts[cell_tree.level_of("_cell")] - 1)),
    )
    return salted.hint("merge"), F.col("_salt") == F.pmod(
        F.hash("_code"), salt_counts[cell_tree.level_of("_mask")]
    )


@functools.cache
def _candidate_distances(usual_size: int) -> Column:
    """Return an array of distances to each candidate, possibly padded with trailing nulls.

    Spark interprets `transform` instead of generating code for it, which is five times slower here, so the
    expression is unrolled for arrays of up to `usual_size` candidates.
    """
    candidates = F.col("_candidates")
    size = F.size(candidates)

    def distance_to(site: Column) -> Column:
        return haversine_km(site.latitude, site.longitude, "latitude", "longitude")

    unrolled = F.array(
        *[F.when(size > i, distance_to(candidates[i])) for i in range(usual_size)]
    )
    return F.when(size <= usual_size, unrolled).otherwise(
        F.transform(candidates, distance_to)
    )
