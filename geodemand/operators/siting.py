"""Facility location: selecting sites for new stations and relocating existing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodemand.functions.geo import haversine_km
from geodemand.operators.columns import drop_incomplete, with_column_computed_once
from geodemand.operators.matching import LOCAL_RADIUS_KM, call_points
from geodemand.operators.proximity import RangeIndex
from geodemand.operators.site_index import SiteIndex
from geodemand.operators.skew import repartition_evenly
from geodemand.storage import materialize, collect_or_materialize, create_small_table

_SITE_KEYS = ["site_latitude", "site_longitude"]
_PICK_SCHEMA = (
    "round_no int, latitude double, longitude double, calls_won bigint, saved_km double"
)
# Savings equal to this many decimals are tied; smaller differences are floating-point noise from summation order.
_TIE_DECIMALS = 9


def select_sites_greedily(
    local_calls: DataFrame, candidates: DataFrame, max_sites: int = 5
) -> DataFrame:
    """Greedily select up to `max_sites` of the `candidates` that most reduce the total distance of local calls.

    A candidate only benefits calls that are closer to it than to their station, so one range join gives
    every candidate's savings. Selecting a site changes the cost of only the calls reassigned to it, so just
    those are joined again, to subtract the savings that other candidates can no longer achieve on them.
    """
    points = local_calls.groupBy(
        "latitude", "longitude", F.col("distance_km").alias("cost")
    ).agg(F.count("*").alias("calls"))
    points = materialize(points, "call-points")
    sites = collect_or_materialize(
        drop_incomplete(candidates.select("latitude", "longitude"))
        .distinct()
        .toDF(*_SITE_KEYS),
        "places",
    )
    index = RangeIndex(sites, *_SITE_KEYS, 0.0, LOCAL_RADIUS_KM)

    def find_closer_sites(df: DataFrame) -> DataFrame:
        return index.within(repartition_evenly(df), F.col("cost")).filter(
            "distance_km < cost"
        )

    contributions = find_closer_sites(points).selectExpr(
        *_SITE_KEYS, "calls AS calls_won", "calls * (cost - distance_km) AS saved_km"
    )
    selected = []
    while len(selected) < max_sites:
        totals = [F.sum(name).alias(name) for name in ("calls_won", "saved_km")]
        savings = collect_or_materialize(
            contributions.groupBy(*_SITE_KEYS).agg(*totals).filter("calls_won > 0"),
            "savings",
        )
        best = savings.orderBy(
            F.round("saved_km", _TIE_DECIMALS).desc(), *_SITE_KEYS
        ).first()
        if best is None:
            break
        selected.append((len(selected) + 1, *best))
        distance_to_best = haversine_km(
            F.lit(best.site_latitude),
            F.lit(best.site_longitude),
            "latitude",
            "longitude",
        )
        points = with_column_computed_once(points, "pick_km", distance_to_best)
        adjustments = find_closer_sites(points.filter("pick_km < cost")).selectExpr(
            *_SITE_KEYS,
            "if(distance_km >= pick_km, -calls, 0)",
            "-calls * (cost - greatest(distance_km, pick_km))",
        )
        contributions = savings.union(adjustments)
        points = points.withColumn("cost", F.least("cost", "pick_km")).drop("pick_km")
    return create_small_table(local_calls.sparkSession, selected, _PICK_SCHEMA)


def run_lloyd_iterations(
    calls: DataFrame, stations: DataFrame, iterations: int = 10
) -> DataFrame:
    """Run Lloyd's algorithm from the station locations: assign calls to the nearest centroid, then recompute it."""
    points = materialize(call_points(calls), "call-points")
    centroids = stations.selectExpr(
        "struct(station_latitude AS start_latitude, station_longitude AS start_longitude) AS start",
        "station_latitude AS latitude",
        "station_longitude AS longitude",
        "0L AS calls",
    )
    centroids = collect_or_materialize(centroids.distinct(), "centres")
    # Each centroid is added to its own cluster with weight 0, so that an empty cluster keeps its position.
    weighted_means = [
        F.expr(
            f"coalesce(try_divide(sum(calls * {axis}), sum(calls)), min({axis})) AS {axis}"
        )
        for axis in ("latitude", "longitude")
    ]
    for _ in range(iterations):
        assigned = (
            SiteIndex(centroids, ("start", "latitude", "longitude"))
            .nearest(points)
            .drop("distance_km")
        )
        members = assigned.unionByName(centroids.withColumn("calls", F.lit(0)))
        centroids = collect_or_materialize(
            members.groupBy("start").agg(
                *weighted_means, F.sum("calls").alias("calls")
            ),
            "centres",
        )
    return centroids.select("start.*", "latitude", "longitude", "calls")
