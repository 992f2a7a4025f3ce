"""Coverage metrics based on the distance from calls to stations and other facilities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodemand.functions.geo import is_valid_coordinate, grid_cell
from geodemand.operators.cleaning import STATION_COLUMNS
from geodemand.operators.matching import LOCAL_RADIUS_KM, call_points
from geodemand.operators.proximity import RangeIndex
from geodemand.operators.ranking import values_at_ranks
from geodemand.operators.site_index import SiteIndex
from geodemand.storage import materialize, collect_or_materialize

COVERAGE_RADIUS_KM = 2.0


def distance_statistics(local_calls: DataFrame) -> DataFrame:
    """Compute the mean, exact median, exact 90th percentile and maximum call distance per home station and year."""
    keys = ["station_name", "call_year"]
    distances = materialize(local_calls.select(*keys, "distance_km"), "home-distances")
    target_ranks = collect_or_materialize(
        distances.groupBy(*keys).agg(F.count("*").alias("calls"), *_mean_and_max()),
        "distance-totals",
    )
    target_ranks = target_ranks.selectExpr(
        "*",
        "calls AS group_rows",
        "explode(array((calls + 1) div 2, (9 * calls + 9) div 10)) AS rank",
    )
    buckets = [
        F.floor(F.col("distance_km") * buckets_per_km)
        for buckets_per_km in (1e2, 1e6, 1e10)
    ]
    return (
        values_at_ranks(distances, keys, "distance_km", target_ranks, buckets)
        .groupBy(*keys, "calls", "mean_km", "max_km")
        .agg(
            F.min("distance_km").alias("median_km"),
            F.max("distance_km").alias("p90_km"),
        )
        .select(*keys, "calls", "mean_km", "median_km", "p90_km", "max_km")
    )


def find_coverage_gaps(
    local_calls: DataFrame,
    radius_km: float = COVERAGE_RADIUS_KM,
    cells_per_degree: int = 256,
) -> DataFrame:
    """Return the grid cells containing calls more than `radius_km` from their nearest station."""
    far_calls = F.count_if(F.col("distance_km") > radius_km).alias("far_calls")
    cells = local_calls.groupBy(*grid_cell(cells_per_degree)).agg(
        F.count("*").alias("calls"), far_calls, *_mean_and_max()
    )
    return cells.filter("far_calls > 0")


def _mean_and_max() -> list[Column]:
    return [F.avg("distance_km").alias("mean_km"), F.max("distance_km").alias("max_km")]


def rank_nearest_stations(
    calls: DataFrame, stations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` nearest station names for each distinct call location, ranked by distance."""
    ranked = SiteIndex(stations, names_wanted=top_n).ranked(
        call_points(calls).drop("calls")
    )
    return ranked.selectExpr(
        "latitude", "longitude", "posexplode(ranked) AS (place, station)"
    ).selectExpr(
        "latitude",
        "longitude",
        "place + 1 AS station_rank",
        "station.name AS station_name",
        "station.distance_km",
    )


def count_calls_in_radius(
    calls: DataFrame, stations: DataFrame, radius_km: float = COVERAGE_RADIUS_KM
) -> DataFrame:
    """Count the calls within `radius_km` of each station name, and how many of them no other name covers."""
    sites = stations.select(*STATION_COLUMNS).distinct()
    index = RangeIndex(
        sites, "station_latitude", "station_longitude", radius_km, radius_km
    )
    pairs = index.within(call_points(calls), F.lit(radius_km))
    coverage = (
        pairs.groupBy("latitude", "longitude", "calls")
        .agg(F.collect_set("station_name").alias("names"))
        .selectExpr(
            "explode(names) AS station_name",
            "calls AS reached",
            "if(size(names) = 1, calls, 0) AS sole",
        )
    )
    return (
        coverage.union(stations.selectExpr("station_name", "0", "0"))
        .groupBy("station_name")
        .agg(F.sum("reached").alias("reached_calls"), F.sum("sole").alias("sole_calls"))
    )


def summarize_nearest_facilities(calls: DataFrame, facilities: DataFrame) -> DataFrame:
    """Assign calls to the nearest facility of each type, and aggregate call counts and distances per facility."""
    index = SiteIndex(
        facilities, ("common_name", "latitude", "longitude"), per="city_feature"
    )
    return (
        index.nearest(call_points(calls))
        .groupBy("city_feature", "common_name")
        .agg(
            F.sum("calls").alias("calls"),
            F.expr("sum(calls * distance_km) / sum(calls) AS mean_km"),
            F.max("distance_km").alias("max_km"),
        )
    )


def compute_closure_impact(
    calls: DataFrame, stations: DataFrame, radius_km: float = COVERAGE_RADIUS_KM
) -> DataFrame:
    """Report which stations would take over each station's local calls if it closed, and at what distance."""
    ranked = SiteIndex(stations, names_wanted=2).ranked(
        calls.filter(is_valid_coordinate("latitude", "longitude"))
    )
    home_km = F.col("home.distance_km")
    fallback_km = F.col("fallback.distance_km")
    return (
        ranked.selectExpr("get(ranked, 0) AS home", "get(ranked, 1) AS fallback")
        .filter((home_km <= LOCAL_RADIUS_KM) & F.isnotnull("fallback"))
        .groupBy(
            F.col("home.name").alias("station_name"),
            F.col("fallback.name").alias("fallback_station"),
        )
        .agg(
            F.count("*").alias("calls"),
            F.avg(home_km).alias("mean_now_km"),
            F.avg(fallback_km).alias("mean_closed_km"),
            F.count_if((home_km <= radius_km) & (fallback_km > radius_km)).alias(
                "newly_far"
            ),
        )
    )


def compute_map_change_impact(
    local_calls: DataFrame, new_stations: SiteIndex
) -> DataFrame:
    """Reassign local calls to `new_stations`, and aggregate counts and mean distances per old and new station."""
    old_assignments = local_calls.selectExpr(
        "latitude", "longitude", "station_name AS old_station", "distance_km AS old_km"
    )
    return (
        new_stations.nearest(old_assignments)
        .groupBy("old_station", F.col("station_name").alias("new_station"))
        .agg(
            F.count("*").alias("calls"),
            F.avg("old_km").alias("mean_old_km"),
            F.avg("distance_km").alias("mean_new_km"),
        )
    )
