"""Geospatial jobs for call-to-station distances, coverage analysis and station placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geodemand.operators import cleaning, coverage, matching, regions, siting, sketches
from geodemand.operators.districts import assign_districts
from geodemand.operators.site_index import SiteIndex
from geodemand.plans.inputs import InputTables


def station_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between every call location and every station."""
    inputs = InputTables(spark, data_dir)
    return matching.distance_matrix(inputs.clean_calls(), inputs.stations())


def min_distance_per_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each incident to its nearest station."""
    inputs = InputTables(spark, data_dir)
    return matching.compute_min_distances(inputs.clean_calls(), inputs.station_index)


def approx_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate nearest station for each call location, with a distance tolerance of 50 metres.

    Each location is looked up once, by grid cell. A cell has so few candidates that computing all their
    distances is cheap, so the tolerance is not needed and the result is the exact nearest station.
    """
    inputs = InputTables(spark, data_dir)
    return inputs.station_index.nearest(matching.call_points(inputs.clean_calls()))


def station_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, 90th percentile and maximum call distance per station and year."""
    return coverage.distance_statistics(InputTables(spark, data_dir).local_calls())


def approx_distance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of the distance to the nearest station, per call type."""
    return sketches.estimate_distance_percentiles(
        InputTables(spark, data_dir).local_calls()
    )


def coverage_gap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid cells with calls more than 2 km from any station."""
    return coverage.find_coverage_gaps(InputTables(spark, data_dir).local_calls())


def backup_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three nearest stations for each call location in dispatch order."""
    inputs = InputTables(spark, data_dir)
    return coverage.rank_nearest_stations(inputs.clean_calls(), inputs.stations())


def station_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls within 2 km of each station, and how many of them no other station covers."""
    inputs = InputTables(spark, data_dir)
    return coverage.count_calls_in_radius(inputs.clean_calls(), inputs.stations())


def nearest_feature_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each facility on the map, summarize the local calls for which it is the nearest facility of its type."""
    inputs = InputTables(spark, data_dir)
    return coverage.summarize_nearest_facilities(
        inputs.local_calls(), cleaning.select_valid_facilities(inputs.table("city_map"))
    )


def station_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each station, find the fallback stations for its calls if it closed, and the added distance."""
    inputs = InputTables(spark, data_dir)
    return coverage.compute_closure_impact(inputs.clean_calls(), inputs.stations())


def rematch_after_map_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report station reassignments and distance changes for calls under the updated city map."""
    inputs = InputTables(spark, data_dir)
    return coverage.compute_map_change_impact(
        inputs.local_calls(), SiteIndex(inputs.new_stations())
    )


def choose_new_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select the five map locations where a new station would reduce call distances the most."""
    inputs = InputTables(spark, data_dir)
    return siting.select_sites_greedily(inputs.local_calls(), inputs.table("city_map"))


def relocate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move each station to the centroid of its calls, using ten iterations of Lloyd's algorithm (k-means)."""
    inputs = InputTables(spark, data_dir)
    return siting.run_lloyd_iterations(inputs.local_calls(), inputs.stations())


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent grid cells with high call volume into regions (connected components)."""
    return regions.label_regions(
        regions.find_dense_cells(InputTables(spark, data_dir).local_calls())
    )


def balanced_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign station districts that keep distances short and cap each station's load at 1.5 times the mean."""
    inputs = InputTables(spark, data_dir)
    return assign_districts(inputs.local_calls(), inputs.stations())
