"""Match calls to their nearest stations and count the matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodemand.functions.geo import haversine_km, is_valid_coordinate
from geodemand.functions.times import CALL_TIME_FORMATS, TimeFormat
from geodemand.operators.cleaning import STATION_COLUMNS, clean_calls
from geodemand.operators.grids import cross_join_members
from geodemand.operators.site_index import SiteIndex
from geodemand.operators.skew import (
    find_hot_keys,
    filter_to_group_minimum,
    repartition_evenly,
)

LOCAL_RADIUS_KM = 50.0

MATCH_COLUMNS = (
    "incident_number",
    "station_name",
    "call_type",
    "call_month",
    "call_year",
)
MATCH_SCHEMA = "incident_number string, station_name string, call_type string, call_month int, call_year int"
COUNT_KEYS = ("call_year", "call_month", "call_type", "station_name")
COUNT_SCHEMA = "call_year int, call_month int, call_type string, station_name string, occurrences bigint"


def match_calls(
    calls: DataFrame,
    stations: SiteIndex,
    keep_ties: bool = True,
    formats: Sequence[TimeFormat] = CALL_TIME_FORMATS,
    zone: str = "UTC",
) -> DataFrame:
    """Clean raw calls and return the call-station pairs at the minimum distance for each incident number.

    When several calls share an incident number, only the closest are matched. Tied stations, duplicate
    stations and duplicate calls each add a row. The output has the cleaned call columns plus those of
    `SiteIndex.all_nearest`. If `keep_ties` is false, ties are broken by the smallest station name.
    If the index holds several station sets, each is matched independently. Timestamps are parsed with
    `formats`, and years and months are derived in the time zone `zone`.
    """
    return _match(
        clean_calls(calls, formats, zone),
        stations,
        keep_ties,
        find_hot_keys(calls, "incident_number"),
    )


def match_clean_calls(
    cleaned_calls: DataFrame, stations: SiteIndex, keep_ties: bool = True
) -> DataFrame:
    """Like `match_calls`, but for stored calls that have already been cleaned."""
    return _match(
        cleaned_calls,
        stations,
        keep_ties,
        find_hot_keys(cleaned_calls, "incident_number"),
    )


def count_by_month(matches: DataFrame) -> DataFrame:
    """Count matches as `occurrences` per year, month, call type and station name. Empty months are omitted."""
    return matches.groupBy(*COUNT_KEYS).agg(F.count("*").alias("occurrences"))


def with_home_station(
    points: DataFrame, stations: SiteIndex, radius_km: float = LOCAL_RADIUS_KM
) -> DataFrame:
    """Filter to local rows and add the `station_name` and `distance_km` of each row's single nearest station.

    A row is local if its coordinates are valid and a station lies within `radius_km`. This excludes
    placeholder and swapped coordinates, which would distort any distance statistic.
    """
    return stations.nearest(
        points.filter(is_valid_coordinate("latitude", "longitude"))
    ).filter(F.col("distance_km") <= radius_km)


def call_points(calls: DataFrame) -> DataFrame:
    """Return the distinct call locations with their `calls` counts, repartitioned evenly for downstream work."""
    return repartition_evenly(
        calls.groupBy("latitude", "longitude").agg(F.count("*").alias("calls"))
    )


def compute_min_distances(cleaned_calls: DataFrame, stations: SiteIndex) -> DataFrame:
    """Compute each incident's `calls` count and the `min_distance_km` from any of its calls to a station."""
    by_incident = stations.nearest(cleaned_calls).groupBy("incident_number")
    return by_incident.agg(
        F.count("*").alias("calls"), F.min("distance_km").alias("min_distance_km")
    )


def distance_matrix(calls: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the `distance_km` between every distinct call location and every distinct station."""
    pairs = cross_join_members(
        call_points(calls).drop("calls"), stations.select(*STATION_COLUMNS)
    )
    distance = haversine_km(
        "station_latitude", "station_longitude", "latitude", "longitude"
    )
    return pairs.withColumn("distance_km", distance)


def _match(
    cleaned_calls: DataFrame,
    stations: SiteIndex,
    keep_ties: bool,
    hot_incident_numbers: Sequence[str],
) -> DataFrame:
    pairs = (
        stations.all_nearest(cleaned_calls)
        if keep_ties
        else stations.nearest(cleaned_calls)
    )
    return filter_to_group_minimum(
        pairs,
        "incident_number",
        "distance_km",
        hot_incident_numbers,
        stations.per_columns,
    )
