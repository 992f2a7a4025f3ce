"""Audits of rows dropped or duplicated by cleaning and matching, and imputation of missing coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodemand.functions.geo import is_valid_coordinate
from geodemand.functions.times import calendar_fields
from geodemand.functions.values import NUMBER_PATTERN, address_key, has_text, is_finite
from geodemand.operators import cleaning
from geodemand.operators.columns import union_all
from geodemand.operators.matching import LOCAL_RADIUS_KM, match_calls, with_home_station
from geodemand.operators.site_index import SiteIndex
from geodemand.operators.skew import top_n_per_key, skew_aware_join
from geodemand.storage import materialize, collect_or_materialize

_LOCATION_PATTERN = rf"\A\(({NUMBER_PATTERN}),({NUMBER_PATTERN})\)\z"
# Common data-entry errors, mapped to SQL expressions for the corrected latitude and longitude.
_COORDINATE_FIXES = {
    "swapped": "longitude, latitude",
    "longitude sign": "latitude, -longitude",
    "latitude sign": "-latitude, longitude",
}


def audit_repeated_numbers(calls: DataFrame, stations: SiteIndex) -> DataFrame:
    """Summarise each incident number with multiple clean calls: how they differ and how many are matched."""
    key = "incident_number"
    duplicate_keys = (
        calls.filter(has_text(key))
        .groupBy(key)
        .count()
        .filter("count > 1")
        .drop("count")
    )
    cleaned = cleaning.clean_calls(
        skew_aware_join(
            calls, materialize(duplicate_keys, "repeats"), [key], "left_semi"
        )
    )
    versions = materialize(
        cleaned.groupBy(key, "call_type", "call_time", "latitude", "longitude").count(),
        "versions",
    )
    summary = versions.groupBy(key).agg(
        F.sum("count").alias("calls"),
        F.count("*").alias("versions"),
        F.min("call_time").alias("first_time"),
        F.max("call_time").alias("last_time"),
    )
    match_counts = (
        stations.all_nearest(versions)
        .groupBy(key, "distance_km")
        .agg(
            F.expr("sum(count) FILTER (WHERE first_match) AS matched_calls"),
            F.sum("count").alias("matches"),
        )
        .groupBy(key)
        .agg(
            *[
                F.min_by(name, "distance_km").alias(name)
                for name in ("matched_calls", "matches")
            ]
        )
    )
    return (
        summary.filter("calls > 1")
        .join(match_counts, key, "left")
        .fillna(0, ["matched_calls", "matches"])
    )


def reconcile_row_counts(calls: DataFrame, stations: SiteIndex) -> DataFrame:
    """Reconcile monthly row counts as: matches = raw_rows - rejected - unmatched + extra_matches."""
    month_keys = ["call_year", "call_month"]
    flagged = cleaning.with_rejection_flags(calls).withColumns(
        calendar_fields("call_time")
    )
    flagged = flagged.select(*month_keys, cleaning.is_rejected().alias("is_rejected"))
    matched = match_calls(calls, stations).select(*month_keys, "first_match")
    totals = (
        flagged.unionByName(matched, allowMissingColumns=True)
        .groupBy(*month_keys)
        .agg(
            F.count("is_rejected").alias("raw_rows"),
            F.count_if("is_rejected").alias("rejected"),
            F.count_if("first_match").alias("matched_calls"),
            F.count("first_match").alias("matches"),
        )
    )
    return totals.selectExpr(
        "if(call_year IS NULL, 'none', format_string('%04d-%02d', call_year, call_month)) AS period",
        "raw_rows",
        "rejected",
        "raw_rows - rejected - matched_calls AS unmatched",
        "matches - matched_calls AS extra_matches",
        "matches",
    )


def impute_missing_coordinates(calls: DataFrame) -> DataFrame:
    """Impute missing coordinates from the location text, falling back to the address's most frequent point."""
    has_coordinates = is_finite("latitude") & is_finite("longitude")
    calls = calls.withColumn("address_key", address_key("address"))
    incomplete_calls = materialize(
        calls.filter(~has_coordinates).select(
            "incident_number",
            "address",
            "address_key",
            _parse_location_text().alias("stated"),
        ),
        "lacking-points",
    )
    lookup_keys = collect_or_materialize(
        incomplete_calls.filter(F.isnull("stated")).select("address_key").distinct(),
        "addresses",
    )
    most_frequent_points = materialize(
        skew_aware_join(
            calls.filter(has_coordinates), lookup_keys, ["address_key"], "left_semi"
        )
        .groupBy("address_key", "latitude", "longitude")
        .agg((-F.count("*")).alias("rarity"))
        .groupBy("address_key")
        .agg(F.min(F.struct("rarity", "latitude", "longitude")).alias("usual")),
        "usual-points",
    )
    return skew_aware_join(
        incomplete_calls, most_frequent_points, ["address_key"], "left"
    ).selectExpr(
        "incident_number",
        "address",
        "coalesce(stated.latitude, usual.latitude) AS latitude",
        "coalesce(stated.longitude, usual.longitude) AS longitude",
        "CASE WHEN stated IS NOT NULL THEN 'location' WHEN usual IS NOT NULL THEN 'address' ELSE 'none' END"
        " AS recovered_from",
    )


def _parse_location_text() -> Column:
    latitude, longitude = (
        F.regexp_extract("report_location", _LOCATION_PATTERN, n).try_cast("double")
        for n in (1, 2)
    )
    point = F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
    return F.when(F.col("report_location").rlike(_LOCATION_PATTERN), point)


def diagnose_far_points(clean_calls: DataFrame, stations: SiteIndex) -> DataFrame:
    """Return the points that pass cleaning but are not local, each with its likely data-entry error.

    Matching has no distance limit, so these calls are attributed to `counted_station`, whichever station
    lies on their side of the city. Correcting the `cause` would put them near `likely_station`.
    """
    coords = ["latitude", "longitude"]
    outliers = stations.nearest(clean_calls.select(*coords)).filter(
        ~is_valid_coordinate(*coords) | (F.col("distance_km") > LOCAL_RADIUS_KM)
    )
    outliers = outliers.groupBy(
        *coords, F.col("station_name").alias("counted_station")
    ).agg(F.count("*").alias("calls"))
    outliers = materialize(outliers, "far-points").select(
        F.struct("*").alias("stated"), *coords
    )

    fixes_sql = ", ".join(
        f"'{cause}', {fix}" for cause, fix in _COORDINATE_FIXES.items()
    )
    corrected = outliers.selectExpr(
        "stated",
        f"stack({len(_COORDINATE_FIXES)}, {fixes_sql}) AS (cause, latitude, longitude)",
    )
    fallbacks = outliers.selectExpr(
        "stated",
        "if(latitude = 0 AND longitude = 0, 'placeholder', 'unknown') AS cause",
    )
    candidates = with_home_station(corrected, stations).unionByName(
        fallbacks, allowMissingColumns=True
    )
    best = top_n_per_key(
        candidates, ["stated"], [F.asc_nulls_last("distance_km"), "cause"]
    )
    return best.select(
        "stated.*", "cause", F.col("station_name").alias("likely_station")
    )


def compare_with_dropped_stations(calls: DataFrame, city_map: DataFrame) -> DataFrame:
    """Compare matches per station with and without the stations dropped for a missing value in an unused column."""
    station_sets = [
        stations.select(*cleaning.STATION_COLUMNS, F.lit(keeps_all).alias("keeps_all"))
        for stations, keeps_all in [
            (cleaning.stations(city_map), False),
            (cleaning.select_located_stations(city_map), True),
        ]
    ]
    stations = union_all(station_sets)
    matches = match_calls(calls, SiteIndex(stations, per="keeps_all"))
    return (
        stations.selectExpr("station_name", "keeps_all", "false AS is_match")
        .union(matches.selectExpr("station_name", "keeps_all", "true"))
        .groupBy("station_name")
        .agg(
            F.bool_and("keeps_all").alias("dropped"),
            F.expr("count_if(is_match AND NOT keeps_all) AS matches_now"),
            F.expr("count_if(is_match AND keeps_all) AS matches_if_kept"),
        )
    )
