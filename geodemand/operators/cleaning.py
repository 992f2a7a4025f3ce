"""Validation and cleaning of call and station records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodemand.functions.padded_times import (
    pack_timestamp_digits,
    timestamp_from_fields,
    unpack_timestamp_fields,
)
from geodemand.functions.times import (
    CALL_TIME_FORMATS,
    TimeFormat,
    calendar_fields,
    parse_time,
)
from geodemand.functions.values import has_text, is_finite
from geodemand.operators.columns import (
    drop_incomplete,
    rename_columns,
    with_column_computed_once,
)

FIRE_STATIONS = "Fire Stations"
STATION_COLUMNS = ("station_name", "station_latitude", "station_longitude")
REJECTION_FLAGS = ("no_number", "no_type", "no_point", "no_time", "bad_time")

_REQUIRED_CALL_COLUMNS = ("call_type", "latitude", "longitude", "incident_number")
_REQUIRED_FACILITY_COLUMNS = ("city_feature", "common_name", "latitude", "longitude")


def with_call_time(
    calls: DataFrame,
    formats: Sequence[TimeFormat] = CALL_TIME_FORMATS,
    zone: str = "UTC",
) -> DataFrame:
    """Append `call_time`, parsed from `datetime_text` or null if unparseable. Times without an offset use `zone`."""
    formats = [fmt._replace(zone=fmt.zone or zone) for fmt in formats]
    packed_df = with_column_computed_once(
        calls, "_bytes", F.expr("binary(datetime_text)")
    )
    packed_df = with_column_computed_once(
        packed_df, "_digits", pack_timestamp_digits("datetime_text", "_bytes", formats)
    )
    fields = unpack_timestamp_fields("_digits")
    call_time = F.coalesce(
        timestamp_from_fields(), parse_time("datetime_text", formats)
    )
    return with_column_computed_once(
        packed_df.withColumns(fields), "call_time", call_time
    ).drop("_bytes", "_digits", *fields)


def clean_calls(
    calls: DataFrame,
    formats: Sequence[TimeFormat] = CALL_TIME_FORMATS,
    zone: str = "UTC",
) -> DataFrame:
    """Keep calls with a type, coordinates, incident number and valid time; append `call_time` and calendar fields."""
    return _with_calendar(
        with_call_time(drop_incomplete(calls, _REQUIRED_CALL_COLUMNS), formats, zone),
        zone,
    )


def clean_parsed_calls(parsed_calls: DataFrame, zone: str = "UTC") -> DataFrame:
    """Like `clean_calls`, for calls that already have a `call_time` column."""
    return _with_calendar(drop_incomplete(parsed_calls, _REQUIRED_CALL_COLUMNS), zone)


def with_rejection_flags(calls: DataFrame) -> DataFrame:
    """Append `call_time` and one boolean column per rejection reason."""
    return with_call_time(calls).withColumns(
        {
            "no_number": ~has_text("incident_number"),
            "no_type": ~has_text("call_type"),
            "no_point": ~(is_finite("latitude") & is_finite("longitude")),
            "no_time": ~has_text("datetime_text"),
            "bad_time": has_text("datetime_text") & F.isnull("call_time"),
        }
    )


def is_rejected() -> Column:
    """Return a predicate that is true for rows of `with_rejection_flags` with any flag set."""
    return F.greatest(*REJECTION_FLAGS)


def incident_columns() -> list[Column | str]:
    """Return the columns to select from cleaned calls to build the incidents table."""
    coordinates = [
        F.col(name).alias(f"incident_{name}") for name in ("latitude", "longitude")
    ]
    return ["call_type", *coordinates, "incident_number", *calendar_fields("call_time")]


def select_valid_facilities(city_map: DataFrame) -> DataFrame:
    """Return the city map rows that have a feature type, a name and coordinates."""
    return drop_incomplete(city_map, _REQUIRED_FACILITY_COLUMNS)


def select_located_stations(
    city_map: DataFrame, feature: str = FIRE_STATIONS
) -> DataFrame:
    """Return valid facilities whose `city_feature` is LIKE `feature`, allowing missing values in optional columns."""
    stations_df = select_valid_facilities(city_map).filter(
        F.col("city_feature").like(feature)
    )
    return rename_columns(
        stations_df,
        dict(zip(("common_name", "latitude", "longitude"), STATION_COLUMNS)),
    )


def stations(city_map: DataFrame, feature: str = FIRE_STATIONS) -> DataFrame:
    """Return facilities whose `city_feature` is LIKE `feature` and that have no missing values. Keeps duplicates."""
    return drop_incomplete(select_located_stations(city_map, feature))


def _with_calendar(parsed_calls: DataFrame, zone: str) -> DataFrame:
    return parsed_calls.filter(F.isnotnull("call_time")).withColumns(
        calendar_fields("call_time", zone)
    )
