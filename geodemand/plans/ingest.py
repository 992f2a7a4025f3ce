"""Jobs that load, parse and export call and map files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.functions.times import (
    CALL_TIME_FORMATS,
    TimeFormat,
    calendar_fields,
    detect_time_format,
)
from geodemand.operators import cleaning
from geodemand.plans.inputs import InputTables
from geodemand.sources import call_files
from geodemand.sources.csv_tables import read_csv, write_csv
from geodemand.sources.replacing import write_parquet
from geodemand.sources.strict_csv import MALFORMED, split_lines
from geodemand.sources.tables import CALL_COLUMNS, CALL_SCHEMA
from geodemand.storage import output_path

CITY_ZONE = "America/Los_Angeles"


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fire stations with complete records from the city map CSV file."""
    stations = InputTables(spark, data_dir).new_stations()
    return stations.select(
        "city_feature", *cleaning.STATION_COLUMNS, "address", "website", "map_location"
    )


def load_incidents(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[TimeFormat] = CALL_TIME_FORMATS,
    zone: str = "UTC",
) -> DataFrame:
    """Load and clean the call CSV files, deriving calendar fields from each timestamp in time zone `zone`."""
    lines = call_files.read_call_lines(
        spark, InputTables(spark, data_dir).files("call_lines")
    )
    return cleaning.clean_calls(call_files.select_records(lines), formats, zone).select(
        *cleaning.incident_columns()
    )


def scan_call_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the call CSV records, quarantining malformed lines with their file ID in `<out_dir>/malformed_lines`."""
    lines = call_files.read_call_lines(
        spark, InputTables(spark, data_dir).files("call_lines")
    )
    lines = lines.withColumn("file_id", F.col("file").cast("bigint"))
    malformed = lines.filter(F.col("kind") == MALFORMED).select("file_id", "line")
    write_parquet(malformed, output_path(spark, out_dir, "malformed_lines"))
    return call_files.select_records(lines).select("file_id", *CALL_COLUMNS)


def infer_call_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each call file, to detect schema drift."""
    lines = InputTables(spark, data_dir).table("call_lines").filter("line_no >= 1")
    lines = lines.selectExpr("file_id", "line_text AS line", "line_no = 1 AS is_header")
    return call_files.infer_schemas(split_lines(lines, CALL_COLUMNS, keep=["file_id"]))


def export_calls_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the call log to `<out_dir>/call_log.csv`, overwriting any previous export, and read it back."""
    path = output_path(spark, out_dir, "call_log.csv")
    write_csv(InputTables(spark, data_dir).table("call_log"), path, single_file)
    return read_csv(spark, path, CALL_SCHEMA)


def parse_call_times(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[TimeFormat] = CALL_TIME_FORMATS,
) -> DataFrame:
    """Return the detected time format and parsed timestamp for each call in the log."""
    calls = (
        InputTables(spark, data_dir)
        .table("call_log")
        .select("incident_number", "datetime_text")
    )
    return cleaning.with_call_time(
        calls.withColumn("time_form", detect_time_format("datetime_text", formats)),
        formats,
    )


def calendar_features(
    spark: SparkSession, data_dir: str, zone: str = "UTC"
) -> DataFrame:
    """Derive the seven calendar fields for each call in the log, in time zone `zone`."""
    calls = (
        InputTables(spark, data_dir)
        .table("call_log")
        .select("incident_number", "datetime_text")
    )
    return (
        cleaning.with_call_time(calls)
        .withColumns(calendar_fields("call_time", zone))
        .drop("call_time")
    )


def calendar_features_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the calendar fields for each call in the city's time zone, accounting for daylight saving time."""
    return calendar_features(spark, data_dir, CITY_ZONE)
