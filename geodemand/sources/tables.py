"""Schemas and reader for the input tables, each stored as a Parquet dataset in a common directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CALL_SCHEMA = (
    "address string, call_type string, datetime_text string, latitude double, longitude double, "
    "report_location string, incident_number string"
)
MAP_SCHEMA = (
    "city_feature string, common_name string, address string, website string, longitude double, "
    "latitude double, map_location string"
)
FEED_SCHEMA = f"delivery_id bigint, received_at timestamp, {CALL_SCHEMA}"
WEIGHT_SCHEMA = "layer_no int, from_node string, to_node string, weight double"

SCHEMAS = {
    "call_log": CALL_SCHEMA,
    "call_lines": "file_id bigint, line_no bigint, line_text string",
    "call_feed": FEED_SCHEMA,
    "city_map": MAP_SCHEMA,
    "map_lines": "line_no bigint, line_text string",
    "forecast_requests": "request_id bigint, call_month int, call_type string, station_name string",
    "net_weights": WEIGHT_SCHEMA,
}

CALL_COLUMNS = tuple(field.split()[0] for field in CALL_SCHEMA.split(","))
MAP_COLUMNS = tuple(field.split()[0] for field in MAP_SCHEMA.split(","))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
