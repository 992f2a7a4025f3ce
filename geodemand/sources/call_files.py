"""Reader for call CSV files. Headers vary between files, so fields are mapped by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.functions.values import is_number, parse_number
from geodemand.operators.columns import MissingColumnError, with_column_computed_once
from geodemand.sources.line_tables import file_label
from geodemand.sources.strict_csv import (
    HEADER,
    MALFORMED,
    RECORD,
    header_names,
    split_files,
)
from geodemand.sources.tables import CALL_COLUMNS

# One identifying keyword per call column, used to report which columns are missing from a header.
_HEADER_KEYWORDS = (
    "address",
    "type",
    "time",
    "latitude",
    "longitude",
    "location",
    "number",
)
_DELIMITER_COUNT = len(CALL_COLUMNS) - 1


def split_call_files(text_df: DataFrame) -> DataFrame:
    """Parse call files from a batch or streaming text reader with `split_files`, adding a source `file` column."""
    return split_files(text_df, CALL_COLUMNS, [file_label()])


def read_call_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse the lines of a call file, or of all files under a directory."""
    return split_call_files(spark.read.text(path, recursiveFileLookup=True))


def with_numeric_coordinates(records_df: DataFrame) -> DataFrame:
    """Parse `latitude` and `longitude` as numbers. Non-numeric values become null."""
    for name in ("latitude", "longitude"):
        records_df = with_column_computed_once(records_df, name, parse_number(name))
    return records_df


def select_records(lines_df: DataFrame) -> DataFrame:
    """Filter parsed lines to well-formed records and convert their coordinates to numbers."""
    return with_numeric_coordinates(
        lines_df.filter(F.col("kind") == RECORD).drop("kind", "line")
    )


def require_call_columns(lines_df: DataFrame) -> None:
    """Raise `MissingColumnError`, listing the missing columns, if a call file lacks any.

    A file fails validation if its header has too few fields, other lines have that same field count, and it has
    no valid records. A malformed header alone is tolerated, since fields are mapped by position.
    """
    comma_count = F.regexp_count(F.regexp_replace("line", '"[^"]*"', ""), F.lit(","))
    if lines_df.filter(
        (F.col("kind") == HEADER) & (comma_count < _DELIMITER_COUNT)
    ).isEmpty():
        return
    header = F.when(F.col("kind") == HEADER, F.col("line"))
    line_stats_df = lines_df.select(
        "file", "kind", comma_count.alias("commas"), header.alias("header")
    ).distinct()
    file_stats_df = line_stats_df.groupBy("file").agg(
        F.max("header").alias("header"),
        F.expr(f"max(commas) FILTER (WHERE kind = '{HEADER}') AS header_commas"),
        F.expr(
            f"collect_set(commas) FILTER (WHERE kind = '{MALFORMED}' AND commas < {_DELIMITER_COUNT}) AS short_lines"
        ),
        F.expr(f"bool_or(kind = '{RECORD}') AS has_records"),
    )
    has_missing_columns = "header <> '' AND array_contains(short_lines, header_commas) AND NOT has_records"
    if invalid_file := file_stats_df.filter(has_missing_columns).first():
        actual_columns = [
            name.strip().lower() for name in header_names(invalid_file.header)
        ]
        missing_columns = [
            name
            for name, keyword in zip(CALL_COLUMNS, _HEADER_KEYWORDS)
            if not any(keyword in column for column in actual_columns)
        ]
        raise MissingColumnError(
            f"{invalid_file.file} lacks {', '.join(missing_columns or CALL_COLUMNS[len(actual_columns) :])}; it has {', '.join(actual_columns)}."
        )


def infer_schemas(lines_df: DataFrame, file_column: str = "file_id") -> DataFrame:
    """Infer each file's column names from its header, and column types from whether most values are numeric."""
    is_header = F.col("kind") == HEADER
    is_record = F.col("kind") == RECORD
    header = F.when(is_header, F.array(*CALL_COLUMNS)).alias("header")
    non_null_counts = [
        F.count_if(is_record & F.isnotnull(name)) for name in CALL_COLUMNS
    ]
    numeric_counts = [F.count_if(is_record & is_number(name)) for name in CALL_COLUMNS]
    return (
        lines_df.groupBy(file_column, header)
        .agg(
            F.array(*non_null_counts).alias("filled"),
            F.array(*numeric_counts).alias("numeric"),
        )
        .selectExpr("*", "posexplode(filled) AS (place, filled_here)")
        .groupBy(file_column, F.expr("place + 1 AS field_no"))
        .agg(
            F.expr(
                "max(nullif(replace(trim(header[place]), ' ', '_'), '')) AS column_name"
            ),
            F.expr("sum(filled_here) AS filled_values"),
            F.expr("sum(numeric[place]) AS numeric_values"),
        )
        .withColumn(
            "inferred_type",
            F.expr("if(2 * numeric_values > filled_values, 'double', 'string')"),
        )
    )
