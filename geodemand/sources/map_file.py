"""Reader for the city map CSV file. Columns may appear in any order and are resolved by header name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.operators.columns import normalize_headers, require_columns
from geodemand.sources.call_files import select_records
from geodemand.sources.strict_csv import HEADER, header_names, split_files

REQUIRED_MAP_COLUMNS = ("city_feature", "common_name", "latitude", "longitude")


def read_city_map(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str] = REQUIRED_MAP_COLUMNS,
) -> DataFrame:
    """Read a map file, or a directory of its chunks, with normalized lowercase column names.

    Raises an error listing any missing `required_columns`. Malformed lines are dropped.
    """
    text_df = spark.read.text(path, recursiveFileLookup=True)
    header = (text_df.first() or [""])[0]
    column_names = [name.lower() for name in normalize_headers(header_names(header))]
    require_columns(column_names, required_columns, "The city map")

    fields = [
        name if name in ("latitude", "longitude") else f"field_{index}"
        for index, name in enumerate(column_names)
    ]
    lines_df = split_files(text_df, fields)
    if (
        len(text_df.inputFiles()) > 1
        and not lines_df.filter(
            (F.col("kind") == HEADER) & (F.col("line") != header)
        ).isEmpty()
    ):
        raise ValueError(f"The headers differ between the files in {path}.")
    return select_records(lines_df).toDF(*column_names)
