"""Persist intermediate results as CSV so that later runs or other tools can reuse them."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geodemand.operators.columns import MissingColumnError
from geodemand.sources.csv_tables import read_csv, read_csv_as_text, write_csv
from geodemand.sources.replacing import get_completion_time, is_plain_file

_log = logging.getLogger(__name__)

# Legacy tools misspell the header of the count column.
_HEADER_ALIASES = {"ocurrences": "occurrences"}


class Stage(NamedTuple):
    """A persisted table, its path, and whether this run reused existing output."""

    table: DataFrame
    path: str
    reused: bool


def load_or_build_stage(
    spark: SparkSession,
    path: str,
    schema: str,
    build_fn: Callable[[], DataFrame],
    force: bool = True,
    upstream_stage: Stage | None = None,
    single_file: bool = False,
    optional_columns: Sequence[str] = (),
) -> Stage:
    """Read the stage at `path`, building and saving it first unless it can be reused.

    Without `force`, a single CSV file is reused as is, regardless of what wrote it. A directory is reused if its
    write completed and any `upstream_stage` was also reused and is not newer, which detects a forced run that stopped
    between two stages. The `optional_columns` of `schema` may be missing from the `build_fn` result or a reused stage.
    """
    completed_at, stage_schema = get_completion_time(spark, path), StructType.fromDDL(
        schema
    )
    can_reuse = not force and completed_at is not None
    if can_reuse and upstream_stage and not is_plain_file(spark, path):
        can_reuse = upstream_stage.reused and completed_at >= get_completion_time(
            spark, upstream_stage.path
        )
    _log.info("%s the stage at %s", "Reusing" if can_reuse else "Building", path)
    if can_reuse:
        return Stage(
            _select_by_header(
                read_csv_as_text(spark, path), stage_schema, optional_columns, path
            ),
            path,
            True,
        )
    stage_df = build_fn()
    stage_schema = StructType(
        [
            field
            for field in stage_schema
            if field.name in stage_df.columns or field.name not in optional_columns
        ]
    )
    write_csv(stage_df.select(*stage_schema.names), path, single_file)
    return Stage(read_csv(spark, path, stage_schema), path, False)


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a session-scoped temporary view under the given name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def _select_by_header(
    raw_df: DataFrame, schema: StructType, optional_columns: Sequence[str], path: str
) -> DataFrame:
    """Select and cast `schema` columns by canonical name: `Month` matches `call_month`, `StationName` matches `station_name`."""
    raw_df = raw_df.toDF(*map(_canonicalize_header, raw_df.columns))
    matched_fields = [
        field for field in schema if _canonicalize_header(field.name) in raw_df.columns
    ]
    if missing_columns := [
        field.name
        for field in schema
        if field not in matched_fields and field.name not in optional_columns
    ]:
        raise MissingColumnError(f"{path} lacks {', '.join(missing_columns)}.")
    return raw_df.select(
        *(
            F.col(_canonicalize_header(field.name))
            .cast(field.dataType)
            .alias(field.name)
            for field in matched_fields
        )
    )


def _canonicalize_header(header: str) -> str:
    name = re.sub(r"[\W_]", "", header).lower().removeprefix("call")
    return _HEADER_ALIASES.get(name, name)
