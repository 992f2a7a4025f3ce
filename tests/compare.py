"""Helpers for comparing Spark results with DuckDB or brute-force references, ignoring row order."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodemand.plans import sql
from geodemand.sources.tables import SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a complete SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def run_query(data_dir: str, query: str):
    """Run a query that uses the shared CTEs and return a pandas DataFrame."""
    return run_sql(data_dir, sql.with_shared_ctes(query)).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, with a 1e-9 tolerance for floating-point values."""
    actual = _canonicalize(actual)
    expected = _canonicalize(expected)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert len(actual) == len(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _canonicalize(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    naive_timestamp = pa.timestamp("us")
    columns = [
        column.cast(naive_timestamp) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    table = pa.table(columns, table.column_names)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def distances_km(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Return the pairwise haversine distances between points and sites, both given as (latitude, longitude) rows."""
    points = np.asarray(points, float)[:, None]
    sites = np.asarray(sites, float)[None]
    hav_deltas = np.sin(np.radians(points - sites) / 2) ** 2
    hav_angle = hav_deltas[..., 0] + hav_deltas[..., 1] * np.cos(
        np.radians(sites[..., 0])
    ) * np.cos(np.radians(points[..., 0]))
    return 2 * 6372.8 * np.arcsin(np.sqrt(np.clip(hav_angle, 0, 1)))
