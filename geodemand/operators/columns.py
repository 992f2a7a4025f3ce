"""Column operations with schema validation, for DataFrames whose column names come from file headers."""

from __future__ import annotations

import functools
import operator
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodemand.functions.values import is_present, quoted


class MissingColumnError(ValueError):
    """Raised when a table or file is missing a required column."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str = "The table"
) -> None:
    """Raise `MissingColumnError` listing any required columns that are missing."""
    available = list(available)
    if missing := [name for name in required if name not in available]:
        raise MissingColumnError(
            f"{source_name} lacks {', '.join(missing)}; it has {', '.join(available) or 'no columns'}."
        )


def normalize_headers(names: Iterable[str]) -> list[str]:
    """Trim column names and replace inner spaces with underscores. Raises on case-insensitive duplicates."""
    normalized = [name.strip(" ").replace(" ", "_") for name in names]
    if duplicates := [
        name for name, count in Counter(map(str.lower, normalized)).items() if count > 1
    ]:
        raise ValueError(f"Several headers normalize to {', '.join(duplicates)}.")
    return normalized


def with_normalized_headers(df: DataFrame) -> DataFrame:
    """Return the DataFrame with normalized column names."""
    return df.toDF(*normalize_headers(df.columns))


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns. Unlike `withColumnsRenamed`, raises if a column is missing."""
    require_columns(df.columns, new_names)
    return df.toDF(*[new_names.get(name, name) for name in df.columns])


def drop_by_position(df: DataFrame, positions: Iterable[int]) -> DataFrame:
    """Drop the columns at the given zero-based positions."""
    return df.drop(*[df.columns[position] for position in positions])


def all_present(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate that is true for rows with no missing values in `columns` (default: all)."""
    schema = df.schema
    require_columns(schema.names, columns or ())
    checks = [
        is_present(name, schema[name].dataType) for name in columns or schema.names
    ]
    return functools.reduce(operator.and_, checks)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, empty string, NaN or infinity in any of `columns` (default: all)."""
    return df.filter(all_present(df, columns))


def missing_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace empty strings, NaN and infinity with null in `columns` (default: all)."""
    cleaned_cols = {
        name: F.when(all_present(df, [name]), F.expr(quoted(name)))
        for name in columns or df.columns
    }
    return df.withColumns(cleaned_cols)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same schema, by column position."""
    return functools.reduce(lambda left, right: left.union(right), dfs)


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Append a column that is evaluated only once per row.

    After `withColumn`, predicate pushdown inlines the expression into every later filter on the column.
    The optimizer does not inline through a generator, and exploding a one-element array preserves the rows.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
