"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodemand.llm.arrays import CHUNK_BYTES, chunk_slices

WHITESPACE = " \t\n\x0b\x0c\r"
IS_SPACE_BYTE = np.isin(np.arange(256), list(WHITESPACE.encode()))

ArrayFunction = Callable[[pa.Array], pa.Array]


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text, F.lit(""))


def text_hash() -> Column:
    """Hash the `text` column to distinguish rows that share a `doc_id`."""
    return F.xxhash64(text_or_empty())


def normalize_whitespace(text: Column | str = "text") -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return F.trim(
        F.regexp_replace(text_or_empty(text), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct to `df` as top-level columns, replacing any columns with the same names."""
    temp_name = unique_column_name(df, "_record")
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def apply_in_chunks(
    func_factory: Callable[[], ArrayFunction],
    values: Column,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply an Arrow array function to a string or array column, in chunks of bounded size.

    `func_factory` creates the function once per task; Spark broadcasts its closure. The UDF is deterministic, but
    is marked nondeterministic because Spark would otherwise re-evaluate it for each reference to the result.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            array = (
                batch.cast(pa.string())
                if pa.types.is_large_string(batch.type)
                else batch
            )
            for chunk_slice in chunk_slices(array, chunk_bytes):
                yield func(array[chunk_slice])

    return F.arrow_udf(apply, result_type).asNondeterministic()(values)
