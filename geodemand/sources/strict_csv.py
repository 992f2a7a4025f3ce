"""Strict parsing of CSV files that may contain malformed lines.

Spark's CSV reader is permissive: it closes unterminated quotes, accepts quotes inside unquoted
fields and silently skips whitespace-only lines. For raw dispatch files, that turns corrupt data into plausible
calls. Here a line is a record only if it has exactly the expected number of correctly quoted fields, and
every other line is kept and classified. Records are single lines, so files of any size are splittable.
"""

from __future__ import annotations

import csv
import functools
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from geodemand.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

HEADER = "header"
RECORD = "record"
EMPTY = "empty"
MALFORMED = "malformed"

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",]*)'


def split_files(
    text_df: DataFrame, fields: Sequence[str], keep: Sequence[Column] = ()
) -> DataFrame:
    """Parse the direct output of Spark's batch or streaming text reader, as `split_lines` does.

    The first line of each file is always treated as its header. The `keep` columns may reference file metadata.
    """
    first_split_id = F.expr(
        "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path), NULL) AS opening_split"
    )
    lines_df = text_df.select(*keep, F.col("value").alias("line"), first_split_id)
    return _map_lines(
        lines_df,
        fields,
        len(keep),
        lambda batches: _split_batches(fields, _flag_first_lines(batches)),
    )


def split_lines(
    lines_df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse a DataFrame with `line` and `is_header` columns into the string columns named in `fields`.

    The result has the `keep` columns, the line's `kind` (header, record, empty or malformed), the raw `line`
    (null for records), and the parsed fields. Empty fields are null, as are all fields of a line
    that is not well formed.
    """
    lines_df = lines_df.select(*keep, "line", "is_header")
    return _map_lines(
        lines_df, fields, len(keep), functools.partial(_split_batches, fields)
    )


def header_names(line: str) -> list[str]:
    """Parse a header line into column names without validating their count."""
    return next(csv.reader([line]), [])


def _map_lines(
    lines_df: DataFrame,
    fields: Sequence[str],
    num_passthrough_columns: int,
    parse_fn: Callable,
) -> DataFrame:
    parsed_fields = [
        StructField(name, StringType()) for name in ("kind", "line", *fields)
    ]
    return lines_df.mapInArrow(
        parse_fn,
        StructType([*lines_df.schema.fields[:num_passthrough_columns], *parsed_fields]),
    )


def _flag_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add `is_header`. Tasks read splits sequentially, so a file starts where `opening_split` takes a new non-null value."""
    previous_split_id = pa.nulls(1, pa.int64())
    for batch in filter(len, batches):
        split_ids = batch["opening_split"]
        is_new_split = pc.not_equal(
            split_ids, pa.concat_arrays([previous_split_id, split_ids[:-1]])
        ).fill_null(True)
        previous_split_id = split_ids[-1:]
        yield batch.drop_columns("opening_split").append_column(
            "is_header", pc.and_(is_new_split, split_ids.is_valid())
        )


def _split_batches(
    fields: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    record_pattern = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(fields) - 1}}}\z"
    for batch in batches:
        line = batch["line"]
        is_header = batch["is_header"]
        line_bytes = line.cast(pa.large_binary())
        is_well_formed = pc.match_substring_regex(line_bytes, record_pattern)
        conditions = pc.make_struct(is_header, pc.equal(line, ""), is_well_formed)
        kind = pc.case_when(conditions, HEADER, EMPTY, RECORD, MALFORMED)
        row_indices = pc.if_else(
            is_well_formed,
            pc.subtract(pc.cumulative_sum(is_well_formed.cast(pa.int64())), 1),
            None,
        )
        parsed_table = _parse_csv_lines(line_bytes.filter(is_well_formed), fields).take(
            row_indices
        )
        result = batch.drop_columns(["line", "is_header"]).append_column("kind", kind)
        result = result.append_column(
            "line", pc.if_else(pc.equal(kind, RECORD), None, line)
        )
        for name in fields:
            result = result.append_column(name, parsed_table[name].combine_chunks())
        yield result


def _parse_csv_lines(lines: pa.Array, fields: Sequence[str]) -> pa.Table:
    # Prepend a dummy line so that Arrow does not treat a leading U+FEFF in the data as a byte order mark.
    content = b"\n".join([b"-", *lines.to_numpy(zero_copy_only=False), b""])
    return arrow_csv.read_csv(
        pa.BufferReader(content),
        arrow_csv.ReadOptions(
            column_names=fields,
            skip_rows=1,
            block_size=len(content) + 1,
            use_threads=False,
        ),
        arrow_csv.ParseOptions(ignore_empty_lines=False),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(fields, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
            check_utf8=False,
        ),
    )
