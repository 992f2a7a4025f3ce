"""Helpers for text files archived as a table with one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geodemand.operators.skew import core_count
from geodemand.storage import input_bytes

# Chunks are sized to give each core a few of them, with the line count clamped to this range.
_CHUNK_LINES_RANGE = range(10_000, 1_000_000)
_STORED_BYTES_PER_LINE, _PIECES_PER_CORE = 32, 4


def unpack_lines(
    lines_df: DataFrame, output_dir: str, lines_per_chunk: int | None = None
) -> str:
    """Rebuild text files from `file_id`, `line_no` and `line_text`, append them to `output_dir`, and return that path.

    Output is partitioned as `file_id=<id>/piece=<n>/`. Long files are split into chunks, each with a copy of the
    header, so no task writes more than one chunk of a file at a time. If `file_id` is absent, it defaults to 0.
    """
    if "file_id" not in lines_df.columns:
        lines_df = lines_df.withColumn("file_id", F.lit(0))
    chunk_expr = f"greatest(line_no, 0) div {lines_per_chunk or _estimate_lines_per_chunk(lines_df)} AS piece"
    lines_df = lines_df.selectExpr("file_id", chunk_expr, "line_no", "line_text")
    chunks_df = lines_df.selectExpr(
        "file_id", "piece", "if(line_no = 1, line_text, '') AS header"
    ).distinct()
    header = F.max("header").over(Window.partitionBy("file_id"))
    (
        lines_df.filter("line_no > 1")
        .union(chunks_df.select("file_id", "piece", F.lit(1), header).distinct())
        .repartition("file_id", "piece")
        .sortWithinPartitions("file_id", "piece", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("file_id", "piece")
        .text(output_dir)
    )
    return output_dir


def _estimate_lines_per_chunk(lines_df: DataFrame) -> int:
    num_chunks = _PIECES_PER_CORE * core_count(lines_df)
    return min(
        max(
            input_bytes(lines_df) // _STORED_BYTES_PER_LINE // num_chunks,
            _CHUNK_LINES_RANGE.start,
        ),
        _CHUNK_LINES_RANGE.stop,
    )


def file_label() -> Column:
    """Return a source `file` column: the file ID for chunks written by `unpack_lines`, otherwise the file path."""
    file_id_expr = (
        "substring_index(substring_index(_metadata.file_path, '/file_id=', -1), '/', 1)"
    )
    return F.expr(
        f"if(contains(_metadata.file_path, '/file_id='), {file_id_expr}, _metadata.file_path) AS file"
    )
