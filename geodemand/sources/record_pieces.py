"""Split a CSV file with multiline values into chunks that can be read in parallel."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geodemand.storage import materialize, scratch_folder, create_small_table

_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
# Complete fields followed by an unterminated quoted value. A quote opens a value only at the start of a field.
_ENDS_INSIDE_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)


def split_at_record_boundaries(spark: SparkSession, path: str, header: str) -> str:
    """Rewrite the file at `path` as chunks of complete records, each with the `header`, and return their scratch directory.

    Each input split becomes one chunk. Lines that continue a record from an earlier split go to that split's chunk.
    """
    text_df = spark.read.text(path, lineSep="\n")
    indexed_df = text_df.selectExpr(
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value",
    )
    lines_df = materialize(indexed_df, "lines")
    output_dir = scratch_folder(spark, "pieces")
    boundaries = list(_find_record_boundaries(lines_df))
    splits_df = create_small_table(
        spark,
        boundaries,
        "split bigint, own_piece int, open_piece int, closed_at bigint",
    )
    chunk_expr = (
        "if(open_piece IS NULL OR place > closed_at, own_piece, open_piece) AS piece"
    )
    assigned_df = lines_df.join(F.broadcast(splits_df), "split").selectExpr(
        chunk_expr, "split", "place", "value"
    )
    headers_df = splits_df.filter("own_piece > 0").select(
        "own_piece", "split", F.lit(-1), F.lit(header)
    )
    chunks_df = assigned_df.union(headers_df).repartitionById(len(boundaries), "piece")
    sorted_df = chunks_df.sortWithinPartitions("piece", "split", "place").select(
        "piece", "value"
    )
    sorted_df.write.partitionBy("piece").text(output_dir, lineSep="\n")
    return output_dir


def _find_record_boundaries(
    lines_df: DataFrame,
) -> Iterator[tuple[int, int, int | None, int | None]]:
    """Yield, per split: its offset, its chunk, the chunk of any record open at its start, and the line that would close it."""
    # Whether a line ends inside a quoted value, given that it starts outside or inside one, respectively.
    opens_quote = F.col("value").rlike(_ENDS_INSIDE_QUOTES_PATTERN)
    stays_quoted = F.concat(F.lit('"'), "value").rlike(_ENDS_INSIDE_QUOTES_PATTERN)
    transitions_df = lines_df.select(
        "split", "place", opens_quote.alias("opens"), stays_quoted.alias("stays")
    ).filter("opens OR NOT stays")
    # A line with the same end state in both cases resets the quote state. Each later `opens` line toggles it.
    last_reset_position = F.max(F.expr("if(opens = stays, place, NULL)")).over(
        Window.partitionBy("split")
    )
    grouped_by_split = transitions_df.withColumn(
        "settled_at", last_reset_position
    ).groupBy("split")
    split_stats_df = grouped_by_split.agg(
        F.expr("min(place) FILTER (WHERE NOT stays) AS closed_at"),
        F.expr("bool_or(opens = stays) AS settles"),
        F.expr(
            "count_if(opens AND place >= coalesce(settled_at, 0)) % 2 = 1 AS reverses"
        ),
    )
    open_chunk_id = None
    for chunk_id, row in enumerate(
        sorted(
            lines_df.select("split")
            .distinct()
            .join(split_stats_df, "split", "left")
            .collect()
        )
    ):
        yield row.split, chunk_id, open_chunk_id, row.closed_at
        if (open_chunk_id is not None and not row.settles) == bool(row.reverses):
            open_chunk_id = None
        elif open_chunk_id is None or row.closed_at is not None:
            open_chunk_id = chunk_id
