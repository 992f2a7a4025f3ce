"""Utilities for replaying recorded input through a streaming job, such as for a backfill."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from geodemand.sources.tables import FEED_SCHEMA

# Caps the size of a micro-batch regardless of the input backlog.
BYTES_PER_BATCH = 8 << 30


def file_stream(
    spark: SparkSession, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader that accepts files of any age. By default, Spark skips files over a week old."""
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )


def read_feed_stream(
    spark: SparkSession, landing_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read the Parquet files in `landing_dir` as a stream of deliveries."""
    return file_stream(spark, bytes_per_batch).schema(FEED_SCHEMA).parquet(landing_dir)


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query from its checkpoint until all available input is processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


def split_into_chunks(
    df: DataFrame, position: Column, num_chunks: int
) -> Iterator[DataFrame]:
    """Split `df` into `num_chunks` equal-width ranges of the integer column `position`, covering every row."""
    min_pos, max_pos = df.select(
        F.coalesce(F.min(position), F.lit(0)), F.coalesce(F.max(position), F.lit(0))
    ).first()
    for i in range(num_chunks):
        start, stop = (
            min_pos + (max_pos + 1 - min_pos) * boundary // num_chunks
            for boundary in (i, i + 1)
        )
        yield df.filter(position.between(start, stop - 1))


def replay_feed(
    feed_df: DataFrame,
    landing_dir: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_chunks: int,
) -> None:
    """Write a recorded feed to `landing_dir` in chunks by arrival time, restarting the query after each chunk."""
    for chunk_df in split_into_chunks(
        feed_df, F.unix_micros("received_at"), num_chunks
    ):
        chunk_df.write.mode("append").parquet(landing_dir)
        run_available_now(
            build_writer(read_feed_stream(feed_df.sparkSession, landing_dir))
        )
