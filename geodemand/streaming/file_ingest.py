"""Exactly-once ingestion of call CSV files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from geodemand.functions.times import calendar_fields
from geodemand.operators.cleaning import (
    REJECTION_FLAGS,
    is_rejected,
    incident_columns,
    with_rejection_flags,
)
from geodemand.sources.call_files import split_call_files, with_numeric_coordinates
from geodemand.sources.strict_csv import EMPTY, MALFORMED, RECORD
from geodemand.sources.tables import CALL_COLUMNS, CALL_SCHEMA
from geodemand.streaming.replay import BYTES_PER_BATCH, file_stream

CLEAN, REJECTED = "clean", "rejected"


def read_call_file_stream(
    spark: SparkSession, landing_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read the call files in `landing_dir` as a stream of text lines."""
    return file_stream(spark, bytes_per_batch).text(
        landing_dir, recursiveFileLookup=True
    )


class FileIngest:
    """Routes the lines of incoming call files to an incidents table or a quarantine table.

    Both are partitions of one file sink in `output_dir`, so a file's lines are committed to both atomically.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark, self._folder = spark, output_dir

    def writer(self, text_df: DataFrame) -> DataStreamWriter:
        """Return a writer for a stream from `read_call_file_stream`. The caller sets the trigger and starts it."""
        lines_df = with_rejection_flags(
            with_numeric_coordinates(
                split_call_files(text_df).filter(F.col("kind") != EMPTY)
            )
        )
        outcome = (
            F.when(F.col("kind") != RECORD, F.col("kind"))
            .when(is_rejected(), REJECTED)
            .otherwise(CLEAN)
        )
        return (
            lines_df.withColumns({**calendar_fields("call_time"), "outcome": outcome})
            .drop("kind")
            .writeStream.format("parquet")
            .partitionBy("outcome")
            .options(
                path=f"{self._folder}/lines",
                checkpointLocation=f"{self._folder}/checkpoint",
            )
        )

    def incidents(self) -> DataFrame:
        """Return the clean calls ingested so far."""
        return (
            self._lines()
            .filter(F.col("outcome") == CLEAN)
            .select("file", "call_time", *incident_columns())
        )

    def quarantine(self) -> DataFrame:
        """Return rejected records with their fields and rejection flags, and malformed lines with their raw text."""
        quarantined_df = self._lines().filter(
            F.col("outcome").isin(REJECTED, MALFORMED)
        )
        return quarantined_df.select(
            "file", "outcome", "line", *CALL_COLUMNS, *REJECTION_FLAGS
        )

    def summary(self) -> DataFrame:
        """Return each file's line counts by outcome and the time range of its clean calls."""
        return (
            self._lines()
            .groupBy("file")
            .agg(
                F.expr(f"count_if(outcome = '{CLEAN}') AS clean_calls"),
                F.expr(f"count_if(outcome = '{REJECTED}') AS rejected_records"),
                F.expr(f"count_if(outcome = '{MALFORMED}') AS malformed_lines"),
                F.expr(
                    f"min(call_time) FILTER (WHERE outcome = '{CLEAN}') AS first_time"
                ),
                F.expr(
                    f"max(call_time) FILTER (WHERE outcome = '{CLEAN}') AS last_time"
                ),
            )
        )

    def _lines(self) -> DataFrame:
        derived_fields = [
            *(f"{name} boolean" for name in REJECTION_FLAGS),
            *(f"{name} int" for name in calendar_fields("call_time")),
        ]
        schema = [
            "file string, line string",
            CALL_SCHEMA,
            "call_time timestamp",
            *derived_fields,
            "outcome string",
        ]
        return self._spark.read.schema(", ".join(schema)).parquet(
            f"{self._folder}/lines"
        )
