"""Jobs that replay recorded input through the streaming queries.

The input arrives in chunks. Between chunks, the query is stopped and restarted from its checkpoint,
like a scheduled incremental job. Each job returns its output table after the last chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.plans.inputs import InputTables
from geodemand.sources.line_tables import unpack_lines
from geodemand.storage import scratch_folder
from geodemand.streaming.alerts import DemandAlerts, compute_monthly_peaks
from geodemand.streaming.file_ingest import FileIngest, read_call_file_stream
from geodemand.streaming.live_counts import LiveCounts
from geodemand.streaming.live_matches import LiveMatches
from geodemand.streaming.model_refresh import ModelRefresh
from geodemand.streaming.replay import run_available_now, split_into_chunks, replay_feed
from geodemand.streaming.station_load import StationLoad

REPLAY_CHUNKS = 2


def stream_ingest_call_files(
    spark: SparkSession, data_dir: str, count: int = REPLAY_CHUNKS
) -> DataFrame:
    """Ingest the call CSV files as they arrive and return a per-file summary of line outcomes."""
    folder = scratch_folder(spark, "file-ingest")
    job = FileIngest(spark, folder)
    for lines in split_into_chunks(
        InputTables(spark, data_dir).table("call_lines"), F.col("file_id"), count
    ):
        run_available_now(
            job.writer(
                read_call_file_stream(spark, unpack_lines(lines, f"{folder}/landing"))
            )
        )
    return (
        job.summary()
        .withColumn("file", F.col("file").cast("bigint"))
        .withColumnRenamed("file", "file_id")
    )


def stream_match_calls(
    spark: SparkSession, data_dir: str, count: int = REPLAY_CHUNKS
) -> DataFrame:
    """Match each valid delivery in the feed to its nearest stations."""
    inputs = InputTables(spark, data_dir)
    folder = scratch_folder(spark, "live-matches")
    job = LiveMatches(spark, folder, inputs.station_index)
    replay_feed(inputs.table("call_feed"), f"{folder}/landing", job.writer, count)
    return job.matches()


def stream_monthly_counts(
    spark: SparkSession, data_dir: str, count: int = REPLAY_CHUNKS
) -> DataFrame:
    """Compute monthly counts from the feed, keeping only the latest delivery of each incident."""
    inputs = InputTables(spark, data_dir)
    folder = scratch_folder(spark, "live-counts")
    job = LiveCounts(spark, folder, inputs.station_index)
    replay_feed(inputs.table("call_feed"), f"{folder}/landing", job.writer, count)
    return job.stored.counts()


def stream_station_load(
    spark: SparkSession, data_dir: str, count: int = REPLAY_CHUNKS
) -> DataFrame:
    """Count deliveries and incidents per station in one-hour windows that slide every 15 minutes."""
    inputs = InputTables(spark, data_dir)
    folder = scratch_folder(spark, "station-load")
    job = StationLoad(spark, folder, inputs.station_index)
    replay_feed(inputs.table("call_feed"), f"{folder}/landing", job.writer, count)
    return job.loads()


def stream_demand_alerts(
    spark: SparkSession, data_dir: str, count: int = REPLAY_CHUNKS
) -> DataFrame:
    """Return alerts for the stations and months in which the feed exceeds the historical peak in the call log."""
    inputs = InputTables(spark, data_dir)
    folder = scratch_folder(spark, "alerts")
    job = DemandAlerts(
        spark, folder, inputs.station_index, compute_monthly_peaks(inputs.local_calls())
    )
    replay_feed(inputs.table("call_feed"), f"{folder}/landing", job.writer, count)
    return job.alerts()


def stream_model_refresh(
    spark: SparkSession, data_dir: str, count: int = REPLAY_CHUNKS
) -> DataFrame:
    """Train on the call log, retrain as the feed arrives, and return each candidate model's promotion decision."""
    inputs = InputTables(spark, data_dir)
    folder = scratch_folder(spark, "model-refresh")
    job = ModelRefresh(spark, folder, inputs.station_index)
    job.start_from(inputs.calls())
    replay_feed(inputs.table("call_feed"), f"{folder}/landing", job.writer, count)
    return job.trials()
