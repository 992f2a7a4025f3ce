"""Base class for streaming jobs that persist their state in tables."""

from __future__ import annotations

import abc

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from geodemand.storage import short_lived_scratch


class MicroBatchJob(abc.ABC):
    """A streaming job that updates tables in `output_dir` once per micro-batch.

    Calls can be corrected or delivered weeks late, so there is no watermark after which state could be
    evicted. State is therefore stored in Parquet tables rather than executor memory. After a restart, Spark
    retries the unfinished batch with the same batch ID, so `process` must be idempotent.
    """

    def __init__(self, output_dir: str):
        self._checkpoint = f"{output_dir}/checkpoint"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for `stream_df`. The caller sets the trigger and starts the query."""
        return stream_df.writeStream.option(
            "checkpointLocation", self._checkpoint
        ).foreachBatch(self._process_and_tidy)

    @abc.abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            self.process(batch_df, batch_id)
