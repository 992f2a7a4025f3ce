"""Monthly counts updated incrementally from the feed, with retractions for corrected calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geodemand.operators.corrections import IncrementalCountStore
from geodemand.operators.site_index import SiteIndex
from geodemand.streaming.batch_job import MicroBatchJob


class LiveCounts(MicroBatchJob):
    """Applies each micro-batch idempotently to the matches and counts in `stored`."""

    def __init__(self, spark: SparkSession, output_dir: str, stations: SiteIndex):
        super().__init__(output_dir)
        self.stored = IncrementalCountStore(spark, output_dir, stations)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.stored.apply(batch_df)
