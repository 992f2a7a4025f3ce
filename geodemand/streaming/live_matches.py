"""Streaming job that matches each delivery to its nearest station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.operators.cleaning import clean_calls
from geodemand.operators.site_index import SiteIndex
from geodemand.operators.skew import skew_aware_join
from geodemand.sources.versioned import KeyedTable
from geodemand.storage import materialize
from geodemand.streaming.batch_job import MicroBatchJob

_SCHEMA = (
    "delivery_id bigint, station_name string, incident_number string, call_type string, call_time timestamp, "
    "distance_km double"
)


class LiveMatches(MicroBatchJob):
    """Appends one row per clean delivery and nearest station name. Redeliveries are deduplicated, however late."""

    def __init__(self, spark: SparkSession, output_dir: str, stations: SiteIndex):
        super().__init__(output_dir)
        self._stations = stations
        # IDs are mostly increasing, so a batch spans few ID ranges and an old redelivery adds only one more.
        id_range = F.shiftright("delivery_id", 16)
        self._matches = KeyedTable(
            spark, f"{output_dir}/matches", _SCHEMA, ["delivery_id"], id_range
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._matches.read(
            batch_id - 1,
            only=materialize(batch_df.select("delivery_id").distinct(), "ids"),
        )
        new_df = skew_aware_join(
            batch_df,
            materialize(existing_df.select("delivery_id"), "redelivered"),
            ["delivery_id"],
            "left_anti",
        )
        matched_df = self._stations.all_nearest(clean_calls(new_df))
        self._matches.upsert(
            matched_df.select(*existing_df.columns).distinct(), batch_id
        )

    def matches(self) -> DataFrame:
        """Return all matches written so far."""
        return self._matches.read()
