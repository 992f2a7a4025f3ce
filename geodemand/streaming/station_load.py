"""Delivery and distinct incident counts per station over a one-hour sliding window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from geodemand.operators.cleaning import clean_calls
from geodemand.operators.matching import with_home_station
from geodemand.operators.site_index import SiteIndex
from geodemand.operators.skew import build_pushdown_filter
from geodemand.sources.versioned import BatchTable, KeyedTable
from geodemand.storage import materialize
from geodemand.streaming.batch_job import MicroBatchJob

_DELIVERY_SCHEMA = "delivery_id bigint, received_at timestamp, incident_number string, station_name string, second bigint"
_COUNTED_SCHEMA = f"{_DELIVERY_SCHEMA}, day bigint, batch_no bigint"
_LOAD_SCHEMA = (
    "station_name string, window_start timestamp, deliveries bigint, incidents bigint"
)
_WINDOW_KEYS = ["station_name", "window_start"]


class StationLoad(MicroBatchJob):
    """Maintains sliding-window counts of local deliveries, using call time as the event time.

    Lateness is determined from each delivery's call time and arrival time rather than a watermark, so the result
    does not depend on batch boundaries. Each batch recomputes the affected windows, reading only the days they
    cover. The table is therefore always complete, and windows are emitted without waiting for later input.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        stations: SiteIndex,
        window_seconds: int = SECONDS_PER_HOUR,
        slide_seconds: int = SECONDS_PER_HOUR // 4,
        allowed_lateness_seconds: int = SECONDS_PER_DAY,
    ):
        super().__init__(output_dir)
        self._stations = stations
        self._window_seconds = window_seconds
        self._windows = F.window(
            F.timestamp_seconds("second"),
            f"{window_seconds} seconds",
            f"{slide_seconds} seconds",
        )
        self._is_late = F.col("received_at") > F.timestamp_seconds(
            F.col("second") + allowed_lateness_seconds
        )
        self._counted = KeyedTable(
            spark,
            f"{output_dir}/deliveries",
            _COUNTED_SCHEMA,
            ["day", "delivery_id"],
            F.col("day"),
        )
        self._late = BatchTable(spark, f"{output_dir}/late", _DELIVERY_SCHEMA)
        self._loads = KeyedTable(
            spark, f"{output_dir}/loads", _LOAD_SCHEMA, _WINDOW_KEYS
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        local_df = with_home_station(clean_calls(batch_df), self._stations)
        epoch_seconds = F.unix_seconds("call_time").alias("second")
        deliveries_df = local_df.select(
            "delivery_id",
            "received_at",
            "incident_number",
            "station_name",
            epoch_seconds,
        )
        deliveries_df = materialize(deliveries_df, "local-deliveries")
        self._late.write(deliveries_df.filter(self._is_late), batch_id)
        on_time_df = deliveries_df.filter(~self._is_late).distinct()
        self._counted.upsert(
            on_time_df.withColumns(
                {"day": _epoch_day(0), "batch_no": F.lit(batch_id).cast("long")}
            ),
            batch_id,
        )

        affected_days = F.explode(
            F.sequence(
                _epoch_day(-self._window_seconds), _epoch_day(self._window_seconds)
            )
        ).alias("day")
        window_counts_df = (
            self._counted.read(batch_id)
            .filter(build_pushdown_filter(on_time_df.select(affected_days)))
            .withColumn("window", self._windows)
            .groupBy("station_name", F.col("window.start").alias("window_start"))
            .agg(
                F.count("*").alias("deliveries"),
                F.count_distinct("incident_number").alias("incidents"),
                F.max("batch_no").alias("batch_no"),
            )
        )
        self._loads.upsert(
            window_counts_df.filter(F.col("batch_no") == batch_id), batch_id
        )

    def loads(self) -> DataFrame:
        """Return the `deliveries` and `incidents` counts for each station and non-empty window."""
        return self._loads.read()

    def late_deliveries(self) -> DataFrame:
        """Return the deduplicated local deliveries that arrived too late to be counted."""
        late_df = self._late.read().withColumn(
            "call_time", F.timestamp_seconds("second")
        )
        return late_df.drop("second", "batch").distinct()


def _epoch_day(offset_seconds: int) -> Column:
    return F.floor((F.col("second") + offset_seconds) / SECONDS_PER_DAY)
