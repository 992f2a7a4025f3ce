"""Alerts for stations whose live call count exceeds their historical peak for the calendar month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.operators.cleaning import clean_calls
from geodemand.operators.corrections import (
    ARRIVAL_COLUMNS,
    ARRIVAL_SCHEMA,
    compute_change_set,
    open_incident_table,
)
from geodemand.operators.matching import with_home_station
from geodemand.operators.ranking import values_at_ranks
from geodemand.operators.site_index import SiteIndex
from geodemand.operators.skew import build_pushdown_filter, skew_aware_join
from geodemand.sources.versioned import KeyedTable
from geodemand.storage import materialize, collect_or_materialize
from geodemand.streaming.batch_job import MicroBatchJob

_GROUP_KEYS = ["station_name", "call_year", "call_month"]
_GROUP_SCHEMA = "station_name string, call_year int, call_month int"
_ALERT_SCHEMA = f"{_GROUP_SCHEMA}, record_calls bigint, calls bigint, delivery_id bigint, received_at timestamp"
# Arrival-order buckets from coarse to fine: hour, second, microsecond, then delivery ID ranges.
_ARRIVAL_BUCKETS = (
    "floor(unix_seconds(received_at) / 3600)",
    "unix_seconds(received_at)",
    "unix_micros(received_at)",
    "shiftright(delivery_id, 48)",
    "shiftright(delivery_id, 32)",
    "shiftright(delivery_id, 16)",
)


def compute_monthly_peaks(local_calls_df: DataFrame) -> DataFrame:
    """Return the peak local call count for each station and calendar month across all years."""
    monthly_counts_df = local_calls_df.groupBy(*_GROUP_KEYS).count()
    return monthly_counts_df.groupBy("station_name", "call_month").agg(
        F.max("count").alias("record_calls")
    )


class DemandAlerts(MicroBatchJob):
    """Maintains one alert per station and month whose incident count exceeds its peak in `peaks_df`.

    Each incident is assigned to the station and month of its first local delivery. An alert identifies the delivery
    that exceeded the peak. If an earlier delivery arrives late, the incident's old and new months are re-evaluated.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        stations: SiteIndex,
        peaks_df: DataFrame,
    ):
        super().__init__(output_dir)
        self._stations = stations
        self._records = collect_or_materialize(peaks_df, "records")
        first_delivery_schema = (
            f"incident_number string, {_GROUP_SCHEMA}, {ARRIVAL_SCHEMA}"
        )
        self._firsts = open_incident_table(
            spark, f"{output_dir}/first_deliveries", first_delivery_schema
        )
        self._alerts = KeyedTable(
            spark, f"{output_dir}/alerts", _ALERT_SCHEMA, _GROUP_KEYS
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        local_df = with_home_station(clean_calls(batch_df), self._stations).select(
            "incident_number", *_GROUP_KEYS, *ARRIVAL_COLUMNS
        )
        upserts_df, superseded_df = compute_change_set(
            local_df, self._firsts, batch_id - 1, last_wins=False
        )
        self._firsts.upsert(upserts_df, batch_id)

        affected_groups_df = collect_or_materialize(
            upserts_df.unionByName(superseded_df).select(*_GROUP_KEYS).distinct(),
            "months",
        )
        incidents_df = self._members(affected_groups_df, batch_id)
        unchanged_df = self._alerts.read(batch_id - 1).join(
            affected_groups_df, _GROUP_KEYS, "left_anti"
        )
        self._alerts.replace(
            unchanged_df.unionByName(self._broken_records(incidents_df)), batch_id
        )

    def alerts(self) -> DataFrame:
        """Return the current alerts."""
        return self._alerts.read()

    def _members(self, groups_df: DataFrame, version: int) -> DataFrame:
        """Return the incidents in the given groups, using predicate pushdown to read only those months."""
        month_filter = build_pushdown_filter(
            groups_df.select("call_year")
        ) & build_pushdown_filter(groups_df.select("call_month"))
        history_df = skew_aware_join(
            self._firsts.ever_stored(version).filter(month_filter),
            groups_df,
            _GROUP_KEYS,
            "left_semi",
        )
        incident_keys_df = materialize(
            history_df.select("incident_number").distinct(), "numbers"
        )
        current_df = self._firsts.read(version, only=incident_keys_df)
        return materialize(
            skew_aware_join(current_df, groups_df, _GROUP_KEYS, "left_semi"), "members"
        )

    def _broken_records(self, incidents_df: DataFrame) -> DataFrame:
        over_peak_df = (
            incidents_df.groupBy(*_GROUP_KEYS)
            .agg(F.count("*").alias("calls"))
            .join(self._records, ["station_name", "call_month"], "left")
            .fillna(0, ["record_calls"])
            .filter("calls > record_calls")
            .selectExpr("*", "record_calls + 1 AS rank", "calls AS group_rows")
        )
        arrivals_df = incidents_df.withColumn("arrival", F.struct(*ARRIVAL_COLUMNS))
        buckets = [F.expr(bucket) for bucket in _ARRIVAL_BUCKETS]
        alerts_df = values_at_ranks(
            arrivals_df,
            _GROUP_KEYS,
            "arrival",
            collect_or_materialize(over_peak_df, "over-record"),
            buckets,
        )
        return alerts_df.select(*_GROUP_KEYS, "record_calls", "calls", "arrival.*")
