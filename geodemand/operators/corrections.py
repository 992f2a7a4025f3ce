"""Upserts from the live feed, where the latest delivery for an incident number replaces all its earlier calls.

The stored tables track the current delivery for each incident number, so applying deliveries is idempotent
and order-independent.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.functions.values import has_text
from geodemand.operators.cleaning import clean_calls
from geodemand.operators.columns import missing_to_null
from geodemand.operators.matching import (
    COUNT_KEYS,
    COUNT_SCHEMA,
    MATCH_COLUMNS,
    MATCH_SCHEMA,
    count_by_month,
    match_calls,
)
from geodemand.operators.site_index import SiteIndex
from geodemand.operators.skew import top_n_per_key, skew_aware_join
from geodemand.sources.tables import FEED_SCHEMA
from geodemand.sources.versioned import BatchTable, KeyedTable
from geodemand.storage import materialize

ARRIVAL_COLUMNS = ("received_at", "delivery_id")
ARRIVAL_SCHEMA = "received_at timestamp, delivery_id bigint"


class ChangeSet(NamedTuple):
    """The deliveries to upsert (`winners`) and the stored rows they replace (`displaced`)."""

    winners: DataFrame
    displaced: DataFrame


def open_incident_table(spark: SparkSession, path: str, schema: str) -> KeyedTable:
    """Open a table keyed by incident number.

    Incident numbers mostly increase, so a batch touches only a few key ranges of 10,000.
    """
    key_prefix = F.left("incident_number", F.length("incident_number") - 4)
    return KeyedTable(spark, path, schema, ["incident_number"], key_prefix)


def deduplicate_deliveries(deliveries: DataFrame, last_wins: bool = True) -> DataFrame:
    """Keep the last delivery to arrive for each incident number, or the first if `last_wins` is false."""
    order_by = [F.desc(name) if last_wins else F.asc(name) for name in ARRIVAL_COLUMNS]
    return top_n_per_key(
        deliveries.filter(has_text("incident_number")), ["incident_number"], order_by
    ).drop("place")


def compute_change_set(
    deliveries: DataFrame,
    target: KeyedTable,
    version: int,
    last_wins: bool = True,
    upserts_only: bool = False,
) -> ChangeSet:
    """Deduplicate deliveries and return those to upsert, along with the stored rows they replace.

    A delivery is skipped if `target` already has it or one that takes precedence. Only rows for the delivered
    incident numbers are processed past the table scan. With `upserts_only`, rows from the initial load are
    replaced without being read and are not included in `displaced`.
    """
    join_keys = ["incident_number"]
    arrival_expr = f"struct({', '.join(ARRIVAL_COLUMNS)})"
    deduped_df = materialize(
        deduplicate_deliveries(deliveries, last_wins), "deliveries"
    )
    if version < 0 or (upserts_only and not target.has_upserts(version)):
        return ChangeSet(deduped_df, target.read(version, upserts_only=upserts_only))

    existing_df = target.read(
        version,
        only=deduped_df.selectExpr(*join_keys, f"{arrival_expr} AS challenger"),
        upserts_only=upserts_only,
    )
    keep_existing = F.expr(
        f"delivery_id IS NOT NULL AND {arrival_expr} {'>=' if last_wins else '<='} challenger"
    )
    existing_df = materialize(
        existing_df.withColumn("holds_out", keep_existing).drop("challenger"),
        "held-rows",
    )
    unchanged_keys = existing_df.filter("holds_out").select(*join_keys)
    return ChangeSet(
        winners=skew_aware_join(deduped_df, unchanged_keys, join_keys, "left_anti"),
        displaced=skew_aware_join(
            existing_df.drop("holds_out"), unchanged_keys, join_keys, "left_anti"
        ),
    )


def _with_null_arrival_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "timestamp(NULL) AS received_at", "bigint(NULL) AS delivery_id"
    )


class CallLogStore:
    """A call log table stored under `path`, into which deliveries are merged."""

    def __init__(self, spark: SparkSession, path: str):
        self._calls = open_incident_table(spark, f"{path}/calls", FEED_SCHEMA)
        self._set_aside = BatchTable(spark, f"{path}/unnumbered", FEED_SCHEMA)

    def is_empty(self) -> bool:
        """Return True if nothing has been loaded or merged yet."""
        return self._calls.version() < 0

    def load(self, calls: DataFrame) -> None:
        """Overwrite the call log with `calls`."""
        self._calls.replace(
            _with_null_arrival_columns(calls), self._calls.version() + 1
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert deliveries without cleaning them. Those with no incident number are quarantined."""
        version = self._calls.version()
        self._set_aside.write(
            deliveries.filter(~has_text("incident_number")), version + 1
        )
        # Any delivery supersedes a call from the initial load, so only previous upserts need to be checked.
        self._calls.upsert(
            compute_change_set(
                deliveries, self._calls, version, upserts_only=True
            ).winners,
            version + 1,
        )

    def calls(self) -> DataFrame:
        """Return the current calls. `delivery_id` and `received_at` are null for rows from the initial load."""
        return missing_to_null(self._calls.read(), ["latitude", "longitude"])

    def unnumbered(self) -> DataFrame:
        """Return the distinct deliveries quarantined for having no incident number."""
        return self._set_aside.read().drop("batch").distinct()


class IncrementalCountStore:
    """Matches and monthly counts stored under `path` and updated incrementally from the feed.

    An update writes the counts before the matches of the same version, and counts are read at the matches'
    version, so the two stay consistent if the update is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str, stations: SiteIndex):
        # A row with a null station records the current delivery for its incident number.
        self._matches = open_incident_table(
            spark, f"{path}/matches", f"{MATCH_SCHEMA}, {ARRIVAL_SCHEMA}"
        )
        self._counts = KeyedTable(spark, f"{path}/counts", COUNT_SCHEMA, COUNT_KEYS)
        self._stations = stations

    def version(self) -> int:
        """Return the version of the last completed load or update, or -1 if there is none."""
        return min(self._matches.version(), self._counts.version())

    def load(self, calls: DataFrame) -> None:
        """Match and count a full call log, overwriting the stored data."""
        version = max(self._matches.version(), self._counts.version()) + 1
        self._matches.replace(
            _with_null_arrival_columns(match_calls(calls, self._stations)), version
        )
        self._count_loaded_matches()

    def apply(self, deliveries: DataFrame) -> None:
        """Rematch the incidents changed by `deliveries` and apply the resulting deltas to the counts."""
        self._count_loaded_matches()
        version = self.version()
        upserts_df, superseded_df = compute_change_set(
            deliveries, self._matches, version
        )
        added_df = self._stations.all_nearest(clean_calls(upserts_df)).select(
            *MATCH_COLUMNS
        )
        removed_df = superseded_df.filter("station_name IS NOT NULL")
        counts = (
            self.counts(version)
            .union(added_df.select(*COUNT_KEYS, F.lit(1)))
            .union(removed_df.select(*COUNT_KEYS, F.lit(-1)))
            .groupBy(*COUNT_KEYS)
            .agg(F.sum("occurrences").alias("occurrences"))
        )
        self._counts.replace(counts.filter("occurrences > 0"), version + 1)
        arrivals_df = upserts_df.select("incident_number", *ARRIVAL_COLUMNS)
        self._matches.upsert(
            added_df.unionByName(arrivals_df, allowMissingColumns=True), version + 1
        )

    def matches(self, version: int | None = None) -> DataFrame:
        """Return the matches as of `version` (default: latest)."""
        stored_df = self._matches.read(self.version() if version is None else version)
        return stored_df.filter("station_name IS NOT NULL").select(*MATCH_COLUMNS)

    def counts(self, version: int | None = None) -> DataFrame:
        """Return the monthly counts as of `version` (default: latest)."""
        return self._counts.read(self.version() if version is None else version)

    def _count_loaded_matches(self) -> None:
        """Complete a load by writing its counts, including one interrupted after writing its matches."""
        if (version := self._matches.version()) > self._counts.version():
            self._counts.replace(count_by_month(self.matches(version)), version)


def compare_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the monthly counts before and after for each key, using 0 where a key is missing from one side."""
    return (
        before.selectExpr(*COUNT_KEYS, "occurrences AS before", "0 AS after")
        .union(after.selectExpr(*COUNT_KEYS, "0", "occurrences"))
        .groupBy(*COUNT_KEYS)
        .agg(
            F.sum("before").alias("occurrences_before"),
            F.sum("after").alias("occurrences_after"),
        )
    )
