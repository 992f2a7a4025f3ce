"""Sessionization of repeated calls from the same address into episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geodemand.functions.times import SECONDS_PER_DAY
from geodemand.functions.values import address_key
from geodemand.operators.skew import skew_aware_join
from geodemand.storage import materialize


def sessionize_calls(
    cleaned_calls: DataFrame, gap_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Sessionize calls by address, splitting at gaps over `gap_seconds`, and return multi-incident episodes.

    Calls are bucketed into time slots of `gap_seconds`, so an address's calls in one slot always share an
    episode. The window then runs over one aggregated row per slot, so even a hot address sorts only one row
    per day by default. Only multi-call episodes are joined back to the calls to count distinct incidents.
    """
    epoch_seconds = F.unix_seconds("call_time")
    calls = materialize(
        cleaned_calls.select(
            address_key("address").alias("address_key"),
            epoch_seconds.alias("second"),
            "incident_number",
        ).dropna(),
        "address-calls",
    ).withColumn("slot", F.floor(F.col("second") / gap_seconds))

    slots = calls.groupBy("address_key", "slot").agg(
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        F.count("*").alias("calls"),
    )
    address_window = Window.partitionBy("address_key").orderBy("slot")
    flagged_slots = slots.withColumns(
        {
            "continues": F.coalesce(
                F.col("first") - F.lag("last").over(address_window) <= gap_seconds,
                F.lit(False),
            ),
            "is_continued": F.lead("first").over(address_window) - F.col("last")
            <= gap_seconds,
        }
    )
    episode_start = (
        F.max(F.when(~F.col("continues"), F.col("first")))
        .over(address_window)
        .alias("episode")
    )
    episode_slots = flagged_slots.filter(
        "calls > 1 OR continues OR is_continued"
    ).select("address_key", "slot", episode_start)

    return (
        skew_aware_join(
            calls, materialize(episode_slots, "episode-slots"), ["address_key", "slot"]
        )
        .groupBy("address_key", F.timestamp_seconds("episode").alias("first_time"))
        .agg(
            F.timestamp_seconds(F.max("second")).alias("last_time"),
            F.count("*").alias("calls"),
            F.count_distinct("incident_number").alias("incidents"),
        )
        .filter("incidents > 1")
    )
