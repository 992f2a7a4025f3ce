"""Demand reports by time, station and call type.

Every window partition here holds either the matches of one incident, the matches of one non-skewed station-day, or
aggregated counts, whose size depends on the date range and the number of stations and types, not on call volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geodemand.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, calendar_date
from geodemand.operators.cleaning import clean_calls
from geodemand.operators.grids import cross_join_members
from geodemand.operators.matching import COUNT_KEYS
from geodemand.operators.site_index import SiteIndex
from geodemand.operators.skew import (
    repartition_for_window,
    has_hot_key,
    find_hot_keys,
    repartition_evenly,
)
from geodemand.storage import materialize

_MONTH_INDEX_EXPR = "call_year * 12 + call_month - 1"


def month_span(counts: DataFrame) -> range:
    """Return the range of month indexes spanned by `counts`, where index 0 is January of year 0."""
    first, last = counts.selectExpr(
        f"min({_MONTH_INDEX_EXPR})", f"max({_MONTH_INDEX_EXPR})"
    ).first()
    return range(0) if first is None else range(first, last + 1)


def cross_join_types_and_stations(counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Cross join each `call_type` in `counts` with every `station_name`, repartitioned evenly for further fan-out."""
    return repartition_evenly(
        cross_join_members(
            repartition_evenly(stations.select("station_name").distinct()),
            counts.select("call_type"),
        )
    )


def fill_missing_months(counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Zero-fill missing combinations of month, call type and station name. Reads `counts` three times."""
    months = month_span(counts)
    zero_counts = (
        cross_join_types_and_stations(counts, stations)
        .withColumn(
            "month_no",
            F.explode(F.sequence(F.lit(months.start), F.lit(months.stop - 1))),
        )
        .selectExpr(
            "int(floor(month_no / 12)) AS call_year",
            "pmod(month_no, 12) + 1 AS call_month",
            "call_type",
            "station_name",
            "0L AS occurrences",
        )
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy(*COUNT_KEYS)
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def with_each_hour_of_week(df: DataFrame) -> DataFrame:
    """Explode each row into the 168 combinations of `week_day` and `hour_of_day`."""
    with_days = df.withColumn("week_day", F.expr("explode(sequence(1, 7))"))
    return with_days.withColumn("hour_of_day", F.expr("explode(sequence(0, 23))"))


def weekly_profile(matches: DataFrame) -> DataFrame:
    """Compute each station's match count and share of its total for all 168 hours of the week."""
    by_station = (
        matches.groupBy("station_name", F.expr("week_day * 24 + hour_of_day AS slot"))
        .count()
        .groupBy("station_name")
        .agg(
            F.expr("map_from_entries(collect_list(struct(slot, count))) AS by_slot"),
            F.sum("count").alias("total"),
        )
    )
    hourly_count = F.expr("coalesce(by_slot[week_day * 24 + hour_of_day], 0)")
    return with_each_hour_of_week(by_station).select(
        "station_name",
        "week_day",
        "hour_of_day",
        F.expr("int(week_day >= 6) AS weekend"),
        hourly_count.alias("matches"),
        (hourly_count / F.col("total")).alias("share"),
    )


def count_by_hour_of_week(matches: DataFrame) -> DataFrame:
    """Count `occurrences` per year, station, weekday and hour, zero-filling missing combinations."""
    keys = ["call_year", "station_name", "week_day", "hour_of_day"]
    counts = materialize(
        matches.groupBy(*keys).agg(F.count("*").alias("occurrences")), "hourly-counts"
    )
    stations = repartition_evenly(counts.select("station_name").distinct())
    grid = with_each_hour_of_week(
        cross_join_members(stations, counts.select("call_year"))
    )
    padded = counts.unionByName(grid.withColumn("occurrences", F.lit(0)))
    return padded.groupBy(*keys).agg(F.sum("occurrences").alias("occurrences"))


def count_by_week(matches: DataFrame) -> DataFrame:
    """Count matches, weekend matches and distinct incidents per station and ISO week."""
    week_year = F.extract(F.lit("YEAROFWEEK"), calendar_date("call_time")).alias(
        "week_year"
    )
    return matches.groupBy("station_name", week_year, "week_num").agg(
        F.count("*").alias("matches"),
        F.sum("weekend").alias("weekend_matches"),
        F.count_distinct("incident_number").alias("incidents"),
    )


def build_demand_cube(
    matches: DataFrame, hot_incident_numbers: Sequence[str] | None = None
) -> DataFrame:
    """Count matches and distinct incidents in a cube over year, station and call type.

    The cube expands each input row eight times. Most incidents belong to a single finest-grained group, so their
    counts are additive and can be pre-aggregated. Only the others keep their incident number for the distinct count.
    A single window separates the two, reusing the ordering from matching, so no task needs a hash table of incidents.

    The `hot_incident_numbers` are salted and always go through the distinct count, so their matches need not be
    shuffled to one task. They do not affect the result. If omitted, they are detected in an extra pass over `matches`.
    """
    dimensions = ["call_year", "station_name", "call_type"]
    keys = ["incident_number"]
    is_hot = F.lit(False)
    hot_keys = (
        find_hot_keys(matches, "incident_number")
        if hot_incident_numbers is None
        else hot_incident_numbers
    )
    if hot_keys:
        keys = [*keys, "_salt"]
        is_hot = F.col("incident_number").isin(*hot_keys)
        matches = matches.withColumn("_salt", F.when(is_hot, F.spark_partition_id()))
    incident_window = Window.partitionBy(*keys)
    group = F.struct(*dimensions)
    needs_distinct_count = is_hot | (
        F.min(group).over(incident_window) != F.max(group).over(incident_window)
    )
    return (
        repartition_for_window(matches, keys)
        .select(
            *dimensions,
            F.when(needs_distinct_count, F.col("incident_number")).alias(
                "spread_number"
            ),
            F.count("*").over(incident_window).alias("copies"),
        )
        .groupBy(*dimensions, "spread_number", "copies")
        .agg(
            F.count("*").alias("matches"),
            F.expr("count_if(spread_number IS NULL) div copies AS plain_incidents"),
        )
        .cube(*dimensions)
        .agg(
            F.sum("matches").alias("matches"),
            F.expr("sum(plain_incidents) + count(DISTINCT spread_number) AS incidents"),
        )
    )


def rank_top_call_types(matches: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` most frequent call types per station and year, with their share of that group's matches."""
    station_year_window = Window.partitionBy("station_name", "call_year")
    counts = matches.groupBy("station_name", "call_year", "call_type").agg(
        F.count("*").alias("matches")
    )
    return counts.select(
        "station_name",
        "call_year",
        F.row_number()
        .over(station_year_window.orderBy(F.desc("matches"), "call_type"))
        .alias("type_rank"),
        "call_type",
        "matches",
        (F.col("matches") / F.sum("matches").over(station_year_window)).alias("share"),
    ).filter(F.col("type_rank") <= top_n)


def compare_years(matches: DataFrame) -> DataFrame:
    """Compute monthly match counts per station, with year-to-date totals and year-over-year growth."""
    station_window = Window.partitionBy("station_name").orderBy(
        F.expr(_MONTH_INDEX_EXPR)
    )
    ytd_window = Window.partitionBy("station_name", "call_year").orderBy("call_month")
    return (
        matches.groupBy("station_name", "call_year", "call_month")
        .agg(F.count("*").alias("matches"))
        .withColumn(
            "prior_matches",
            F.coalesce(
                F.sum("matches").over(station_window.rangeBetween(-12, -12)), F.lit(0)
            ),
        )
        .select(
            "station_name",
            "call_year",
            "call_month",
            "matches",
            F.sum("matches").over(ytd_window).alias("year_to_date"),
            "prior_matches",
            F.expr("try_divide(matches - prior_matches, prior_matches) AS growth"),
        )
    )


def detect_surge_days(
    matches: DataFrame,
    lookback_days: int = 28,
    factor: float = 2.0,
    min_matches: int = 3,
) -> DataFrame:
    """Return the days on which a station's match count exceeded `factor` times its trailing daily mean."""
    daily_counts = materialize(
        matches.groupBy(
            "station_name", calendar_date("call_time").alias("call_date"), "call_type"
        )
        .count()
        .groupBy("station_name", "call_date")
        .agg(
            F.sum("count").alias("matches"),
            F.expr("min(struct(-count, call_type)).call_type AS top_type"),
        ),
        "daily-counts",
    )
    first_date = daily_counts.agg(F.min("call_date")).scalar()
    trailing_window = (
        Window.partitionBy("station_name")
        .orderBy(F.unix_date("call_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        daily_counts.withColumn(
            "prior_mean",
            F.coalesce(F.sum("matches").over(trailing_window), F.lit(0))
            / lookback_days,
        )
        .filter(
            (F.col("matches") >= min_matches)
            & (F.col("matches") > factor * F.col("prior_mean"))
        )
        .filter(F.datediff("call_date", first_date) >= lookback_days)
        .select("station_name", "call_date", "matches", "prior_mean", "top_type")
    )


def has_skewed_station_day(calls: DataFrame, stations: SiteIndex) -> bool:
    """Check whether any station-day is a hot key in the raw calls, e.g. due to a placeholder time and location."""

    def to_station_day_keys(sample: DataFrame) -> DataFrame:
        return stations.all_nearest(clean_calls(sample)).select(
            "station_name", calendar_date("call_time").alias("day")
        )

    return has_hot_key(calls, to_station_day_keys)


def compute_peak_loads(
    matches: DataFrame, window_seconds: int = SECONDS_PER_HOUR, crowded: bool = True
) -> DataFrame:
    """Compute the peak match count per station and year, over sliding windows that start at each of its calls.

    Windows are partitioned by station and day, with an overlap into the next day. Set `crowded` if a day may be
    skewed (see `has_skewed_station_day`): matches are then pre-aggregated, limiting each window partition to one row
    per second. This does not affect the result, but adds a shuffle and barely reduces the rows of non-skewed days.
    """
    events = matches.select(
        "station_name", "call_year", F.unix_seconds("call_time").alias("second")
    )
    weight = F.lit(1)
    if crowded:
        events = events.groupBy(*events.columns).count()
        weight = F.col("count")
    event_day = F.floor(F.col("second") / SECONDS_PER_DAY)
    partition_days = F.sequence(
        F.floor((F.col("second") - window_seconds + 1) / SECONDS_PER_DAY), event_day
    )
    day_window = Window.partitionBy("station_name", "day").orderBy("second")
    count_through_end = F.sum(weight).over(
        day_window.rangeBetween(Window.unboundedPreceding, window_seconds - 1)
    )
    count_before_start = F.coalesce(
        F.sum(weight).over(day_window.rangeBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    return (
        repartition_for_window(
            events.withColumn("day", F.explode(partition_days)),
            ["station_name", "day"],
            headroom=2,
        )
        .withColumn("load", count_through_end - count_before_start)
        .filter(F.col("day") == event_day)
        .groupBy("station_name", "call_year", "load")
        .agg(F.min("second").alias("second"))
        .groupBy("station_name", "call_year")
        .agg(
            F.max("load").alias("peak_matches"),
            F.timestamp_seconds(F.max_by("second", "load")).alias("peak_start"),
        )
    )


def historical_means(counts: DataFrame) -> DataFrame:
    """Average counts per month, call type and station, excluding and including inactive years. Reads `counts` twice."""
    years_per_month = counts.groupBy("call_month").agg(
        F.count_distinct("call_year").cast("int").alias("covered_years")
    )
    return (
        counts.groupBy("call_month", "call_type", "station_name")
        .agg(
            F.sum("occurrences").alias("total_occurrences"),
            F.count("*").cast("int").alias("active_years"),
        )
        .join(years_per_month, "call_month")
        .selectExpr(
            "*",
            "total_occurrences / active_years AS mean_when_active",
            "total_occurrences / covered_years AS expected_calls",
        )
    )
