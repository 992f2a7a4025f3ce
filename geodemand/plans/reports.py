"""Jobs that report station demand by time, location and call type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geodemand.operators import demand, sketches
from geodemand.operators.episodes import sessionize_calls
from geodemand.operators.forerunners import find_latest_predecessors
from geodemand.operators.skew import find_hot_keys
from geodemand.plans.inputs import InputTables


def zero_filled_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly counts for every call type and station, filling missing combinations with zero."""
    inputs = InputTables(spark, data_dir)
    return demand.fill_missing_months(inputs.counts(), inputs.stations())


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each station's matches by weekday and hour, for shift planning."""
    return demand.weekly_profile(InputTables(spark, data_dir).matches())


def weekly_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and incidents per station and ISO week, with a separate weekend breakdown."""
    return demand.count_by_week(InputTables(spark, data_dir).matches())


def demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and distinct incidents for every combination of year, station and call type, with subtotals."""
    inputs = InputTables(spark, data_dir)
    return demand.build_demand_cube(
        inputs.matches(), find_hot_keys(inputs.calls(), "incident_number")
    )


def top_types_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent call types per station and year."""
    return demand.rank_top_call_types(InputTables(spark, data_dir).matches())


def year_over_year_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly match count with the same month of the previous year."""
    return demand.compare_years(InputTables(spark, data_dir).matches())


def daily_demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a station's demand exceeded twice its trailing four-week mean."""
    return demand.detect_surge_days(InputTables(spark, data_dir).matches())


def station_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per station and year, for capacity planning."""
    inputs = InputTables(spark, data_dir)
    return demand.compute_peak_loads(
        inputs.matches(),
        crowded=demand.has_skewed_station_day(inputs.calls(), inputs.station_index),
    )


def baseline_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical mean per month, call type and station as a baseline for model evaluation."""
    return demand.historical_means(InputTables(spark, data_dir).counts())


def repeat_call_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize calls by address with a maximum gap of 24 hours and return the episodes with multiple incidents."""
    return sessionize_calls(InputTables(spark, data_dir).clean_calls())


def nearby_recent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate reports: calls within 200 metres and ten minutes of an earlier call."""
    return find_latest_predecessors(InputTables(spark, data_dir).local_calls())


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct addresses each station serves, per year and overall."""
    return sketches.estimate_distinct_addresses(InputTables(spark, data_dir).matches())


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses that account for at least 0.5% of all calls (heavy hitters), with estimated counts."""
    return sketches.estimate_frequent_addresses(
        InputTables(spark, data_dir).clean_calls()
    )
