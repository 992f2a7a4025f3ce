"""Test that peak loads shuffle the matches once and pre-aggregate by second only for a skewed station-day key."""

import re
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from geodemand.operators import demand, skew
from geodemand.plans import reports, sql
from geodemand.storage import input_bytes, create_small_table
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.odd_city import call_row, map_row, generate_edge_case_tables, write_tables

NEW_YEAR = datetime(2021, 1, 1, tzinfo=UTC)


def create_matches_df(spark, station_offsets):
    """Create synthetic matches from (station name, offset in seconds from NEW_YEAR) pairs."""
    times = [
        (name, None if offset is None else NEW_YEAR + timedelta(seconds=offset))
        for name, offset in station_offsets
    ]
    rows = [(name, time and time.year, time) for name, time in times]
    return create_small_table(
        spark, rows, "station_name string, call_year int, call_time timestamp"
    )


def is_partitioned_by_second(df):
    return bool(
        re.search(r"hashpartitioning\([^)]*second", get_physical_plan(df, "simple"))
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_handles_duplicates_nulls_and_year_boundary_with_and_without_preaggregation(
    spark, crowded
):
    year_boundary_calls = [("A", offset) for offset in (-10, -10, 0, 3589, 3589, 3590)]
    tied_peak_calls = [("B", offset) for offset in (0, 0, 3600, 3600)]
    matches_df = create_matches_df(
        spark,
        [*year_boundary_calls, *tied_peak_calls, (None, 5), (None, 5), ("C", None)],
    )
    peaks_df = demand.compute_peak_loads(matches_df, crowded=crowded)
    peaks_df = peaks_df.withColumn(
        "peak_start", F.unix_seconds("peak_start") - int(NEW_YEAR.timestamp())
    )
    assert collect_sorted_rows(peaks_df) == [
        ("A", 2020, 5, -10),
        ("A", 2021, 4, 0),
        ("B", 2021, 2, 0),
        (None, 2021, 2, 5),
    ]
    assert demand.compute_peak_loads(
        create_matches_df(spark, []), crowded=crowded
    ).isEmpty()


@pytest.mark.parametrize(
    "stations, days, crowded",
    [(1, 6, False), (6, 1, False), (1, 1, True)],
    ids=["busy station", "busy day", "both"],
)
def test_adds_extra_shuffle_only_for_skewed_station_day(
    spark, tmp_path, everything_is_large, stations, days, crowded
):
    # Distribute 60 synthetic calls round-robin across the stations and days.
    times = [f"2020-03-0{1 + i % days}T10:00:0{i % 7} Z" for i in range(60)]
    calls = [
        call_row(f"F{i}", 0.0, float(i % stations), time)
        for i, time in enumerate(times)
    ]
    city_map = [map_row(f"S{i}", 0.0, float(i)) for i in range(6)]
    data_dir = write_tables(
        tmp_path,
        {**generate_edge_case_tables(), "call_log": calls, "city_map": city_map},
    )
    peaks_df = reports.station_peak_load(spark, data_dir)
    assert is_partitioned_by_second(peaks_df) == crowded
    assert_same_rows(
        peaks_df, run_sql(data_dir, sql.load_statement("station_peak_load"))
    )


def test_shuffle_partition_count_scales_with_input_size(spark, monkeypatch):
    def generate_matches(num_rows):
        columns = (
            "string(id % 3) AS station_name",
            "1970 AS call_year",
            "timestamp_seconds(id) AS call_time",
        )
        return spark.range(num_rows).selectExpr(*columns)

    monkeypatch.setattr(
        skew, "SOURCE_BYTES_PER_TASK", input_bytes(generate_matches(100))
    )
    for num_rows, expected_partitions in ((1000, 20), (5000, 100)):
        plan = get_physical_plan(
            demand.compute_peak_loads(generate_matches(num_rows), crowded=False),
            "simple",
        )
        assert re.findall(r"hashpartitioning\([^)]*day#\w+, (\d+)\)", plan) == [
            str(expected_partitions)
        ]
