import re

import pytest
from pyspark.sql import functions as F

from geodemand.operators import cleaning, skew
from geodemand.operators.grids import cross_join_members
from geodemand.operators.matching import MATCH_COLUMNS, count_by_month, match_calls
from geodemand.operators.site_index import SiteIndex
from geodemand.plans.inputs import InputTables
from geodemand.sources.tables import CALL_SCHEMA, MAP_SCHEMA
from geodemand.storage import create_small_table
from tests.compare import (
    sort_rows,
    largest_partition_share,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.odd_city import call_row, map_row

STATIONS = [map_row("A", 0.0, 0.0), map_row("B", 0.0, 2.0), map_row("C", 10.0, 10.0)]
CALLS = [
    call_row("I1", 0.0, 0.1, "2014-01-05T00:00:00 Z"),
    call_row("I2", 0.0, 1.0, "2014-01-05T00:00:00 Z"),
    call_row("I3", 0.0, 0.2, "2015-01-05T00:00:00 Z", address=None),
    call_row("I4", 0.0, 0.3, "2015-02-05T00:00:00 Z", "Fire"),
    call_row("I4", 0.0, 1.9, "2015-03-05T00:00:00 Z", "Medic"),
    call_row("I5", 10.0, 10.0, "2015-01-05T00:00:00 Z"),
    call_row("I5", 10.0, 10.0, "2015-01-05T00:00:00 Z"),
    call_row("I6", 0.0, -0.4, "2015-01-05T00:00:00 Z"),
]


@pytest.fixture(scope="module")
def stations(spark):
    return SiteIndex(cleaning.stations(create_small_table(spark, STATIONS, MAP_SCHEMA)))


@pytest.fixture(scope="module")
def matches(spark, stations):
    return match_calls(create_small_table(spark, CALLS, CALL_SCHEMA), stations)


def test_matches_closest_call_per_incident_and_keeps_ties_and_duplicates(matches):
    pairs = [
        "".join(pair)
        for pair in collect_sorted_rows(
            matches.select("incident_number", "station_name")
        )
    ]
    assert pairs == ["I1A", "I2A", "I2B", "I3A", "I4B", "I5C", "I5C", "I6A"]


def test_breaks_ties_by_station_name_when_keep_ties_is_false(spark, stations):
    matches_df = match_calls(
        create_small_table(spark, CALLS[1:2], CALL_SCHEMA), stations, keep_ties=False
    )
    assert collect_sorted_rows(matches_df.select("station_name")) == [("A",)]


def test_monthly_counts_are_grouped_by_year(matches):
    counts = collect_sorted_rows(count_by_month(matches).drop("call_year"))
    assert counts == [(1, "Aid", "A", 2)] * 2 + [
        (1, "Aid", "B", 1),
        (1, "Aid", "C", 2),
        (3, "Medic", "B", 1),
    ]


def test_matching_scans_five_columns_once_and_shuffles_once_without_python_udfs(
    spark, tiny_city
):
    plan = get_physical_plan(
        InputTables(spark, tiny_city).matches().select(*MATCH_COLUMNS)
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert [
        columns.count(":") for columns in re.findall(r"ReadSchema: (.*)", plan)
    ] == [5]
    assert len([line for line in plan.splitlines() if "regexp_extract" in line]) == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_codegen_methods_stay_below_jit_size_limit(spark, settings, tiny_city):
    settings({"spark.sql.adaptive.enabled": "false"})
    generated_code = get_physical_plan(
        count_by_month(InputTables(spark, tiny_city).matches()), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


@pytest.fixture
def skewed(spark, settings, everything_is_large):
    """Return a DataFrame in which key 0 has half of the rows, most of them duplicates of its minimum value."""
    settings({"spark.sql.shuffle.partitions": "16"})
    return spark.range(0, 6000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "int(id % 6 = 0) AS value"
    )


def test_hot_key_duplicates_are_spread_across_partitions(skewed):
    assert skew.find_hot_keys(skewed, "key") == [0]
    baseline_df, balanced_df = (
        skew.filter_to_group_minimum(skewed, "key", "value", hot_keys)
        for hot_keys in ([], [0])
    )
    assert collect_sorted_rows(balanced_df) == collect_sorted_rows(baseline_df)
    assert (
        get_physical_plan(
            skew.filter_to_group_minimum(skewed, "key", "value", [0]), "simple"
        ).count("Range (")
        == 2
    )
    assert (
        largest_partition_share(balanced_df)
        < 0.15
        < 0.4
        < largest_partition_share(baseline_df)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_is_salted_when_lookup_is_too_large_to_broadcast(spark, skewed, how):
    df = skewed.withColumn("key", F.nullif("key", F.lit(1)))
    lookup_df = spark.range(0, 6000, 3).selectExpr("id AS key", "-id AS found")
    joined_df = skew.skew_aware_join(df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    assert largest_partition_share(joined_df) < 0.25


@pytest.mark.parametrize("inline_members", [100, 2])
def test_cross_join_pairs_every_row_with_every_distinct_member(spark, inline_members):
    members = [
        ('"quoted"\n', 0.1),
        ("\U0001f692", -1e-300),
        ("007", 1 / 3),
        ("007", 1 / 3),
        ("", 2.0),
        (None, None),
    ]
    grid_df = cross_join_members(
        spark.range(4),
        create_small_table(spark, members, "name string, value double"),
        inline_members,
    )
    assert collect_sorted_rows(grid_df) == sort_rows(
        (row, *member) for row in range(4) for member in set(members)
    )
