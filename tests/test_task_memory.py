"""Tests that matching and the rollup scale to larger inputs by adding tasks, with no in-memory incident table per task."""

import re

import pytest
from pyspark.sql import functions as F

from geodemand.operators import demand, skew
from geodemand.storage import input_bytes, materialize
from tests.compare import (
    largest_partition_share,
    get_physical_plan,
    collect_sorted_rows,
)


def create_skewed_pairs(spark, num_rows):
    """Create incidents with up to three rows each, in one or more groups, plus the key `hot` on 10% of the rows."""
    pairs_df = spark.range(0, num_rows, numPartitions=4).selectExpr(
        "if(id % 10 = 0, 'hot', md5(string(id div 3))) AS incident_number",
        "int(2020 + id div 50 % 2) AS call_year",
        "string(id div 7 % 3) AS station_name",
        "string(id div 11 % 4) AS call_type",
        "1D AS distance_km",
    )
    return materialize(pairs_df, "pairs")


def get_closest_pairs(pairs_df, hot_keys=()):
    return skew.filter_to_group_minimum(
        pairs_df, "incident_number", "distance_km", hot_keys
    )


@pytest.fixture
def pairs(spark, monkeypatch):
    """A skewed DataFrame, with the per-task byte target lowered so that it spans six tasks."""
    df = create_skewed_pairs(spark, 6000)
    monkeypatch.setattr(skew, "SOURCE_BYTES_PER_TASK", input_bytes(df) // 6)
    return df


def test_partition_size_stays_bounded_as_input_grows(spark, pairs):
    input_dfs = [
        df.filter("incident_number <> 'hot'")
        for df in (pairs, create_skewed_pairs(spark, 30_000))
    ]
    small_max_rows, large_max_rows = (
        largest_partition_share(get_closest_pairs(df)) * df.count() for df in input_dfs
    )
    assert large_max_rows < 1.5 * small_max_rows


def test_small_or_unknown_size_sources_are_not_repartitioned(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id long"
    )
    for df in (spark.range(5), unknown_size_df):
        assert "Exchange" not in get_physical_plan(
            skew.repartition_for_window(df, ["id"])
        )


def test_rollup_adds_no_aggregate_sort_or_shuffle_by_incident(pairs):
    plan = get_physical_plan(
        demand.build_demand_cube(get_closest_pairs(pairs)), "simple"
    )
    assert not re.search(r"Aggregate\(keys?=\[[^\]]*incident_number", plan)
    assert (
        plan.count("Sort [incident_number")
        == plan.count("hashpartitioning(incident_number")
        == 1
    )


@pytest.mark.parametrize(
    "hot", [None, [], ["hot", "absent"]], ids=["sampled", "none", "given"]
)
def test_rollup_matches_builtin_cube(pairs, everything_is_large, hot):
    expected_df = pairs.cube("call_year", "station_name", "call_type").agg(
        F.count("*"), F.count_distinct("incident_number")
    )
    actual_df = demand.build_demand_cube(get_closest_pairs(pairs, hot or ()), hot)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert ("_salt" in get_physical_plan(actual_df)) == (hot != [])
