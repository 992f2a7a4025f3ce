"""Test that every job with a reference SQL query returns exactly the same rows as that query."""

import pytest

from geodemand.__main__ import get_jobs
from geodemand.plans import sql
from tests.compare import assert_same_rows, get_physical_plan, run_sql

JOBS_WITH_LARGE_TABLE_PATHS = [
    "demand_rollup",
    "dropped_station_impact",
    "encode_categoricals",
    "hotspot_regions",
    "merge_feed_into_log",
    "nearby_recent_calls",
    "reconcile_calls_and_matches",
    "recover_coordinates",
    "refresh_stages_from_feed",
    "repeat_call_episodes",
    "repeated_incident_audit",
    "station_distance_stats",
    "station_reach",
]


def assert_job_matches_sql(spark, job, data_dir):
    result_df = get_jobs()[job](spark, data_dir)
    plan = get_physical_plan(result_df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert_same_rows(result_df, run_sql(data_dir, sql.load_statement(job)))


@pytest.mark.parametrize("city", ["odd_city", "tiny_city"])
@pytest.mark.parametrize("job", sql.list_sql_jobs())
def test_job_matches_reference_sql(spark, request, job, city):
    assert_job_matches_sql(spark, job, request.getfixturevalue(city))


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize("job", JOBS_WITH_LARGE_TABLE_PATHS)
def test_salted_shuffles_do_not_change_results(spark, odd_city, job):
    assert_job_matches_sql(spark, job, odd_city)
