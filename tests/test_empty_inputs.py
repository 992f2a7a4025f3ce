"""Test that jobs complete without errors when the input has no calls or no stations."""

import pytest

from geodemand.__main__ import get_jobs
from geodemand.plans import models, sql
from geodemand.sources.tables import read_table
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.odd_city import call_row, generate_edge_case_tables, write_tables

JOBS_WITHOUT_SQL = sorted(
    set(get_jobs())
    - set(sql.list_sql_jobs())
    - {"predict_requests", "continue_network_training", "relocate_stations"}
)


@pytest.fixture(scope="module")
def city_without_calls(tmp_path_factory):
    tables = {
        **generate_edge_case_tables(),
        "call_log": [],
        "call_lines": [],
        "call_feed": [],
    }
    return write_tables(tmp_path_factory.mktemp("no-calls"), tables)


@pytest.fixture(scope="module")
def city_without_stations(tmp_path_factory):
    tables = generate_edge_case_tables()
    tables.update(city_map=[], map_lines=tables["map_lines"][:1])
    return write_tables(tmp_path_factory.mktemp("no-stations"), tables)


@pytest.mark.parametrize(
    "job",
    [
        "scan_call_files",
        "station_reach",
        "stream_ingest_call_files",
        "stream_match_calls",
        "stream_station_load",
        "zero_filled_monthly_counts",
    ],
)
def test_job_matches_sql_without_calls(spark, city_without_calls, job):
    assert_same_rows(
        get_jobs()[job](spark, city_without_calls),
        run_sql(city_without_calls, sql.load_statement(job)),
    )


@pytest.mark.parametrize(
    "job",
    [
        "load_stations",
        "monthly_counts",
        "station_distance_matrix",
        "repeated_incident_audit",
        "hotspot_regions",
    ],
)
def test_job_matches_sql_without_stations(spark, city_without_stations, job):
    assert_same_rows(
        get_jobs()[job](spark, city_without_stations),
        run_sql(city_without_stations, sql.load_statement(job)),
    )


def test_predictions_are_null_without_counts(spark, city_without_calls):
    predictions_df = models.predict_requests(spark, city_without_calls)
    assert collect_sorted_rows(
        predictions_df.groupBy("known", "predicted").count()
    ) == [(False, None, 200)]


def test_network_weights_are_unchanged_without_counts(spark, city_without_calls):
    weights_df = models.continue_network_training(spark, city_without_calls)
    assert_same_rows(weights_df, read_table(spark, city_without_calls, "net_weights"))


def test_demand_model_trains_on_single_call(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {**generate_edge_case_tables(), "call_log": [call_row("F1", 0.0, -0.01)]},
    )
    (row,) = models.train_demand_model(spark, data_dir).collect()
    assert 0 <= row.predicted <= 1.01
