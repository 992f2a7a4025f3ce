import csv
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from geodemand import storage
from geodemand.operators import matching
from geodemand.operators.columns import MissingColumnError
from geodemand.plans import staging
from geodemand.sources.csv_tables import write_csv
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.unreadable import unreadable


@pytest.fixture
def run(spark, tmp_path):
    def run_for_station(station, force):
        matches_df = storage.create_small_table(
            spark, [("007", station, " Aid ", 1, 2020)] * 2, matching.MATCH_SCHEMA
        )
        return staging.run_stages(spark, str(tmp_path), lambda: matches_df, force)

    return run_for_station


def get_stage_path(stage):
    return Path(stage.path)


def files_of(stage):
    return {
        path.name: path.stat().st_mtime_ns for path in get_stage_path(stage).iterdir()
    }


def test_unforced_run_does_not_recompute_or_rewrite_stages(spark, tmp_path, run):
    original_mtimes = list(map(files_of, run("old", force=False)))
    rerun_stages = staging.run_stages(
        spark, str(tmp_path), lambda: pytest.fail("matched again"), force=False
    )
    assert list(map(files_of, rerun_stages)) == original_mtimes
    assert (
        collect_sorted_rows(rerun_stages.matches.table)
        == [("007", "old", " Aid ", 1, 2020)] * 2
    )


def read_stations_with_spark_csv(spark, stages):
    return [
        collect_sorted_rows(
            spark.read.csv(stage.path, header=True).select("station_name")
        )
        for stage in stages
    ]


def test_forced_run_overwrites_existing_stages(spark, run):
    run("old", force=False)
    stages = run("new", force=True)
    assert collect_sorted_rows(stages.summary()) == [
        ("counts", "new", False, 1, 2),
        ("matches", "new", False, 2, 2),
    ]
    assert read_stations_with_spark_csv(spark, stages) == [[("new",)] * 2, [("new",)]]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("call_type", [' Aid, "urgent" ', "two\nlines"])
def test_external_matches_file_is_reused_unmodified(
    spark, tmp_path, line_end, call_type
):
    matches_path = tmp_path / "matches.csv"
    with matches_path.open("w", newline="") as file:
        rows = [
            ("Year", "IncidentNumber", "Station_Name", "Type", "Month"),
            *[(2020, "007", "01", call_type, 3)] * 2,
        ]
        csv.writer(file, lineterminator=line_end).writerows(rows)
    original_mtime = matches_path.stat().st_mtime_ns
    stages = staging.run_stages(
        spark,
        str(tmp_path),
        pytest.fail,
        force=False,
        single_files=True,
        keep_year=False,
    )
    assert (
        collect_sorted_rows(stages.matches.table)
        == [("007", "01", call_type, 3, 2020)] * 2
    )
    assert matches_path.stat().st_mtime_ns == original_mtime
    with (tmp_path / "counts.csv").open(newline="") as file:
        header = ["call_month", "call_type", "station_name", "occurrences"]
        assert list(csv.reader(file)) == [header, ["3", call_type, "01", "2"]]


def test_external_stage_with_missing_column_raises_with_column_name(spark, tmp_path):
    (tmp_path / "matches.csv").write_text("IncidentNumber,Type,Month,Year\n")
    with pytest.raises(MissingColumnError, match="lacks station_name"):
        staging.run_stages(spark, str(tmp_path), pytest.fail, force=False)


def test_restart_rebuilds_only_failed_stage(spark, run, monkeypatch):
    count_by_month = matching.count_by_month

    def count_and_fail(matches_df):
        return count_by_month(matches_df).withColumn(
            "occurrences", F.raise_error("lost").cast("bigint")
        )

    with monkeypatch.context() as patch, pytest.raises(PySparkException, match="lost"):
        patch.setattr(matching, "count_by_month", count_and_fail)
        run("first", force=True)
    stages = run("second", force=False)
    assert collect_sorted_rows(stages.summary()) == [
        ("counts", "first", False, 1, 2),
        ("matches", "first", True, 2, 2),
    ]
    assert read_stations_with_spark_csv(spark, stages) == [
        [("first",)] * 2,
        [("first",)],
    ]


# Synthetic matches with a duplicate row, an incident matched to two stations, and nulls in every column.
EDGE_CASE_MATCHES = [
    *[("1", "A", "Aid", 1, 2020)] * 2,
    ("1", "B", "two\nlines", 1, 2020),
    (None, "A", None, None, None),
    ("2", "", "Aid", 1, 2020),
    ("", None, "Aid", 2, 2020),
]


def save_matches(spark, output_dir, rows):
    write_csv(
        storage.create_small_table(spark, rows, matching.MATCH_SCHEMA),
        f"{output_dir}/matches.csv",
    )


@pytest.mark.parametrize(
    "rows, stations",
    [(EDGE_CASE_MATCHES, [("A", 2, 3), ("B", 1, 1), (None, 2, 2)]), ([], [])],
    ids=["odd", "empty"],
)
def test_restart_summary_does_not_rescan_matches(
    spark, odd_city, tmp_path, rows, stations
):
    def expected_summary(counts_reused):
        counts_summary = [
            ("counts", name, counts_reused, num_groups, num_calls)
            for name, num_groups, num_calls in stations
        ]
        return counts_summary + [
            ("matches", name, True, num_calls, num_calls)
            for name, _, num_calls in stations
        ]

    save_matches(spark, tmp_path, rows)
    summary_df = staging.resume_stages(spark, odd_city, str(tmp_path))
    with unreadable(tmp_path / "matches.csv"):
        assert collect_sorted_rows(summary_df) == expected_summary(counts_reused=False)
    assert collect_sorted_rows(
        staging.resume_stages(spark, odd_city, str(tmp_path))
    ) == expected_summary(counts_reused=True)


def test_restart_summary_exposes_duplicated_count_rows(
    spark, odd_city, tmp_path, monkeypatch
):
    save_matches(spark, tmp_path, EDGE_CASE_MATCHES)
    monkeypatch.setattr(
        "geodemand.sources.stages.write_csv",
        lambda df, *args: write_csv(df.union(df), *args),
    )
    summary_df = staging.resume_stages(spark, odd_city, str(tmp_path))
    assert collect_sorted_rows(summary_df.groupBy("stage").sum("calls")) == [
        ("counts", 12),
        ("matches", 6),
    ]


def test_stale_counts_are_not_reused(run):
    os.utime(get_stage_path(run("old", force=True).counts) / "_SUCCESS", (1, 1))
    assert [stage.reused for stage in run("new", force=False)] == [True, False]


def test_stages_remain_queryable_under_custom_view_names(spark, odd_city):
    view_names = staging.StageNames("paired", "tallied")
    result_df = staging.sql_over_stages(
        spark, odd_city, question="SELECT count(*) FROM paired", names=view_names
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        spark.sql("SELECT sum(occurrences) FROM tallied")
    )


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    (path,) = storage.materialize(
        spark.range(0, 5, numPartitions=1), "numbers"
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_context_removes_only_its_own_tables(spark):
    def create_scratch_file():
        (path,) = storage.materialize(
            spark.range(0, 5, numPartitions=1), "numbers"
        ).inputFiles()
        return Path(path.removeprefix("file://"))

    outer_file = create_scratch_file()
    with storage.short_lived_scratch(spark):
        inner_file = create_scratch_file()
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()


def test_cluster_without_checkpoint_dir_raises():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(
            SimpleNamespace(conf={}, sparkContext=stub_context), "table"
        )


def test_only_small_results_are_collected_to_driver(spark):
    small_df, large_df = (
        storage.collect_or_materialize(spark.range(count), "numbers", small_rows=3)
        for count in (3, 4)
    )
    assert "LocalTableScan" in get_physical_plan(
        small_df
    ) and "Scan parquet" in get_physical_plan(large_df)
    assert (small_df.count(), large_df.count()) == (3, 4)


def test_large_materialized_table_is_computed_once(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    assert (
        storage.collect_or_materialize(
            spark.range(20_000).mapInArrow(count_rows, "id long"), "numbers"
        ).count()
        == rows_computed.value
    )
