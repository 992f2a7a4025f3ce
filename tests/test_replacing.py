"""Tests that after a job overwrites its output, a plain Spark read of the target returns only the new rows."""

import pytest
from pyspark.errors import PySparkException

from geodemand.plans import audits, ingest, staging
from geodemand.sources.csv_tables import write_csv
from geodemand.sources.tables import CALL_COLUMNS
from tests.compare import run_query, collect_sorted_rows
from tests.odd_city import call_row, generate_edge_case_tables, write_tables


def read_with_spark_csv(spark, path):
    return spark.read.csv(str(path), header=True, escape='"', multiLine=True)


@pytest.fixture(scope="module")
def quiet_city(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("quiet"),
        {**generate_edge_case_tables(), "call_log": [call_row("F1", 0.0, -0.01)]},
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (ingest.export_calls_csv, "call_log.csv"),
        (staging.match_nearest_station, "matches.csv"),
        (staging.monthly_counts, "counts.csv"),
    ],
)
def test_rerun_overwrites_previous_output(
    spark, odd_city, quiet_city, tmp_path, job, name
):
    previous_count = job(spark, odd_city, str(tmp_path)).count()
    rerun_df = job(spark, quiet_city, str(tmp_path))
    saved_df = read_with_spark_csv(spark, tmp_path / name)
    assert saved_df.count() == rerun_df.count() < previous_count
    assert set(saved_df.columns) - {"call_year"} <= set(rerun_df.columns)


@pytest.mark.parametrize("single_file", [False, True])
def test_external_file_is_replaced_and_backed_up(spark, tmp_path, single_file):
    target = tmp_path / "numbers.csv"
    target.write_text("id\n99\n")
    write_csv(spark.range(0, 2, numPartitions=2), str(target), single_file)
    assert target.is_file() == single_file and collect_sorted_rows(
        read_with_spark_csv(spark, target)
    ) == [("0",), ("1",)]
    assert [
        backup.read_text()
        for backup in (tmp_path / "_replaced/numbers.csv").glob("[0-9]*")
    ] == ["id\n99\n"]


def test_failed_write_preserves_previous_output_and_removes_temp_files(spark, tmp_path):
    write_csv(spark.range(2), f"{tmp_path}/numbers.csv")
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        write_csv(
            spark.range(0, 9, numPartitions=1).selectExpr("1 div (id - 8) AS id"),
            f"{tmp_path}/numbers.csv",
        )
    assert collect_sorted_rows(
        read_with_spark_csv(spark, tmp_path / "numbers.csv")
    ) == [("0",), ("1",)]
    assert [path.name for path in tmp_path.iterdir()] == ["numbers.csv"]


def test_single_file_write_leaves_no_sidecar_files(spark, tmp_path):
    write_csv(spark.range(0), f"{tmp_path}/numbers.csv", single_file=True)
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("numbers.csv", "id\n")
    ]


def test_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_csv(spark.range(2), str(tmp_path))
    assert [path.read_text() for path in tmp_path.iterdir()] == ["keep"]


def test_malformed_lines_are_quarantined_with_source_file(spark, tmp_path):
    # Synthetic lines: a header, a valid record, a truncated line and an empty line.
    lines = [
        (7, line_no, text)
        for line_no, text in enumerate(["head", "a,b,c,1,2,f,g", 'a,"cut', ""], 1)
    ]
    city = write_tables(tmp_path, {"call_lines": lines})
    assert ingest.scan_call_files(spark, city, f"{tmp_path}/out").count() == 1
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/malformed_lines")
    ) == [(7, 'a,"cut')]


def test_validation_writes_clean_and_rejected_calls_with_all_columns(
    spark, odd_city, tmp_path
):
    audits.quarantine_rejected_calls(spark, odd_city, str(tmp_path))
    saved_df = spark.read.parquet(f"{tmp_path}/validated_calls")
    expected = run_query(
        odd_city,
        "SELECT (NOT is_clean)::VARCHAR, count(*) FROM logged_calls GROUP BY ALL ORDER BY ALL",
    )
    assert collect_sorted_rows(saved_df.groupBy("rejected").count()) == list(
        expected.itertuples(index=False, name=None)
    )
    assert len(expected) == 2 and set(CALL_COLUMNS) <= set(saved_df.columns)
