"""Tests that parallel reads and writes of a single CSV file produce the same rows as a single task would."""

import csv
import random

import pytest

from geodemand.sources import csv_tables, joined_files
from geodemand.sources.csv_tables import read_csv, read_csv_as_text, write_csv
from tests.compare import sort_rows, largest_partition_share, collect_sorted_rows

# Synthetic text with multi-byte characters and characters that require quoting.
SPECIAL_CHARS_NOTE = ' 007, "é"\n€ '


@pytest.fixture
def notes(spark):
    """A DataFrame with five partitions, of which the first and third are empty."""
    ids_df = spark.range(0, 100, numPartitions=5).filter("id div 20 NOT IN (0, 2)")
    return ids_df.selectExpr(
        "id", f"repeat('{SPECIAL_CHARS_NOTE}', int(id % 3) + 1) AS note"
    )


def assert_csv_matches_table(path, df):
    with path.open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [
            df.columns,
            *([str(value) for value in row] for row in df.collect()),
        ]


def test_single_file_write_does_not_coalesce_to_one_task(
    spark, tmp_path, notes, everything_is_large
):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "single-file")
    try:
        write_csv(notes, f"{tmp_path}/notes.csv", single_file=True)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, sorted(tracker.getJobIdsForGroup("single-file")))
    task_counts = [
        [tracker.getStageInfo(stage_id).numTasks for stage_id in job.stageIds]
        for job in jobs
    ]
    assert [5] in task_counts and min(task_counts[-1]) > 3
    assert_csv_matches_table(tmp_path / "notes.csv", notes)


def test_executors_concatenate_part_files_in_order_with_one_header(
    spark, tmp_path, notes, everything_is_large, monkeypatch
):
    monkeypatch.setattr(csv_tables, "ROWS_PER_FILE", 7)
    monkeypatch.setattr(
        joined_files,
        "_copy_in_turn",
        lambda *_: pytest.fail("copied by the application"),
    )
    target = tmp_path / "50% of é" / "notes.csv"
    write_csv(notes, str(target), single_file=True)
    assert_csv_matches_table(target, notes)
    assert list(target.parent.iterdir()) == [target]
    assert collect_sorted_rows(
        read_csv(spark, str(target), notes.schema)
    ) == collect_sorted_rows(notes)


def test_concatenates_part_files_on_hadoop_only_filesystem(
    spark, tmp_path, notes, everything_is_large
):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.joined.link./out", tmp_path.as_uri()
    )
    write_csv(notes, "viewfs://joined/out/notes.csv", single_file=True)
    assert_csv_matches_table(tmp_path / "notes.csv", notes)
    assert [path.name for path in tmp_path.iterdir()] == ["notes.csv"]


def test_writes_header_when_all_partitions_are_empty(
    tmp_path, notes, everything_is_large
):
    write_csv(notes.filter("id < 0"), f"{tmp_path}/notes.csv", single_file=True)
    assert (tmp_path / "notes.csv").read_text() == "id,note\n"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multiline_csv_in_parallel(
    spark, tmp_path, everything_is_large, settings, line_end
):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    # Synthetic text with frequent CSV special characters. One value is longer than three input splits.
    rng = random.Random(5)
    alphabet = ['"', ",", "\n", "\n\n", "é", " ", "a"]
    rows = [
        (str(n), *("".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in "ab"))
        for n in range(1500)
    ]
    rows[700] = ("700", "long,\n" * 600, "z")
    target = tmp_path / "notes.csv"
    with target.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([("id", "a", "b"), *rows])
        file.write("last,no,end")
    df = read_csv_as_text(spark, str(target))
    assert df.columns == ["id", "a", "b"] and collect_sorted_rows(df) == sort_rows(
        [*rows, ("last", "no", "end")]
    )
    assert largest_partition_share(df) < 0.1
    assert list(tmp_path.iterdir()) == [target]


def test_quote_in_unquoted_field_does_not_shift_split_boundaries(
    spark, tmp_path, everything_is_large, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "200"})
    # Synthetic fields, mapping the raw CSV text to its parsed value.
    rng = random.Random(6)
    parsed_by_raw = {
        '5" hose': '5" hose',
        '"two\nlines"': "two\nlines",
        "plain": "plain",
    }
    records = [rng.choices(list(parsed_by_raw), k=2) for _ in range(300)]
    (tmp_path / "notes.csv").write_text(
        '\na,"b\nc"\n' + "".join(f"{a},{b}\n" for a, b in records)
    )
    df = read_csv(spark, f"{tmp_path}/notes.csv", "a string, `b\nc` string")
    assert collect_sorted_rows(df) == sort_rows(
        (parsed_by_raw[a], parsed_by_raw[b]) for a, b in records
    )
    assert largest_partition_share(df) < 0.1
