import csv
import math
import random
import re

import pytest

from geodemand.operators.columns import MissingColumnError
from geodemand.sources import call_files
from geodemand.sources.csv_tables import read_any_csv, read_csv, write_csv
from geodemand.sources.line_tables import unpack_lines
from geodemand.sources.map_file import read_city_map
from geodemand.sources.strict_csv import split_files, split_lines
from geodemand.storage import create_small_table
from tests.compare import sort_rows, collect_sorted_rows

THREE_FIELDS_PATTERN = re.compile(",".join(['("([^"]|"")*"|[^",]*)'] * 3))


def random_csv_text(rng, alphabet, max_tokens):
    """Generate random text from an alphabet in which CSV special characters are frequent."""
    return "".join(rng.choices(alphabet, k=rng.randrange(max_tokens)))


def test_records_require_valid_quoting_and_field_count(spark):
    rng = random.Random(2)
    alphabet = ['"', '""', ",", ",", "a", " ", "\\", "é", "\ufeff", "\0", "#", "NA"]
    lines = [random_csv_text(rng, alphabet, 9) for _ in range(20_000)]
    lines.append(f'a,"{"long, " * 400_000}",c')

    def get_expected_row(line):
        if THREE_FIELDS_PATTERN.fullmatch(line):
            return (
                "record",
                None,
                *(field or None for field in next(csv.reader([line]))),
            )
        return "malformed" if line else "empty", line, None, None, None

    csv.field_size_limit(len(lines[-1]))
    lines_df = create_small_table(
        spark, [(line, False) for line in lines], "line string, is_header boolean"
    )
    assert collect_sorted_rows(split_lines(lines_df, ["a", "b", "c"])) == sort_rows(
        map(get_expected_row, lines)
    )


def test_first_line_is_header_regardless_of_file_splits_and_batches(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    for file_index, first_line in enumerate(["x,y", "x,y", "", "one"]):
        (tmp_path / f"{file_index}.csv").write_text(
            f"{first_line}\r\n" + "x,y\r\n" * 60
        )
    for split_bytes in ("100", "100000"):
        settings({"spark.sql.files.maxPartitionBytes": split_bytes})
        kind_counts_df = (
            split_files(spark.read.text(str(tmp_path)), ["a", "b"])
            .groupBy("kind")
            .count()
        )
        assert collect_sorted_rows(kind_counts_df) == [("header", 4), ("record", 240)]


def test_invalid_utf8_does_not_fail_read(spark, tmp_path):
    (tmp_path / "latin.csv").write_bytes(b"a,b\ncaf\xe9,1\n\xff\n")
    parsed_df = split_files(spark.read.text(str(tmp_path)), ["a", "b"]).select(
        "kind", "b"
    )
    assert collect_sorted_rows(parsed_df) == [
        ("header", "b"),
        ("malformed", None),
        ("record", "1"),
    ]


def test_unpack_lines_splits_long_files_into_chunks_with_header(spark, tmp_path):
    lines = [(5, line_no, f"line {line_no}") for line_no in range(7, 0, -1)]
    unpack_lines(
        create_small_table(
            spark, lines, "file_id bigint, line_no bigint, line_text string"
        ),
        str(tmp_path),
        3,
    )
    chunks = [
        path.read_text().replace("line ", "").split()
        for path in sorted(tmp_path.glob("file_id=5/*/part-*"))
    ]
    assert chunks == [["1", "2"], ["1", "3", "4", "5"], ["1", "6", "7"]]


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path, single_file):
    rng = random.Random(3)
    schema = "a string, b double, c string"
    alphabet = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "0",
        "#",
        "'",
        "é",
        "\ufeff",
        "\u2028",
        "\0",
        "null",
    ]
    numbers = [rng.gauss() * 10 ** rng.randint(-30, 30) for _ in range(20_000)]
    rows = [
        (random_csv_text(rng, alphabet, 5), number, random_csv_text(rng, alphabet, 5))
        for number in [*numbers, None]
    ]
    rows += [
        ("x,\n" * 50_000, 5e-324, None),
        (None, None, None),
        ("", math.nan, ""),
        ("", math.inf, ""),
    ]
    write_csv(
        create_small_table(spark, rows, schema), f"{tmp_path}/table.csv", single_file
    )
    expected = [
        (a or None, b if b and math.isfinite(b) else None, c or None)
        for a, b, c in rows
    ]
    assert collect_sorted_rows(
        read_csv(spark, f"{tmp_path}/table.csv", schema)
    ) == sort_rows(expected)


def test_write_csv_overwrites_output_and_writes_header_to_every_file(spark, tmp_path):
    df = spark.range(0, 9, numPartitions=3).selectExpr("id", "'' AS note")
    output_path = tmp_path / "numbers.csv"
    write_csv(df, str(output_path))
    assert [
        path.read_text().split()[0] for path in sorted(output_path.glob("part-*"))
    ] == ["id,note"] * 3
    write_csv(df.filter("id IN (1, 8)"), str(output_path), single_file=True)
    assert sorted(output_path.read_text().split()) == ["1,", "8,", "id,note"]
    assert collect_sorted_rows(read_csv(spark, str(output_path), df.schema)) == [
        (1, None),
        (8, None),
    ]


def test_read_any_csv_infers_schema(spark, tmp_path):
    (tmp_path / "calls.csv").write_text(
        'Type,Latitude,Report Location\n"Say ""Aid""",47.5,"(47.5, -122.3)"\n'
    )
    df = read_any_csv(spark, str(tmp_path))
    assert df.dtypes == [
        ("Type", "string"),
        ("Latitude", "double"),
        ("Report Location", "string"),
    ]
    assert collect_sorted_rows(df) == [('Say "Aid"', 47.5, "(47.5, -122.3)")]


def test_read_city_map_accepts_extra_columns_and_byte_order_mark(spark, tmp_path):
    header = "\ufeffLongitude,Zip.Code, Common Name ,City Feature,Latitude"
    (tmp_path / "map.csv").write_text(f"{header}\n2,01,007,Parks,x\n")
    city_map_df = read_city_map(spark, str(tmp_path))
    assert city_map_df.columns == [
        "longitude",
        "zip.code",
        "common_name",
        "city_feature",
        "latitude",
    ]
    assert collect_sorted_rows(city_map_df) == [(2.0, "01", "007", "Parks", None)]


def test_read_city_map_raises_error_naming_missing_column(spark, tmp_path):
    (tmp_path / "map.csv").write_text("City Feature,Common Name,Longitude\n")
    with pytest.raises(MissingColumnError, match="lacks latitude"):
        read_city_map(spark, str(tmp_path))


def test_read_city_map_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "City Feature,Common Name,Latitude,Longitude\nParks,A,1,2\n"
    )
    (tmp_path / "b.csv").write_text(
        "City Feature,Common Name,Longitude,Latitude\nParks,B,2,1\n"
    )
    with pytest.raises(ValueError, match="headers differ"):
        read_city_map(spark, str(tmp_path))


def test_require_call_columns_raises_error_naming_missing_column(spark, tmp_path):
    (tmp_path / "cut_header.csv").write_text("Address,Ty\na,b\na,b,c,1,2,f,g\n")
    call_files.require_call_columns(call_files.read_call_lines(spark, str(tmp_path)))
    (tmp_path / "calls.csv").write_text(
        "Address,Type,Datetime,Longitude,ReportLocation,IncidentNumber\na,b,c,2,f,g\n"
    )
    with pytest.raises(MissingColumnError, match="lacks latitude;"):
        call_files.require_call_columns(
            call_files.read_call_lines(spark, str(tmp_path))
        )
