"""Read and write tables as CSV with a header, using options that round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geodemand.operators import skew
from geodemand.operators.columns import missing_to_null
from geodemand.sources.joined_files import concatenate_part_files
from geodemand.sources.record_pieces import split_at_record_boundaries
from geodemand.sources.replacing import is_plain_file, replacing
from geodemand.storage import input_bytes

# Values may contain line breaks, which makes the files non-splittable, so cap their size instead.
ROWS_PER_FILE = 1_000_000

# Escape quotes by doubling them. No other character is escaped, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, target: str, single_file: bool = False) -> None:
    """Write a DataFrame as CSV to the directory `target`, replacing any existing output (see `replacing`).

    Every file has a header, and missing values are written as empty fields. With `single_file`, `target` is one
    file, for export to other tools. Rows are still written in parallel as part files and then concatenated
    (see `concatenate_part_files`), which temporarily doubles the storage used.
    """
    output_df = missing_to_null(df)
    with replacing(df.sparkSession, target, single_file) as staging_dir:
        if single_file:
            _write_parts(output_df.limit(0), f"{staging_dir}/header")
            _write_parts(output_df, f"{staging_dir}/rows", header=False)
            concatenate_part_files(
                df.sparkSession,
                [f"{staging_dir}/header", f"{staging_dir}/rows"],
                f"{staging_dir}/part-all.csv",
            )
        else:
            _write_parts(output_df, staging_dir)


def read_csv(spark: SparkSession, target: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`. The job fails if a header or value does not match `schema`."""
    reader, path = _strict_reader(spark, target)
    return reader.option("enforceSchema", False).schema(schema).csv(path)


def read_csv_as_text(spark: SparkSession, target: str) -> DataFrame:
    """Read well-formed CSV as string columns, taking column names from the header."""
    reader, path = _strict_reader(spark, target)
    return reader.csv(path)


def read_any_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed CSV with an unknown schema, taking names from the header and inferring types in an extra pass."""
    return spark.read.options(**_CSV_OPTIONS, inferSchema=True).csv(path)


def _write_parts(df: DataFrame, output_dir: str, header: bool = True) -> None:
    df.write.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        output_dir, header=header
    )


def _strict_reader(spark: SparkSession, target: str) -> tuple[DataFrameReader, str]:
    """Return a FAILFAST reader and the path to load with it.

    A single file may be large or use different line endings, and is read in splits where possible. Spark cannot
    split a file with multiline values, so a large one is first rewritten as smaller chunks.
    """
    reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST")
    if not is_plain_file(spark, target):
        return reader.options(multiLine=True, lineSep="\n"), target
    lines_df = spark.read.text(target)
    if lines_df.filter(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty():
        return reader, target
    carriage_return = (
        "\r"
        if spark.read.text(target, lineSep="\n").first().value.endswith("\r")
        else ""
    )
    reader = reader.options(multiLine=True, lineSep=f"{carriage_return}\n")
    if input_bytes(lines_df) <= skew.ONE_TASK_BYTES:
        return reader, target
    header = ",".join(
        '"' + name.replace('"', '""') + '"' for name in reader.csv(target).columns
    )
    return reader.option("recursiveFileLookup", True), split_at_record_boundaries(
        spark, target, header + carriage_return
    )
