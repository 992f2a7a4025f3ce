"""Small test corpora. All texts, insults and addresses in these tests are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.storage import create_small_table

# Names that the operators use for output or temporary columns, plus one that requires quoting.
COLLIDING_COLUMN_NAMES = (
    "score",
    "version",
    "count",
    "length",
    "row",
    "label",
    "_id",
    "_version",
    "_record",
    "_rest",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "two words",
    "  It's 25°C,  ISN'T it?!\r\n\r\n\tyes . .. aaaaaaa ===== \n",
    "no break   wide　 space  next\u0085 \x1c file \x00 nul",
    "İSTANBUL. ΟΔΟΣ, Straße; é. ́ क़. Привет, мир! 你好。 👩‍🚒 \U0010ffff",
    "a<|endoftext|>b \n\n <|endoftext|><|startoftext|> <|ENDOFTEXT|>.",
]


def generate_prose(
    num_words: int, seed: int, syllables: str = "ka lo mi ne su ra ti po"
) -> str:
    """Generate synthetic sentences and paragraphs with the given number of words."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=num_words)
    return "".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) + sep
        for sep in separators
    ).strip()


def make_edge_case_rows(
    long_doc_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, and duplicate, null and extreme IDs."""
    duplicate_row = (20, generate_prose(40, 1))
    edge_id_rows = [
        (21, generate_prose(30, 2)),
        (21, generate_prose(30, 3)),
        (None, generate_prose(30, 4)),
        (-(2**63), "least"),
        (2**63 - 1, "most"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (19, generate_prose(long_doc_words, 0)),
        duplicate_row,
        duplicate_row,
        *edge_id_rows,
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame from `rows`, adding the `COLLIDING_COLUMN_NAMES` columns."""
    return create_small_table(spark, rows, schema).withColumns(
        {name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES}
    )


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_corpus_sql(statement: str, **tables: DataFrame) -> pa.Table:
    """Run a SQL statement in DuckDB against the given Spark DataFrames."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).to_arrow_table()
