"""Category indexing backed by a lookup table, for columns of any cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.operators.ranking import with_row_index
from geodemand.operators.skew import skew_aware_join
from geodemand.sources.replacing import write_parquet

_SCHEMA = "column_name string, level string, code int"


class CategoryIndexer:
    """Maps the distinct values of string columns to zero-based codes, in code point order.

    `StringIndexer` would hold all levels in one process and sort them by UTF-16 code unit.
    """

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def fit(
        cls, df: DataFrame, path: str, columns: Sequence[str] | None = None
    ) -> CategoryIndexer:
        """Index the levels of `columns` (all string columns by default) and write the codes to `path`."""
        columns = list(
            columns or [name for name, data_type in df.dtypes if data_type == "string"]
        )
        levels = df.unpivot([], columns, "column_name", "level").dropna().distinct()
        indexed, _ = with_row_index(levels, ["column_name", "level"], "position")
        offsets = indexed.groupBy("column_name").agg(F.min("position").alias("start"))
        code = F.expr("int(position - start) AS code")
        codes = indexed.join(F.broadcast(offsets), "column_name").select(
            "column_name", "level", code
        )
        write_parquet(codes, path)
        return cls.load(df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryIndexer:
        """Load the codes saved by `fit`."""
        return cls(spark.read.schema(_SCHEMA).parquet(path))

    def encode(self, df: DataFrame, code_columns: Mapping[str, str]) -> DataFrame:
        """Append a code column for each string column in `code_columns`. Null and unseen values get the next unused code."""
        unseen_codes = dict(self.table.groupBy("column_name").count().collect())
        for input_col, output_col in code_columns.items():
            codes = (
                self.table.filter(F.col("column_name") == input_col)
                .select("level", "code")
                .toDF(input_col, output_col)
            )
            code = F.coalesce(output_col, F.lit(unseen_codes.get(input_col, 0))).alias(
                output_col
            )
            df = skew_aware_join(df, codes, [input_col], "left").select(
                *df.columns, code
            )
        return df
