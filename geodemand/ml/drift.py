"""Feature drift between a model's training data and the data it scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodemand.storage import materialize

_DATASETS = ("log", "feed")
_PSEUDO_COUNT = 0.5


def compute_input_drift(
    log_df: DataFrame, feed_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each dataset's match count and smoothed share, and the `drift`, per `source_column` and `input_value`.

    `column_drift`, the sum over a column's values, is the population stability index (PSI). `unseen` flags values
    that appear only in the feed. The result is empty if either dataset is empty.
    """
    string_cols = [F.col(name).cast("string") for name in columns]
    combined = log_df.select(*string_cols, F.lit("log").alias("side")).union(
        feed_df.select(*string_cols, F.lit("feed"))
    )
    grouped = combined.unpivot(
        "side", list(columns), "source_column", "input_value"
    ).groupBy("source_column", "input_value")
    count_exprs = [
        F.count_if(F.col("side") == dataset).alias(f"{dataset}_matches")
        for dataset in _DATASETS
    ]
    counts = materialize(grouped.agg(*count_exprs), "inputs")

    total_exprs = [F.sum(f"{dataset}_matches").alias(dataset) for dataset in _DATASETS]
    totals = counts.groupBy("source_column").agg(
        F.count("*").alias("values"), *total_exprs
    )
    log_share, feed_share = (
        (F.col(f"{dataset}_matches") + _PSEUDO_COUNT)
        / (F.col(dataset) + _PSEUDO_COUNT * F.col("values"))
        for dataset in _DATASETS
    )
    value_drift = counts.join(
        F.broadcast(totals.filter("log > 0 AND feed > 0")), "source_column"
    ).select(
        *counts.columns,
        (F.col("log_matches") == 0).alias("unseen"),
        log_share.alias("log_share"),
        feed_share.alias("feed_share"),
        ((feed_share - log_share) * F.log(feed_share / log_share)).alias("drift"),
    )
    column_drift = value_drift.groupBy("source_column").agg(
        F.sum("drift").alias("column_drift")
    )
    return value_drift.join(F.broadcast(column_drift), "source_column")
