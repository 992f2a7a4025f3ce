"""Exact row indices and order statistics, without sorting a whole table or group in a single task."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geodemand.operators.skew import skew_aware_join
from geodemand.storage import materialize, collect_or_materialize, create_small_table

MAX_SORT_ROWS = 100_000


def with_row_index(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a 0-based row index ordered by the `order_by` columns. Return the indexed DataFrame and its row count.

    Each range partition is numbered by one task and offset by the sizes of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    sizes = sorted(partitioned.groupBy("_range").count().collect())
    *starts, row_count = itertools.accumulate((size for _, size in sizes), initial=0)
    offsets = create_small_table(
        df.sparkSession,
        zip((partition_id for partition_id, _ in sizes), starts),
        "_range int, _start bigint",
    )
    row_index = (
        F.col("_start")
        + F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
        - 1
    )
    return (
        partitioned.join(F.broadcast(offsets), "_range").select(
            *df.columns, row_index.alias(index_col)
        ),
        row_count,
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    target_ranks: DataFrame,
    buckets: Sequence[Column],
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Append to each row of `target_ranks` the `value_col` found at that `rank` within its group in `df`.

    `target_ranks` is a materialized table with the `keys`, a 1-based ascending `rank`, and the group size
    `group_rows`. `buckets` are progressively finer, order-preserving roundings of the value. While a group
    is too large to sort, a histogram over the next rounding narrows the search to the bucket that
    contains the rank. `df` is scanned once per step, so it should be cheap to read.
    """
    output_cols = [
        name for name in target_ranks.columns if name not in ("rank", "group_rows")
    ]
    group_keys = list(keys)
    for level, bucket in enumerate(buckets):
        if target_ranks.filter(F.col("group_rows") > max_sort_rows).isEmpty():
            break
        bucket_col = f"_bucket_{level}"
        df = df.withColumn(bucket_col, bucket)
        target_ranks = collect_or_materialize(
            _narrow_rank_search(df, group_keys, bucket_col, target_ranks), "ranks"
        )
        group_keys.append(bucket_col)
    return _narrow_rank_search(df, group_keys, value_col, target_ranks).select(
        *output_cols, value_col
    )


def _narrow_rank_search(
    df: DataFrame, keys: list[str], bucket_col: str, target_ranks: DataFrame
) -> DataFrame:
    """Find the bucket that contains each target rank, and make the rank relative to that bucket."""
    histogram = (
        skew_aware_join(df, target_ranks, keys, "left_semi")
        .groupBy(*keys, bucket_col)
        .agg(F.count("*").alias("group_rows"))
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    histogram = histogram.withColumn(
        "_before", F.sum("group_rows").over(window) - F.col("group_rows")
    )
    return (
        target_ranks.drop("group_rows")
        .join(histogram, keys)
        .withColumn("rank", F.col("rank") - F.col("_before"))
        .filter("rank BETWEEN 1 AND group_rows")
        .drop("_before")
    )
