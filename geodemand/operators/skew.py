"""Partitioning and join helpers that keep tasks balanced, even when keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geodemand.storage import estimated_bytes, input_bytes

HOT_KEY_ROWS = 50_000
ONE_TASK_BYTES = 8 << 20
# Rows take about ten times their on-disk size in memory while a task sorts or groups them.
SOURCE_BYTES_PER_TASK = 8 << 20
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 10 << 20

_SAMPLED_ROWS_PER_HOT_KEY = 50
_MAX_HOT_KEYS = 10_000
_SALTS_PER_CORE = 4
_SMALL_INPUT_BYTES = 512 << 10
_TEXT_BYTES_PER_STORED_BYTE = 10
_MAX_IN_LIST_VALUES = 1_000
_MAX_TASKS = 100_000
# The value Spark reports for a source of unknown size.
_UNKNOWN_BYTES = (1 << 63) - 1


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the most frequent values of `key` with about `HOT_KEY_ROWS` rows or more, estimated from a sample.

    Hot keys only affect partitioning: missing one slows down a task but does not change any result.
    Inputs small enough for a single task are not scanned.
    """
    if input_bytes(df) <= ONE_TASK_BYTES:
        return []
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    key_counts = df.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    hot_keys = key_counts.filter(F.col("count") >= fraction * HOT_KEY_ROWS).orderBy(
        F.desc("count")
    )
    return [row[key] for row in hot_keys.take(_MAX_HOT_KEYS)]


def has_hot_key(df: DataFrame, select_keys: Callable[[DataFrame], DataFrame]) -> bool:
    """Check for a hot key, as in `find_hot_keys`. `select_keys` derives the key columns from the sample only."""
    if input_bytes(df) <= ONE_TASK_BYTES:
        return False
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    sample = select_keys(df.sample(fraction, seed=0))
    return (
        not sample.groupBy(*sample.columns)
        .count()
        .filter(F.col("count") >= fraction * HOT_KEY_ROWS)
        .isEmpty()
    )


def filter_to_group_minimum(
    df: DataFrame, key: str, value_col: str, hot: Sequence = (), per: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows with the minimum `value_col` in each `key` and `per` group, including ties and duplicates.

    Rows are shuffled once (see `repartition_for_window`). The few minima of the `hot` keys are computed in a scan
    of only those keys and broadcast, so that a hot key's rows do not have to be shuffled to a single task.
    """
    group_keys = [key, *per]
    minimum = F.col(value_col)
    if hot:
        hot_minima = (
            df.filter(F.col(key).isin(*hot))
            .groupBy(*group_keys)
            .agg(F.min(value_col).alias("_minimum"))
        )
        df = df.join(F.broadcast(hot_minima), group_keys, "left").select(
            *df.columns, "_minimum"
        )
        df = df.withColumn(
            "_salt", F.when(F.isnotnull("_minimum"), F.spark_partition_id())
        )
        group_keys = [*group_keys, "_salt"]
        minimum = F.coalesce("_minimum", value_col)
    with_minimum = repartition_for_window(df, group_keys).withColumn(
        "_minimum", F.min(minimum).over(Window.partitionBy(*group_keys))
    )
    return with_minimum.filter(F.col(value_col) == F.col("_minimum")).drop(
        "_minimum", "_salt"
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Return the top `count` rows per key, with a 1-based `place`. Spark applies a group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: str | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` with a materialized `lookup` table that has few rows per key.

    The lookup table is broadcast if it is small enough; otherwise hot keys are salted. If `sizes` names a
    lookup column with each key's row count, hot keys are read from it. If not, they are found by scanning `df`.
    """
    size_bytes = estimated_bytes(lookup)
    # Small compressed files can hold many rows, so also check the row count of all but the smallest tables.
    if size_bytes <= BROADCAST_BYTES and (
        size_bytes <= _SMALL_INPUT_BYTES or _is_within_broadcast_row_limit(lookup)
    ):
        return df.join(F.broadcast(lookup), list(keys), how)
    key_hash = F.xxhash64(*keys)
    hot_hashes = (
        _largest_keys(lookup, key_hash, sizes)
        if sizes
        else find_hot_keys(df.withColumn("_hash", key_hash), "_hash")
    )
    if not hot_hashes:
        return df.join(lookup, list(keys), how)
    num_salts = F.when(
        key_hash.isin(*hot_hashes), _SALTS_PER_CORE * core_count(df)
    ).otherwise(1)
    salted = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def core_count(df: DataFrame) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def task_count(df: DataFrame) -> int:
    """Return the task count for a large stage: the session's shuffle partitions or its cores, whichever is greater."""
    return max(
        core_count(df), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin before compute-heavy work, for which Spark's size-based planning uses too few tasks."""
    return df.repartition(task_count(df))


def repartition_for_window(
    df: DataFrame, keys: Sequence[str], headroom: int = 1
) -> DataFrame:
    """Repartition by `keys` ahead of a window, so that a larger input gets more partitions rather than larger ones.

    Spark never exceeds the session's shuffle partitions, and coalesces them by compressed size, which is a poor
    predictor of memory use. Inputs that are small or of unknown size are returned unchanged.
    `headroom` multiplies the partition count, for keys whose large groups fill partitions unevenly.
    """
    size_bytes = input_bytes(df)
    num_partitions = min(
        math.ceil(headroom * size_bytes / SOURCE_BYTES_PER_TASK), _MAX_TASKS
    )
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > core_count(df) and size_bytes < _UNKNOWN_BYTES
        else df
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` to check that it is within the broadcast row and size limits. Size is measured as JSON text."""
    row_count, text_bytes = df.agg(
        F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return (
        row_count <= BROADCAST_ROWS
        and (text_bytes or 0) <= _TEXT_BYTES_PER_STORED_BYTE * BROADCAST_BYTES
    )


def build_pushdown_filter(values_df: DataFrame) -> Column:
    """Build a predicate for Parquet pushdown that keeps at least the values in a single-column DataFrame."""
    values = [value for (value,) in values_df.distinct().take(_MAX_IN_LIST_VALUES + 1)]
    return (
        F.col(*values_df.columns).isin(values)
        if len(values) <= _MAX_IN_LIST_VALUES
        else F.lit(True)
    )


def _largest_keys(df: DataFrame, key: Column, sizes: str) -> list:
    hot_keys = df.filter(F.col(sizes) >= HOT_KEY_ROWS).orderBy(F.desc(sizes))
    return [value for (value,) in hot_keys.select(key).take(_MAX_HOT_KEYS)]


def _is_within_broadcast_row_limit(df: DataFrame) -> bool:
    return df.count() <= BROADCAST_ROWS
