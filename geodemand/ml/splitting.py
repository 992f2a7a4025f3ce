"""Deterministic splits into named subsets. Unlike `randomSplit`, they do not depend on row order or partitioning."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodemand.operators.ranking import with_row_index

TRAIN, VALIDATION = "train", "validation"
DEFAULT_SPLIT_RATIOS = {TRAIN: 0.8, VALIDATION: 0.2}

_NUM_HASH_BUCKETS = 1 << 32


def split_exactly(
    df: DataFrame,
    keys: Sequence[str],
    ratios: Mapping[str, float] = DEFAULT_SPLIT_RATIOS,
    seed: int = 0,
) -> DataFrame:
    """Append `subset`, with subset sizes within one row of the ratios. Requires a global sort by key hash."""
    indexed_df, row_count = with_row_index(
        df.withColumn("_lot", _hash_bucket(keys, seed)), ["_lot", *keys], "_position"
    )
    return indexed_df.select(
        *df.columns,
        _assign_subset(F.col("_position"), row_count, ratios).alias("subset"),
    )


def split_by_hash(
    df: DataFrame,
    keys: Sequence[str],
    ratios: Mapping[str, float] = DEFAULT_SPLIT_RATIOS,
    seed: int = 0,
) -> DataFrame:
    """Append `subset` in approximately the given ratios. Needs no shuffle, and is stable when rows are added."""
    return df.withColumn(
        "subset", _assign_subset(_hash_bucket(keys, seed), _NUM_HASH_BUCKETS, ratios)
    )


def _hash_bucket(keys: Sequence[str], seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *keys), _NUM_HASH_BUCKETS)


def _assign_subset(
    position: Column, num_positions: int, ratios: Mapping[str, float]
) -> Column:
    total = sum(ratios.values())
    if total <= 0 or min(ratios.values()) < 0:
        raise ValueError("Ratios must not be negative, and one must be positive.")
    *leading_subsets, last_subset = ratios
    upper_bounds = [
        round(num_positions * cumulative / total)
        for cumulative in itertools.accumulate(ratios.values())
    ]
    return F.coalesce(
        *[
            F.when(position < bound, name)
            for name, bound in zip(leading_subsets, upper_bounds)
        ],
        F.lit(last_subset),
    )
