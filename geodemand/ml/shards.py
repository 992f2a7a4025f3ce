"""Sharding of training data across executors, and tree aggregation over the shards."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodemand.ml.network import EncodedRows, FeatureEncoding
from geodemand.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

LABEL = "_label"
WEIGHT = "_weight"
HELD_OUT = "_held_out"
SCATTER = "_scatter"
_EXAMPLE_KEY_COLUMN = "_identity"

EXAMPLES_PER_SHARD = 100_000
# Small datasets are still split into a few shards, provided each has enough examples to train on.
_USUAL_SHARDS, _LEAST_EXAMPLES_PER_SHARD = 4, 250
# Maximum number of partial sums combined by one task or collected to the driver.
_FAN_IN = 32
_CHUNK_EXAMPLES = 8192
_SUM_SCHEMA = "shard int, total binary"


class Shard(NamedTuple):
    """The examples in one partition. Each example represents `weight` input rows."""

    number: int
    inputs: EncodedRows
    label: np.ndarray
    weight: np.ndarray
    held_out: np.ndarray

    def chunks(self) -> list[slice]:
        """Return row slices small enough to limit the memory used by activations."""
        return [
            slice(start, start + _CHUNK_EXAMPLES)
            for start in range(0, len(self.label), _CHUNK_EXAMPLES)
        ]


def aggregate_duplicate_rows(
    df: DataFrame, keys: Sequence[str], keep_labels_apart: bool = False
) -> DataFrame:
    """Aggregate rows with equal `keys` into one example with their count, mean label and sum of squared deviations.

    Squared and Poisson losses have the same gradient on the weighted examples as on the original rows, so
    training time does not grow with the length of the history. Quantile loss requires `keep_labels_apart`.
    """
    example_key = F.xxhash64(
        *keys, HELD_OUT, *([LABEL] if keep_labels_apart else [])
    ).alias(_EXAMPLE_KEY_COLUMN)
    sum_of_squares = F.expr(f"var_pop({LABEL}) * count(*) AS {SCATTER}")
    return df.groupBy(*keys, HELD_OUT, example_key).agg(
        F.avg(LABEL).alias(LABEL), F.count("*").alias(WEIGHT), sum_of_squares
    )


class ShardedDataset:
    """Context manager that caches `example_count` examples in shards of bounded size.

    Partitioning and row order are deterministic, so a lost shard is recomputed identically.
    """

    def __init__(
        self,
        examples: DataFrame,
        encoding: FeatureEncoding,
        example_count: int,
        examples_per_shard: int = EXAMPLES_PER_SHARD,
    ):
        self._encoding = encoding
        min_shards = min(_USUAL_SHARDS, example_count // _LEAST_EXAMPLES_PER_SHARD)
        self.count = max(1, min_shards, math.ceil(example_count / examples_per_shard))
        partitioned_df = examples.repartition(
            self.count, _EXAMPLE_KEY_COLUMN
        ).sortWithinPartitions(_EXAMPLE_KEY_COLUMN, *encoding.columns)
        self._table = partitioned_df.select(*encoding.columns, HELD_OUT, LABEL, WEIGHT)

    def __enter__(self) -> ShardedDataset:
        self._table.persist()
        return self

    def __exit__(self, *_) -> None:
        self._table.unpersist()

    def total(self, func: Callable[[Shard], np.ndarray]) -> np.ndarray | int:
        """Apply `func` to every shard and return the sum of the resulting vectors, or 0 if there are no examples."""
        encoding = self._encoding

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                table = pa.Table.from_batches(batches)
                shard_id = TaskContext.get().partitionId()
                label, weight, held_out = (
                    table[name].to_numpy() for name in (LABEL, WEIGHT, HELD_OUT)
                )
                yield _vector_to_batch(
                    shard_id,
                    func(
                        Shard(shard_id, encoding.encode(table), label, weight, held_out)
                    ),
                )

        sums = self._table.mapInArrow(process_partition, _SUM_SCHEMA)
        num_partials = self.count
        while num_partials > _FAN_IN:
            num_partials = math.ceil(num_partials / _FAN_IN)
            sums = sums.groupBy(
                F.pmod("shard", num_partials).alias("group")
            ).applyInArrow(_sum_group, _SUM_SCHEMA)
        return _sum_vectors(sums.toArrow())


def _vector_to_batch(shard_id: int, vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "total": [vector.astype(np.float64).tobytes()],
        }
    )


def _sum_vectors(sums: pa.Table) -> np.ndarray | int:
    return sum(
        np.frombuffer(vector.as_buffer()) for vector in sums.sort_by("shard")["total"]
    )


def _sum_group(key, sums):
    return pa.Table.from_batches([_vector_to_batch(key[0].as_py(), _sum_vectors(sums))])
