"""Full-batch ADADELTA training (Zeiler, 2012) of an existing network, resumable from checkpoints."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodemand.ml.connections import ConnectionTable
from geodemand.ml.network import Loss, Network
from geodemand.ml.shards import (
    HELD_OUT,
    LABEL,
    Shard,
    ShardedDataset,
    aggregate_duplicate_rows,
)
from geodemand.shipping import register_pickle_by_value
from geodemand.sources.tables import WEIGHT_SCHEMA
from geodemand.sources.versioned import BatchTable
from geodemand.storage import materialize

register_pickle_by_value(__name__)

_STATE_SCHEMA = (
    f"{WEIGHT_SCHEMA}, mean_square_gradient double, mean_square_update double"
)
_STATE_COLUMNS = ("weight", "mean_square_gradient", "mean_square_update")


def continue_training(
    connections: DataFrame,
    train_df: DataFrame,
    numeric_features: Mapping[str, Sequence[float]],
    categorical_features: Sequence[str],
    label: str,
    checkpoint_dir: str,
    steps: int,
    checkpoint_interval: int = 5,
    decay: float = 0.99,
    epsilon: float = 1e-8,
) -> DataFrame:
    """Return `connections` after `steps` training steps that minimize the mean squared error on all of `train_df`.

    Weights and running averages are checkpointed to `checkpoint_dir` during training, and each call resumes from
    the latest complete checkpoint. Gradients are summed in a fixed order, so a resumed run produces exactly
    the same weights as an uninterrupted one.
    """
    spark = train_df.sparkSession
    checkpoints = BatchTable(spark, checkpoint_dir, _STATE_SCHEMA)
    completed_steps = max(0, checkpoints.latest(steps))
    initial_state = connections.withColumns(
        dict.fromkeys(_STATE_COLUMNS[1:], F.lit(0.0))
    )
    model = ConnectionTable(
        checkpoints.read([completed_steps]) if completed_steps else initial_state,
        numeric_features,
        categorical_features,
    )
    layer_sizes, (weight, mean_square_gradient, mean_square_update) = (
        model.network().sizes,
        map(model.vector, _STATE_COLUMNS),
    )

    labelled = train_df.withColumns({LABEL: F.col(label), HELD_OUT: F.lit(False)})
    examples = materialize(
        aggregate_duplicate_rows(labelled, model.encoding.columns), "examples"
    )
    example_count = examples.count()
    with ShardedDataset(examples, model.encoding, example_count) as shards:
        for step in range(completed_steps + 1, steps + 1) if example_count else ():
            total = shards.total(
                functools.partial(
                    _compute_weight_and_gradient, Network(layer_sizes, weight)
                )
            )
            gradient = total[1:] / total[0] * model.wiring.connected
            mean_square_gradient = (
                decay * mean_square_gradient + (1 - decay) * gradient**2
            )
            update = (
                -gradient
                * np.sqrt(mean_square_update + epsilon)
                / np.sqrt(mean_square_gradient + epsilon)
            )
            mean_square_update = decay * mean_square_update + (1 - decay) * update**2
            weight = weight + update
            if step % checkpoint_interval == 0 or step == steps:
                state = dict(
                    zip(
                        _STATE_COLUMNS,
                        (weight, mean_square_gradient, mean_square_update),
                    )
                )
                checkpoints.write(model.wiring.table(spark, **state), step)
    return model.wiring.table(spark, weight=weight)


def _compute_weight_and_gradient(network: Network, shard: Shard) -> np.ndarray:
    def compute_chunk_gradient(chunk: slice) -> np.ndarray:
        label = shard.label[chunk]
        sample_weight = shard.weight[chunk]
        return network.gradient(
            shard.inputs.take(chunk),
            lambda output: Loss().slope(output, label) * sample_weight,
        )

    return np.append(
        shard.weight.sum(), sum(map(compute_chunk_gradient, shard.chunks()))
    )
