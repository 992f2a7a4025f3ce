"""Data-parallel training by model averaging (Zinkevich et al., 2010).

In each round, every shard trains a local copy of the network with Adam, and the copies are averaged.
Only parameters are transferred; the examples stay in their cached shards. An update touches only the input weights
of the category levels in its batch, and a level's weights are averaged over the shards that contain it.
"""

from __future__ import annotations

import functools
import itertools
import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from geodemand.ml.network import FeatureEncoding, Loss, Network
from geodemand.ml.shards import Shard, ShardedDataset
from geodemand.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_log = logging.getLogger(__name__)

# Adam's beta1 and beta2 (moment decay rates) and epsilon (prevents division by zero).
_MOMENTUM_DECAY = 0.9
_SQUARE_DECAY = 0.999
_GUARD = 1e-8
# Each round is a Spark job, so it runs enough epochs to make about this many updates.
_UPDATES_PER_PASS = 60
_LR_DECAY_FACTOR = 4
# Initialize input weights small so that rare levels stay close to the average level.
_INPUT_WEIGHT_SCALE = 0.25
# Initialize output weights near zero so that an untrained network predicts roughly the mean.
_OUTPUT_WEIGHT_SCALE = 0.001


class TrainingSchedule(NamedTuple):
    """Optimizer and early stopping hyperparameters."""

    max_epochs: int
    step_size: float
    batch_size: int
    patience: int
    tolerance: float
    seed: int


class EpochMetrics(NamedTuple):
    """Mean losses after a given number of epochs. The validation loss is None without validation rows."""

    epochs: int
    train_loss: float
    validation_loss: float | None

    @property
    def score(self) -> float:
        """The loss used for model selection: validation loss if available, otherwise training loss."""
        return self.train_loss if self.validation_loss is None else self.validation_loss

    def scaled(self, factor: float) -> EpochMetrics:
        """Return a copy with both losses multiplied by `factor`."""
        return EpochMetrics(
            self.epochs,
            self.train_loss * factor,
            self.validation_loss and self.validation_loss * factor,
        )


def initialize_network(
    encoding: FeatureEncoding, hidden_sizes: Sequence[int], seed: int
) -> Network:
    """Create a network with zero biases and random weights scaled by each layer's number of active inputs."""
    rng = np.random.default_rng(seed)
    sizes = [len(encoding.input_names), *hidden_sizes]
    fan_ins = [len(encoding.columns), *hidden_sizes]
    layers = [
        np.zeros((n_in + 1, n_out), np.float32)
        for n_in, n_out in itertools.pairwise([*sizes, 1])
    ]
    for layer, fan_in in zip(layers, fan_ins):
        layer[:-1] = rng.normal(0, math.sqrt(2 / fan_in), layer[:-1].shape)
    layers[0] *= _INPUT_WEIGHT_SCALE
    layers[-1] *= _OUTPUT_WEIGHT_SCALE
    return Network.from_layers(layers)


def train(
    shards: ShardedDataset,
    network: Network,
    loss: Loss,
    schedule: TrainingSchedule,
    num_train_examples: int,
    loss_offsets: Sequence[float],
) -> tuple[Network, list[EpochMetrics]]:
    """Train with early stopping on the validation loss, and return the best network and the loss history.

    Without validation rows, the training loss is used instead. A round that improves by less than the tolerance
    reduces the learning rate, and one that diverges is rolled back. Only rounds without a new best loss count
    towards the patience limit.

    `loss_offsets` restores the part of the summed training and validation losses removed by merging duplicate rows.
    """
    # With fewer examples per batch than levels, shared layers would train faster than level weights and the copies would diverge.
    schedule = schedule._replace(batch_size=max(schedule.batch_size, network.sizes[0]))
    epochs_per_round = math.ceil(
        _UPDATES_PER_PASS
        / math.ceil(num_train_examples / shards.count / schedule.batch_size)
    )
    history = []
    best_network = network
    best_score = math.inf
    stalled_rounds = 0
    epochs = 0
    while True:
        epoch_range = range(epochs, min(epochs + epochs_per_round, schedule.max_epochs))
        totals = shards.total(
            functools.partial(
                _evaluate_and_train_shard, network, loss, schedule, epoch_range
            )
        )
        loss_sums, weight_sums = totals[:2] + loss_offsets, totals[2:4]
        mean_losses = [
            float(loss_sum / weight_sum) if weight_sum else None
            for loss_sum, weight_sum in zip(loss_sums, weight_sums)
        ]
        history.append(EpochMetrics(epochs, *mean_losses))
        _log.info("%s", history[-1])

        score = history[-1].score
        if not best_score - score > schedule.tolerance * abs(score):
            schedule = schedule._replace(
                step_size=schedule.step_size / _LR_DECAY_FACTOR
            )
        best_network, best_score, stalled_rounds = (
            (network, score, 0)
            if score < best_score
            else (best_network, best_score, stalled_rounds + 1)
        )
        if stalled_rounds >= schedule.patience or not epoch_range:
            return best_network, history
        averaged = _apply_mean_update(
            network, *np.split(totals[4:], [network.sizes[0] + 1])
        )
        network = averaged if np.isfinite(averaged.parameters).all() else best_network
        epochs = epoch_range.stop


def _apply_mean_update(
    network: Network, node_counts: np.ndarray, weighted_deltas: np.ndarray
) -> Network:
    deltas = weighted_deltas / _expand_to_parameters(network, node_counts).clip(min=1)
    return Network(network.sizes, (network.parameters + deltas).astype(np.float32))


def _expand_to_parameters(network: Network, node_counts: np.ndarray) -> np.ndarray:
    """Expand row counts per input node, with the bias last, to row counts per parameter."""
    first_layer_counts = np.repeat(node_counts, network.sizes[1])
    return np.pad(
        first_layer_counts,
        (0, len(network.parameters) - len(first_layer_counts)),
        mode="edge",
    )


def _evaluate_and_train_shard(
    network: Network,
    loss: Loss,
    schedule: TrainingSchedule,
    epochs: range,
    shard: Shard,
) -> np.ndarray:
    """Return the shard's loss and weight sums before training, row counts per input node, and weighted parameter deltas."""
    output = np.concatenate(
        [network.output(shard.inputs.take(chunk)) for chunk in shard.chunks()]
    )
    row_losses = loss.value(output, shard.label) * shard.weight
    loss_sums, weight_sums = (
        np.bincount(shard.held_out, values, minlength=2)
        for values in (row_losses, shard.weight)
    )

    train_indices = np.flatnonzero(~shard.held_out)
    local_network = Network(network.sizes, network.parameters.copy())
    first_layer = local_network.layers()[0]
    input_optimizer = _Adam(first_layer)
    dense_optimizer = _Adam(local_network.parameters[None, first_layer.size :])
    num_updates = 0
    for epoch in epochs if len(train_indices) else ():
        shuffled_indices = np.random.default_rng(
            [schedule.seed, epoch, shard.number]
        ).permutation(train_indices)
        batches = np.array_split(
            shuffled_indices, math.ceil(len(shuffled_indices) / schedule.batch_size)
        )
        for batch_indices in batches:
            label, sample_weight = (
                shard.label[batch_indices],
                shard.weight[batch_indices] * len(batches) / weight_sums[0],
            )
            batch = shard.inputs.take(batch_indices)
            nodes, *gradients = local_network.sparse_gradient(
                batch, lambda output: loss.slope(output, label) * sample_weight
            )
            # Decay the learning rate linearly to zero over the round so that the copies converge before averaging.
            learning_rate = schedule.step_size * (
                1 - num_updates / (len(epochs) * len(batches))
            )
            input_optimizer.update(nodes, gradients[0], learning_rate)
            dense_optimizer.update(slice(None), gradients[1], learning_rate)
            num_updates += 1

    nodes = shard.inputs.nodes[train_indices]
    node_counts = np.zeros(len(first_layer))
    np.add.at(node_counts, nodes, shard.weight[train_indices, None])
    node_counts[: shard.inputs.numbers.shape[1]] = node_counts[-1] = weight_sums[0]
    weighted_deltas = (
        local_network.parameters - network.parameters
    ) * _expand_to_parameters(network, node_counts)
    return np.concatenate([loss_sums, weight_sums, node_counts, weighted_deltas])


class _Adam:
    """In-place sparse Adam for a weight matrix. Each row has its own step count, so unused rows are skipped."""

    def __init__(self, weights: np.ndarray):
        self._weights = weights
        self._updates = np.zeros((len(weights), 1), weights.dtype)
        self._momentum = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def update(
        self, rows: np.ndarray | slice, gradient: np.ndarray, learning_rate: float
    ) -> None:
        self._updates[rows] += 1
        first_moment = self._momentum[rows] = (
            _MOMENTUM_DECAY * self._momentum[rows] + (1 - _MOMENTUM_DECAY) * gradient
        )
        squared_gradient = gradient**2 + _GUARD**2
        second_moment = self._square[rows] = (
            _SQUARE_DECAY * self._square[rows] + (1 - _SQUARE_DECAY) * squared_gradient
        )
        self._weights[rows] -= (
            learning_rate
            * np.sqrt(1 - _SQUARE_DECAY ** self._updates[rows])
            * first_moment
            / np.sqrt(second_moment)
        )
