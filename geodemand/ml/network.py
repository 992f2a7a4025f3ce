"""The arithmetic that tasks do on their own rows: forward and backward passes of a rectifier network."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geodemand.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


class EncodedRows(NamedTuple):
    """Rows as network inputs: scaled numbers, and per category the input node that is on, or -1."""

    numbers: np.ndarray
    nodes: np.ndarray

    def take(self, rows: np.ndarray | slice) -> EncodedRows:
        return EncodedRows(self.numbers[rows], self.nodes[rows])

    def distinct(self) -> tuple[EncodedRows, np.ndarray]:
        """The distinct rows, and for each row its place among them."""
        place = np.zeros(len(self.nodes), np.int64)
        for column in (*self.numbers.T, *self.nodes.T):
            place = _factorize(place * len(place) + _factorize(column))
        one_of_each = np.zeros(place.max(initial=-1) + 1, np.int64)
        one_of_each[place] = np.arange(len(place))
        return self.take(one_of_each), place


def _factorize(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class FeatureEncoding:
    """How columns become input nodes: `numbers` has a centre and scale each, `categories` their levels."""

    numbers: Mapping[str, Sequence[float]]
    categories: Mapping[str, Sequence[str]]

    @property
    def columns(self) -> list[str]:
        return [*self.numbers, *self.categories]

    @property
    def input_names(self) -> list[str]:
        return [
            *self.numbers,
            *(
                f"{name}={level}"
                for name, levels in self.categories.items()
                for level in levels
            ),
        ]

    def encode(self, rows: pa.Table | pa.RecordBatch) -> EncodedRows:
        """A missing number counts as the centre. A missing or unknown level switches no node on."""
        numbers = np.zeros((len(rows), len(self.numbers)))
        for place, (name, (centre, scale)) in enumerate(self.numbers.items()):
            values = (
                rows[name].cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
            )
            numbers[:, place] = np.where(
                np.isfinite(values), (values - centre) / scale, 0.0
            )
        nodes = np.zeros((len(rows), len(self.categories)), np.int64)
        first_node = len(self.numbers)
        for place, (name, levels) in enumerate(self.categories.items()):
            code = pc.index_in(rows[name], value_set=pa.array(levels, pa.string()))
            nodes[:, place] = pc.add(code, first_node).fill_null(-1).to_numpy()
            first_node += len(levels)
        return EncodedRows(numbers, nodes)


@dataclass(frozen=True)
class Network:
    """Fully connected layers of the given `sizes`, from the inputs to one linear output.

    `parameters` holds each layer's matrix in turn, with the biases as its last row.
    """

    sizes: Sequence[int]
    parameters: np.ndarray

    @classmethod
    def from_layers(cls, layers: Sequence[np.ndarray]) -> Network:
        return cls(
            [*(len(layer) - 1 for layer in layers), 1],
            np.concatenate([layer.ravel() for layer in layers]),
        )

    def layers(self) -> list[np.ndarray]:
        """Views of the parameters, one matrix per layer."""
        shapes = [
            (inputs + 1, outputs) for inputs, outputs in itertools.pairwise(self.sizes)
        ]
        ends = np.cumsum([rows * columns for rows, columns in shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(self.parameters, ends[:-1]), shapes)
        ]

    def output(self, inputs: EncodedRows, row_by_row: bool = False) -> np.ndarray:
        """The output for each row. `row_by_row` is slower, but even its last bit ignores the other rows."""
        return self._activations(inputs, row_by_row)[-1][:, 0]

    def gradient(self, inputs: EncodedRows, slope_at) -> np.ndarray:
        """The derivative by each parameter of a loss whose derivative by the outputs is `slope_at(outputs)`."""
        nodes, of_nodes, of_later_layers = self.sparse_gradient(inputs, slope_at)
        first = np.zeros_like(self.layers()[0])
        first[nodes] = of_nodes
        return np.append(first, of_later_layers)

    def sparse_gradient(
        self, inputs: EncodedRows, slope_at
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first-layer rows that the inputs use, the `gradient` of these rows, and that of all later layers.

        Time and memory follow the number of input rows, whatever the number of levels.
        """
        *hidden, output = self._activations(inputs)
        slope = slope_at(output[:, 0]).astype(output.dtype)[:, None]
        later = []
        for weights, below in reversed(list(zip(self.layers()[1:], hidden))):
            later = [(below.T @ slope).ravel(), slope.sum(axis=0), *later]
            slope = (slope @ weights[:-1].T) * (below > 0)
        rows, columns = np.nonzero(inputs.nodes >= 0)
        order = np.argsort(inputs.nodes[rows, columns], kind="stable")
        levels, starts = np.unique(
            inputs.nodes[rows, columns][order], return_index=True
        )
        of_nodes = np.vstack(
            (
                inputs.numbers.T @ slope,
                np.add.reduceat(slope[rows[order]], starts),
                slope.sum(axis=0),
            )
        )
        nodes = np.concatenate(
            (np.arange(inputs.numbers.shape[1]), levels, [self.sizes[0]])
        )
        return (
            nodes,
            of_nodes.astype(slope.dtype),
            np.concatenate([*later, np.zeros(0, slope.dtype)]),
        )

    def _activations(
        self, inputs: EncodedRows, row_by_row: bool = False
    ) -> list[np.ndarray]:
        first, *later = self.layers()
        total = np.tile(first[-1], (len(inputs.numbers), 1))
        for numbers, weights in zip(inputs.numbers.T.astype(first.dtype), first):
            total += numbers[:, None] * weights
        for nodes in inputs.nodes.T:
            total += first[nodes] * (nodes >= 0)[:, None]
        activations = []
        for weights in later:
            below = np.maximum(total, 0)
            activations.append(below)
            total = (
                (below[:, None] @ weights[:-1])[:, 0]
                if row_by_row
                else below @ weights[:-1]
            ) + weights[-1]
        return [*activations, total]


@dataclass(frozen=True)
class Loss:
    """A loss on network outputs: "squared", "poisson" on the logarithm of a mean, or "quantile"."""

    name: str = "squared"
    quantile: float = 0.5

    def value(self, output: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Each row's loss, which is zero for a perfect prediction."""
        if self.name == "poisson":
            return np.exp(output) - label * (
                1 + output - np.log(np.where(label > 0, label, 1))
            )
        if self.name == "quantile":
            return (output - label) * self.slope(output, label)
        return (output - label) ** 2

    def slope(self, output: np.ndarray, label: np.ndarray) -> np.ndarray:
        """The derivative of each row's loss by its output."""
        if self.name == "poisson":
            return np.exp(output) - label
        if self.name == "quantile":
            return (output >= label) - self.quantile
        return 2 * (output - label)
