"""Convert a network to and from a table with one row per connection: `layer_no`, `from_node`, `to_node` and `weight`.

Layer 1 starts at the input nodes, which are named after a numeric column or as `column=level`. Every
layer has a `bias` node with a constant value of 1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from geodemand.ml.network import FeatureEncoding, Network

BIAS, OUTPUT = "bias", "out"


class NetworkTopology(NamedTuple):
    """Node names per layer, and a boolean mask of the parameters that correspond to existing connections."""

    nodes: Sequence[Sequence[str]]
    connected: np.ndarray

    @classmethod
    def full(cls, encoding: FeatureEncoding, network: Network) -> NetworkTopology:
        """Build a fully connected topology with sequentially named hidden nodes."""
        hidden_nodes = [
            [f"h{layer}_{node:06}" for node in range(size)]
            for layer, size in enumerate(network.sizes[1:-1], 1)
        ]
        return cls(
            [encoding.input_names, *hidden_nodes, [OUTPUT]],
            np.ones(len(network.parameters), bool),
        )

    def table(self, spark: SparkSession, **vectors: np.ndarray) -> DataFrame:
        """Return one row per connection, with a column for each entry in `vectors`, such as `weight`."""
        layers = []
        for layer_no, (from_nodes, to_nodes) in enumerate(
            zip(self.nodes, self.nodes[1:]), 1
        ):
            from_idx, to_idx = np.divmod(
                np.arange((len(from_nodes) + 1) * len(to_nodes)), max(len(to_nodes), 1)
            )
            endpoints = {
                "from_node": _to_string_array([*from_nodes, BIAS]).take(from_idx),
                "to_node": _to_string_array(to_nodes).take(to_idx),
            }
            layers.append(
                pa.table(
                    {"layer_no": np.full(len(to_idx), layer_no, np.int32), **endpoints}
                )
            )
        table = pa.concat_tables(layers)
        for name, vector in vectors.items():
            table = table.append_column(name, [vector.astype(np.float64)])
        return spark.createDataFrame(table.filter(self.connected).combine_chunks())


class ConnectionTable:
    """A connection table collected to the driver and parsed into a feature encoding and a network.

    Layer sizes and category levels are inferred from the table. `numbers` gives the center and scale of each
    numeric column, and `categories` lists the categorical columns.
    """

    def __init__(
        self,
        df: DataFrame,
        numbers: Mapping[str, Sequence[float]],
        categories: Sequence[str],
    ):
        self._rows = df.toArrow().sort_by("layer_no")
        num_layers = pc.max(self._rows["layer_no"]).as_py() or 1
        layers = [
            self._rows.filter(pc.field("layer_no") == layer_no)
            for layer_no in range(1, num_layers + 1)
        ]

        input_names = _sorted_distinct(layers[0]["from_node"])
        self.encoding = FeatureEncoding(
            dict(numbers), {name: _levels(input_names, name) for name in categories}
        )
        nodes = [
            self.encoding.input_names,
            *(_sorted_distinct(layer["to_node"]) for layer in layers[:-1]),
            [OUTPUT],
        ]

        parameter_indices, parameter_count = [], 0
        for layer, from_nodes, to_nodes in zip(layers, nodes, nodes[1:]):
            from_idx = _places(layer["from_node"], [*from_nodes, BIAS])
            to_idx = _places(layer["to_node"], to_nodes)
            parameter_indices.append(
                parameter_count + from_idx * len(to_nodes) + to_idx
            )
            parameter_count += (len(from_nodes) + 1) * len(to_nodes)
        self._places = np.concatenate(parameter_indices)
        self.wiring = NetworkTopology(
            nodes, np.bincount(self._places, minlength=parameter_count) > 0
        )

    def vector(self, column: str) -> np.ndarray:
        """Return `column` as a vector in network parameter order, with 0 for missing connections."""
        vector = np.zeros(len(self.wiring.connected))
        vector[self._places] = self._rows[column].to_numpy()
        return vector

    def network(self) -> Network:
        """Build a network from the table's weights."""
        return Network(
            [len(layer) for layer in self.wiring.nodes], self.vector("weight")
        )


def _sorted_distinct(names: pa.ChunkedArray) -> list[str]:
    return sorted(names.unique().to_pylist())


def _levels(input_names: Sequence[str], column: str) -> list[str]:
    return [
        name.removeprefix(f"{column}=")
        for name in input_names
        if name.startswith(f"{column}=")
    ]


def _to_string_array(values: Sequence[str]) -> pa.Array:
    return pa.array(values, pa.string())


def _places(names: pa.ChunkedArray, nodes: Sequence[str]) -> np.ndarray:
    indices = pc.index_in(names, value_set=_to_string_array(nodes))
    if indices.null_count:
        raise ValueError(
            f"A connection names the unknown node {names.filter(indices.is_null())[0]}."
        )
    return indices.to_numpy().astype(np.int64)
