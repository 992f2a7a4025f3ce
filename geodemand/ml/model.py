"""A `pyspark.ml` model for scoring, saving and loading a fitted or pretrained network."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.functions.values import quoted
from geodemand.ml.averaging import EpochMetrics
from geodemand.ml.connections import ConnectionTable, NetworkTopology
from geodemand.ml.network import FeatureEncoding, Network
from geodemand.sources.replacing import replacing
from geodemand.sources.tables import WEIGHT_SCHEMA


class NeuralRegressionModel(Model, HasPredictionCol, MLReadable, MLWritable):
    """A network and its feature encoding. Scores batch and streaming DataFrames without a shuffle.

    `history` holds the training and validation loss after each averaging round. If `log_output` is set, the
    network outputs the logarithm of the prediction.
    """

    def __init__(
        self,
        encoding: FeatureEncoding,
        network: Network,
        log_output: bool = False,
        history: Sequence[EpochMetrics] = (),
    ):
        super().__init__()
        self.encoding = encoding
        self.network = network
        self.log_output = log_output
        self.history = list(history)

    @classmethod
    def from_connections(
        cls,
        df: DataFrame,
        numeric_scaling: Mapping[str, Sequence[float]],
        categorical_cols: Sequence[str],
    ) -> NeuralRegressionModel:
        """Build a model from a connection table; see `ConnectionTable`."""
        connections = ConnectionTable(df, numeric_scaling, categorical_cols)
        return cls(connections.encoding, connections.network())

    def connections(self, spark: SparkSession) -> DataFrame:
        """Return the network as a DataFrame with one row per connection."""
        return NetworkTopology.full(self.encoding, self.network).table(
            spark, weight=self.network.parameters
        )

    def setPredictionCol(self, value: str) -> NeuralRegressionModel:
        """Set the name of the column that `transform` appends."""
        return self._set(predictionCol=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoding = self.encoding
        network = self.network
        log_output = self.log_output

        def predict(*columns):
            distinct_rows, inverse_indices = encoding.encode(
                pa.record_batch(list(columns), encoding.columns)
            ).distinct()
            output = network.output(distinct_rows, row_by_row=True)
            return pa.array((np.exp(output) if log_output else output)[inverse_indices])

        prediction = F.arrow_udf(predict, "double")(*map(quoted, encoding.columns))
        return dataset.withColumn(self.getPredictionCol(), prediction)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


def publish_model(spark: SparkSession, model: NeuralRegressionModel, path: str) -> None:
    """Save a model to `path`, replacing any existing contents."""
    with replacing(spark, path) as staging_path:
        model.write().session(spark).save(staging_path)


def load_published_model(spark: SparkSession, path: str) -> NeuralRegressionModel:
    """Load the model most recently published to `path`."""
    return NeuralRegressionModel.read().session(spark).load(path)


class _ModelWriter(MLWriter):
    """Saves the connection table alongside the standard ML metadata. Input node names encode the category levels."""

    def __init__(self, model: NeuralRegressionModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        model = self._model
        extra_metadata = {
            "numbers": model.encoding.numbers,
            "categories": list(model.encoding.categories),
            "logOutput": model.log_output,
            "history": model.history,
        }
        model.connections(self.sparkSession).write.parquet(f"{path}/connections")
        DefaultParamsWriter.saveMetadata(model, path, self.sparkSession, extra_metadata)


class _ModelReader(MLReader):
    def load(self, path: str) -> NeuralRegressionModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        connections = self.sparkSession.read.schema(WEIGHT_SCHEMA).parquet(
            f"{path}/connections"
        )
        model = NeuralRegressionModel.from_connections(
            connections, metadata["numbers"], metadata["categories"]
        )
        model.log_output, model.history = metadata["logOutput"], [
            EpochMetrics(*entry) for entry in metadata["history"]
        ]
        DefaultParamsReader.getAndSetParams(model._resetUid(metadata["uid"]), metadata)
        return model
