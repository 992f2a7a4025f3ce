"""A neural network regressor for `pyspark.ml`, whose built-in multilayer perceptron only supports classification."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasLoss,
    HasPredictionCol,
    HasSeed,
    HasStepSize,
    HasTol,
    HasValidationIndicatorCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from geodemand.functions.values import is_finite, quoted
from geodemand.ml.averaging import TrainingSchedule, initialize_network, train
from geodemand.ml.model import NeuralRegressionModel
from geodemand.ml.network import FeatureEncoding, Loss, Network
from geodemand.ml.shards import (
    HELD_OUT,
    LABEL,
    SCATTER,
    WEIGHT,
    ShardedDataset,
    aggregate_duplicate_rows,
)
from geodemand.storage import materialize

LOSSES = ("squared", "poisson", "quantile")


def _make_param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class NeuralRegressor(
    Estimator,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasValidationIndicatorCol,
    HasLoss,
    HasStepSize,
    HasTol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Estimator that fits a ReLU network for regression.

    `inputCols` defaults to all columns except the label and validation indicator. String columns are
    categorical, with one input node per category in the training data; the rest are numeric and are
    standardized. Rows flagged by `validationIndicatorCol` are excluded from training and used for early
    stopping and selecting the best weights. Rows with a missing label are ignored. The step size is reduced
    when a parameter averaging round improves the loss by less than `tol`.

    `loss` is "squared" for the mean, "poisson" for a positive mean of counts, or "quantile".
    """

    hiddenLayers = _make_param(
        "hiddenLayers",
        "the number of nodes in each hidden layer",
        TypeConverters.toListInt,
    )
    quantile = _make_param(
        "quantile",
        "the quantile that the quantile loss aims at",
        TypeConverters.toFloat,
    )
    maxEpochs = _make_param(
        "maxEpochs", "the most passes over the training rows", TypeConverters.toInt
    )
    patience = _make_param(
        "patience",
        "stop after this many averagings in a row without a new low",
        TypeConverters.toInt,
    )
    batchSize = _make_param(
        "batchSize",
        "examples per update, but at least one per input",
        TypeConverters.toInt,
    )

    @keyword_only
    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            hiddenLayers=[200, 200],
            loss="squared",
            quantile=0.5,
            maxEpochs=100_000,
            patience=2,
            tol=0.01,
            stepSize=0.01,
            batchSize=256,
            seed=0,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> NeuralRegressionModel:
        if self.getLoss() not in LOSSES or not self.getOrDefault("hiddenLayers"):
            raise ValueError(
                f"A network needs a hidden layer and one of the losses {', '.join(LOSSES)}."
            )
        loss = Loss(self.getLoss(), self.getOrDefault("quantile"))
        examples, numeric_cols, categorical_cols = self._examples(dataset, loss)
        stats = _compute_summary_stats(examples, numeric_cols)
        encoding = FeatureEncoding(
            {
                name: _mean_and_stddev(*stats.numbers[i])
                for i, name in enumerate(numeric_cols)
            },
            {name: _levels(examples, name) for name in categorical_cols},
        )
        network = initialize_network(
            encoding, self.getOrDefault("hiddenLayers"), self.getSeed()
        )

        center, scale = (
            (0.0, stats.label.mean or 1.0)
            if loss.name == "poisson"
            else _mean_and_stddev(*stats.label)
        )
        history = []
        if stats.training_examples:
            scaled_df = examples.withColumn(LABEL, (F.col(LABEL) - center) / scale)
            loss_floor = np.array(stats.scatter) / scale**2 * (loss.name == "squared")
            with ShardedDataset(scaled_df, encoding, stats.examples) as shards:
                network, history = train(
                    shards,
                    network,
                    loss,
                    self._schedule(),
                    stats.training_examples,
                    loss_floor,
                )

        model = NeuralRegressionModel(
            encoding,
            _unscale_output_layer(network, loss, center, scale),
            log_output=loss.name == "poisson",
            history=[
                entry.scaled(scale**2 if loss.name == "squared" else scale)
                for entry in history
            ],
        )
        return self._copyValues(model)

    def _examples(
        self, dataset: DataFrame, loss: Loss
    ) -> tuple[DataFrame, list[str], list[str]]:
        """Return the aggregated examples and the names of their numeric and categorical input columns."""
        label_col = self.getLabelCol()
        validation_col = (
            self.getValidationIndicatorCol()
            if self.isDefined("validationIndicatorCol")
            else None
        )
        default_input_cols = [
            name for name in dataset.columns if name not in (label_col, validation_col)
        ]
        input_cols = (
            self.getInputCols() if self.isDefined("inputCols") else default_input_cols
        )
        labeled_df = dataset.filter(is_finite(label_col)).selectExpr(
            *map(quoted, input_cols),
            f"double({quoted(label_col)}) AS {LABEL}",
            f"{quoted(validation_col) if validation_col else 'false'} IS TRUE AS {HELD_OUT}",
        )
        examples = materialize(
            aggregate_duplicate_rows(
                labeled_df, input_cols, keep_labels_apart=loss.name == "quantile"
            ),
            "examples",
        )
        categorical_cols = [
            name for name in input_cols if (name, "string") in dataset.dtypes
        ]
        return (
            examples,
            [name for name in input_cols if name not in categorical_cols],
            categorical_cols,
        )

    def _schedule(self) -> TrainingSchedule:
        return TrainingSchedule(
            *map(
                self.getOrDefault,
                ("maxEpochs", "stepSize", "batchSize", "patience", "tol", "seed"),
            )
        )


def _compute_summary_stats(examples: DataFrame, numeric_cols: Sequence[str]) -> Row:
    """Compute example counts, within-example sums of squares, and moments of the label and numeric columns.

    The moments are the weighted mean and mean square over the training rows.
    """

    def moments_sql(name: str) -> str:
        value = f"double({quoted(name)})"
        filter_clause = (
            f"FILTER (WHERE NOT {HELD_OUT} AND abs({value}) < double('infinity'))"
        )
        mean, mean_square = (
            f"sum({WEIGHT} * pow({value}, {power})) {filter_clause} / sum({WEIGHT}) {filter_clause}"
            for power in (1, 2)
        )
        return f"struct({mean} AS mean, {mean_square} AS square)"

    scatter_exprs = [
        f"coalesce(sum({SCATTER}) FILTER (WHERE {HELD_OUT} = {held_out}), 0)"
        for held_out in (False, True)
    ]
    return examples.selectExpr(
        "count(*) AS examples",
        f"count_if(NOT {HELD_OUT}) AS training_examples",
        f"array({', '.join(scatter_exprs)}) AS scatter",
        f"{moments_sql(LABEL)} AS label",
        f"array({', '.join(map(moments_sql, numeric_cols))}) AS numbers",
    ).first()


def _mean_and_stddev(
    mean: float | None, mean_square: float | None
) -> tuple[float, float]:
    """Return the mean and standard deviation, rounded to float32 to mask differences from summation order."""
    if mean is None:
        return 0.0, 1.0
    variance = mean_square - mean**2
    return float(np.float32(mean)), (
        float(np.float32(variance**0.5)) if variance > 1e-12 * mean_square else 1.0
    )


def _levels(examples: DataFrame, column: str) -> list[str]:
    """Return the distinct values of a categorical column in the training rows, sorted by code point."""
    levels = (
        examples.filter(f"NOT {HELD_OUT}")
        .selectExpr(f"{quoted(column)} AS level")
        .dropna()
        .distinct()
    )
    return sorted(levels.toArrow()["level"].to_pylist())


def _unscale_output_layer(
    network: Network, loss: Loss, center: float, scale: float
) -> Network:
    """Return a copy of the network whose output layer predicts on the original label scale."""
    network = Network(network.sizes, network.parameters.astype(np.float64))
    output_layer = network.layers()[-1]
    if loss.name == "poisson":
        output_layer[-1] += np.log(scale)
    else:
        output_layer *= scale
        output_layer[-1] += center
    return network
