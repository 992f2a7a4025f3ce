"""Streaming job that retrains the demand model and publishes it when validation error improves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from geodemand.ml import demand_model
from geodemand.ml.evaluation import baseline_mse
from geodemand.ml.model import (
    NeuralRegressionModel,
    publish_model,
    load_published_model,
)
from geodemand.ml.splitting import TRAIN, VALIDATION
from geodemand.operators.corrections import IncrementalCountStore
from geodemand.operators.site_index import SiteIndex
from geodemand.sources.versioned import BatchTable
from geodemand.storage import create_small_table
from geodemand.streaming.batch_job import MicroBatchJob

_TRIAL_SCHEMA = (
    "trial_no int, count_rows bigint, total_occurrences bigint, validation_rows bigint, baseline_mse double, "
    "candidate_mse double, incumbent_mse double, published boolean, serving_version int"
)


class ModelRefresh(MicroBatchJob):
    """Updates the monthly counts with each micro-batch and trains a candidate model on them.

    The candidate is published as the next version only if its validation error is lower than that of
    the serving version on the same rows. The hash-based split is stable across batches, so validation rows
    never leak into either model's training set. `params` are passed to `NeuralRegressor`.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, stations: SiteIndex, **params
    ):
        super().__init__(output_dir)
        self._spark = spark
        self._folder = output_dir
        self._params = params
        self._stored = IncrementalCountStore(spark, output_dir, stations)
        self._trials = BatchTable(spark, f"{output_dir}/trials", _TRIAL_SCHEMA)

    def start_from(self, calls_df: DataFrame) -> None:
        """Bootstrap the counts and the initial model from a call log. No-op if already initialized."""
        if self._trials.latest() < 0:
            self._stored.load(calls_df)
            self._run_trial(0)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._trials.latest() <= batch_id:
            self._stored.apply(batch_df)
            self._run_trial(batch_id + 1)

    def trials(self) -> DataFrame:
        """Return one row per candidate with its dataset size, its and the incumbent's MSE, and its publish status."""
        return self._trials.read().drop("batch")

    def serving_model(self) -> NeuralRegressionModel | None:
        """Return the latest published model, or None if there is none."""
        return self._load(self._serving_version())

    def _run_trial(self, trial_no: int) -> None:
        """Train and evaluate a candidate. No row is recorded if the training or validation set is empty."""
        candidate = demand_model.fit(self._stored.counts(), **self._params)
        metrics = candidate.metrics_by_subset()
        trial_rows = (
            [(trial_no, *self._judge(candidate, metrics))]
            if metrics.keys() == {TRAIN, VALIDATION}
            else []
        )
        self._trials.write(
            create_small_table(self._spark, trial_rows, _TRIAL_SCHEMA), trial_no
        )

    def _judge(
        self, candidate: demand_model.FitResult, metrics: dict[str, Row]
    ) -> tuple:
        """Publish the candidate if it outperforms the incumbent, and return the trial results.

        The model is saved before its trial row is written, so readers never load a partially written model.
        """
        train = metrics[TRAIN]
        validation = metrics[VALIDATION]
        version = self._serving_version()
        incumbent_mse = None
        if incumbent := self._load(version):
            incumbent_mse = (
                demand_model.FitResult(incumbent, candidate.validation_rows())
                .metrics()
                .first()
                .mse
            )
        should_publish = incumbent_mse is None or validation.mse < incumbent_mse
        if should_publish:
            version += 1
            publish_model(self._spark, candidate.model, self._model_path(version))
        totals = [
            train[name] + validation[name]
            for name in ("count_rows", "total_occurrences")
        ]
        return (
            *totals,
            validation.count_rows,
            baseline_mse(metrics),
            validation.mse,
            incumbent_mse,
            should_publish,
            version,
        )

    def _serving_version(self) -> int:
        return self.trials().agg(F.max("serving_version")).first()[0] or 0

    def _load(self, version: int) -> NeuralRegressionModel | None:
        return (
            load_published_model(self._spark, self._model_path(version))
            if version
            else None
        )

    def _model_path(self, version: int) -> str:
        return f"{self._folder}/models/version={version}"
