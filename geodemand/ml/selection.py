"""Backtesting, cross-validation and model selection for demand models.

All functions read `counts` several times. Any `params` are passed to `NeuralRegressor`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from geodemand.ml.demand_model import INPUT_COLUMNS, fit
from geodemand.ml.evaluation import baseline_mse
from geodemand.ml.model import NeuralRegressionModel
from geodemand.ml.splitting import TRAIN, VALIDATION
from geodemand.operators.columns import union_all
from geodemand.operators.matching import COUNT_KEYS
from geodemand.storage import create_small_table

_MAX_CONCURRENT_FITS = 6
_TRIAL_SCHEMA = (
    "hidden_units int, count_rows bigint, validation_rows bigint, baseline_mse double, train_mse double, "
    "validation_mse double, chosen boolean"
)


def predict_latest_year(counts: DataFrame, **params) -> DataFrame:
    """Return the latest year's counts with `predicted` from a model trained on earlier years.

    The result is empty if there are no earlier years.
    """
    first_year, latest_year = counts.select(
        F.min("call_year"), F.max("call_year")
    ).first()
    if first_year == latest_year:
        return counts.limit(0).withColumn("predicted", F.lit(0.0))
    model = fit(counts.filter(F.col("call_year") < latest_year), **params).model
    return model.transform(counts.filter(F.col("call_year") == latest_year))


def with_prior_year(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Append `prior_occurrences`: the count for the same month, type and station a year earlier, or 0."""
    prior_df = counts.selectExpr(
        "call_year + 1 AS call_year", *INPUT_COLUMNS, "occurrences AS prior_occurrences"
    )
    return df.join(prior_df, list(COUNT_KEYS), "left").fillna(0, ["prior_occurrences"])


def cross_validate(counts: DataFrame, **params) -> DataFrame:
    """Run leave-one-year-out cross-validation.

    Appends `baseline`, the mean count of the other years, and `predicted`, from a model trained on those years.
    """
    year_totals = (
        counts.groupBy("call_year")
        .agg(F.count("*").alias("rows"), F.sum("occurrences").alias("calls"))
        .collect()
    )
    if len(year_totals) < 2:
        return counts.limit(0).withColumns(
            {"baseline": F.lit(0.0), "predicted": F.lit(0.0)}
        )
    total_rows = sum(year.rows for year in year_totals)
    total_calls = sum(year.calls for year in year_totals)

    def predict_held_out_year(year: Row) -> DataFrame:
        model = fit(counts.filter(F.col("call_year") != year.call_year), **params).model
        baseline = F.lit((total_calls - year.calls) / (total_rows - year.rows))
        return model.transform(
            counts.filter(F.col("call_year") == year.call_year).withColumn(
                "baseline", baseline
            )
        )

    return union_all(
        _run_concurrently(counts.sparkSession, predict_held_out_year, year_totals)
    )


def compare_hidden_sizes(
    counts: DataFrame, sizes: Sequence[int] = (16, 64, 200), **params
) -> tuple[DataFrame, NeuralRegressionModel | None]:
    """Train a network with two hidden layers for each size, using the same train/validation split.

    Returns the metrics per size and the best model, or an empty DataFrame and None if either subset is empty.
    """
    spark = counts.sparkSession

    def run_trial(size: int) -> tuple[NeuralRegressionModel, dict[str, Row]]:
        fit_result = fit(counts, hiddenLayers=[size, size], **params)
        return fit_result.model, fit_result.metrics_by_subset()

    models, metrics = (
        dict(zip(sizes, values))
        for values in zip(*_run_concurrently(spark, run_trial, sizes))
    )
    if metrics[sizes[0]].keys() != {TRAIN, VALIDATION}:
        return create_small_table(spark, [], _TRIAL_SCHEMA), None
    best_size = min(sizes, key=lambda size: (metrics[size][VALIDATION].mse, size))
    trials = []
    for size, by_subset in metrics.items():
        train = by_subset[TRAIN]
        validation = by_subset[VALIDATION]
        row_counts = (train.count_rows + validation.count_rows, validation.count_rows)
        trials.append(
            (
                size,
                *row_counts,
                baseline_mse(by_subset),
                train.mse,
                validation.mse,
                size == best_size,
            )
        )
    return create_small_table(spark, trials, _TRIAL_SCHEMA), models[best_size]


def _run_concurrently(spark: SparkSession, task: Callable, items: Iterable) -> list:
    """Run independent fits in a thread pool, since a single fit leaves most of the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task), item) for item in items
        ]
        return [future.result() for future in futures]
