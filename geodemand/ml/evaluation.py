"""Regression evaluation metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from geodemand.ml.splitting import TRAIN, VALIDATION


def regression_metrics(
    scored: DataFrame,
    group_cols: Sequence[str],
    label_col: str = "occurrences",
    prediction_col: str = "predicted",
) -> DataFrame:
    """Compute each group's row count, label sum, mean and variance, and error metrics in a single pass.

    `r2` is null for groups in which all labels are equal.
    """
    error = F.col(prediction_col) - F.col(label_col)
    aggregated = scored.groupBy(*group_cols).agg(
        F.count("*").alias("count_rows"),
        F.sum(label_col).alias(f"total_{label_col}"),
        F.avg(label_col).alias("target_mean"),
        F.var_pop(label_col).alias("target_variance"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error * error).alias("mse"),
    )
    return aggregated.selectExpr(
        "*", "sqrt(mse) AS rmse", "1 - try_divide(mse, target_variance) AS r2"
    )


def baseline_mse(metrics_by_subset: Mapping[str, Row]) -> float:
    """Return the validation MSE of a baseline that always predicts the training mean."""
    train = metrics_by_subset[TRAIN]
    validation = metrics_by_subset[VALIDATION]
    return (
        validation.target_variance + (validation.target_mean - train.target_mean) ** 2
    )
