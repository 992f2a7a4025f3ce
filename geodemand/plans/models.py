"""Jobs that prepare training data from the monthly counts, and train, evaluate and apply demand models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.ml import demand_model, importance, selection
from geodemand.ml.adadelta import continue_training
from geodemand.ml.codes import CategoryIndexer
from geodemand.ml.demand_model import CATEGORICAL_COLUMNS, PRETRAINED_NUMERIC_SCALING
from geodemand.ml.drift import compute_input_drift
from geodemand.ml.evaluation import regression_metrics
from geodemand.ml.model import publish_model, load_published_model
from geodemand.ml.splitting import DEFAULT_SPLIT_RATIOS, split_exactly
from geodemand.operators.corrections import deduplicate_deliveries
from geodemand.operators.demand import count_by_hour_of_week
from geodemand.operators.matching import COUNT_KEYS, count_by_month, match_calls
from geodemand.plans.inputs import InputTables
from geodemand.sources.replacing import write_parquet
from geodemand.sources.versioned import BatchTable
from geodemand.storage import materialize, output_path

FORECAST_SCHEMA = "forecast_year int, call_month int, call_type string, station_name string, predicted double"


def encode_categoricals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label-encode call type and station in the monthly counts. The mappings are saved in `<out_dir>/codes`."""
    counts = InputTables(spark, data_dir).counts()
    indexer = CategoryIndexer.fit(counts, output_path(spark, out_dir, "codes"))
    return indexer.encode(
        counts, {"call_type": "type_code", "station_name": "station_code"}
    )


def split_monthly_counts(
    spark: SparkSession,
    data_dir: str,
    ratios: Mapping[str, float] = DEFAULT_SPLIT_RATIOS,
) -> DataFrame:
    """Assign the monthly counts to named splits of exact sizes, by default 80% training and 20% validation."""
    return split_exactly(
        count_by_month(InputTables(spark, data_dir).matches()), COUNT_KEYS, ratios
    )


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the demand model and return the monthly counts with their split and prediction."""
    return demand_model.fit(InputTables(spark, data_dir).counts()).scored()


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the demand model and return its regression metrics for the training and validation sets."""
    metrics = demand_model.fit(InputTables(spark, data_dir).counts()).metrics()
    return metrics.select(
        "subset",
        "count_rows",
        "total_occurrences",
        "target_variance",
        "mse",
        "rmse",
        "mae",
        "r2",
    )


def variable_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the demand model and rank its features by importance."""
    return demand_model.fit(InputTables(spark, data_dir).counts()).importances()


def shuffled_input_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the demand model and measure the increase in validation error when month, type or station is permuted."""
    fit = demand_model.fit(InputTables(spark, data_dir).counts())
    return importance.compute_permutation_errors(
        fit.model, fit.validation_rows(), COUNT_KEYS, "occurrences"
    )


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the demand model and return its MSE history, to diagnose why training stopped."""
    return demand_model.fit(
        count_by_month(InputTables(spark, data_dir).matches())
    ).history()


def predict_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the demand model, save it to `<out_dir>/model`, and score the forecast requests with the reloaded model."""
    inputs = InputTables(spark, data_dir)
    model_path = output_path(spark, out_dir, "model")
    counts = inputs.counts()
    publish_model(spark, demand_model.fit(counts).model, model_path)
    return demand_model.score_requests(
        inputs.table("forecast_requests"),
        load_published_model(spark, model_path),
        counts,
    )


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift in month, type and station between the call log's matches and the live feed's."""
    inputs = InputTables(spark, data_dir)
    feed_matches = match_calls(
        materialize(deduplicate_deliveries(inputs.table("call_feed")), "deliveries"),
        inputs.station_index,
    )
    return compute_input_drift(
        inputs.matches(), feed_matches, demand_model.INPUT_COLUMNS
    )


def forecast_next_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast next year's calls per month, type and station, overwriting that year in `<out_dir>/forecasts`."""
    inputs = InputTables(spark, data_dir)
    counts = inputs.counts()
    forecast_table = BatchTable(
        spark, output_path(spark, out_dir, "forecasts"), FORECAST_SCHEMA
    )
    forecast_year = (counts.agg(F.max("call_year")).first()[0] or 0) + 1
    predictions = demand_model.predict_expected_demand(counts, inputs.stations())
    forecast_table.write(
        predictions.withColumn("forecast_year", F.lit(forecast_year)),
        batch=forecast_year,
    )
    return forecast_table.read([forecast_year]).drop("batch")


def backtest_latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest year's counts with prior-year counts and predictions from a model fit on earlier years."""
    counts = InputTables(spark, data_dir).counts()
    predictions = selection.with_prior_year(
        selection.predict_latest_year(counts), counts
    )
    return predictions.select(
        *COUNT_KEYS, "occurrences", "prior_occurrences", "predicted"
    )


def demand_upper_bounds(
    spark: SparkSession, data_dir: str, quantile: float = 0.9
) -> DataFrame:
    """Return the latest year's counts with upper bounds predicted by quantile regression on earlier years."""
    predictions = selection.predict_latest_year(
        InputTables(spark, data_dir).counts(), loss="quantile", quantile=quantile
    )
    # Counts are integers >= 1, so their quantiles are too; round and clamp the prediction accordingly.
    return predictions.selectExpr(
        *COUNT_KEYS, "occurrences", "greatest(round(predicted), 1D) AS upper_bound"
    )


def cross_validate_demand_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return leave-one-year-out cross-validation predictions and write per-fold metrics to `<out_dir>/fold_errors`."""
    predictions = materialize(
        selection.cross_validate(InputTables(spark, data_dir).counts()), "folds"
    )
    write_parquet(
        regression_metrics(predictions, ["call_year"]),
        output_path(spark, out_dir, "fold_errors"),
    )
    return predictions


def tune_demand_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare three hidden layer configurations on the same split and save the best model to `<out_dir>/model`."""
    trials, best_model = selection.compare_hidden_sizes(
        InputTables(spark, data_dir).counts()
    )
    if best_model:
        publish_model(spark, best_model, output_path(spark, out_dir, "model"))
    return trials


def hourly_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on yearly match counts per station, weekday and hour, and return each count with its prediction."""
    return demand_model.predict_hours_of_week(
        count_by_hour_of_week(InputTables(spark, data_dir).matches())
    )


def score_with_given_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the pretrained network and count its unseen categories (call type and station)."""
    inputs = InputTables(spark, data_dir)
    model = demand_model.model_from_connections(inputs.table("net_weights"))
    predictions = model.transform(inputs.table("forecast_requests"))
    return demand_model.with_unknown_input_count(predictions, model).select(
        "request_id", "unknown_inputs", "predicted"
    )


def evaluate_given_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the pretrained network against the monthly counts, per year and overall."""
    inputs = InputTables(spark, data_dir)
    predictions = demand_model.model_from_connections(
        inputs.table("net_weights")
    ).transform(count_by_month(inputs.matches()))
    periods = F.expr("explode(array(string(call_year), 'all'))")
    metrics = regression_metrics(predictions.withColumn("period", periods), ["period"])
    return metrics.select(
        "period", "count_rows", "mean_error", "mae", "mse", "rmse", "r2"
    )


def given_network_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances from the pretrained network's weights."""
    weights = InputTables(spark, data_dir).table("net_weights")
    return importance.with_column_importance(
        importance.compute_weight_importances(weights)
    )


def continue_network_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, steps: int = 20
) -> DataFrame:
    """Return the pretrained network after `steps` ADADELTA steps. A rerun resumes from `<out_dir>/training_state`."""
    inputs = InputTables(spark, data_dir)
    state_folder = output_path(spark, out_dir, "training_state")
    return continue_training(
        inputs.table("net_weights"),
        inputs.counts(),
        PRETRAINED_NUMERIC_SCALING,
        CATEGORICAL_COLUMNS,
        "occurrences",
        state_folder,
        steps,
    )
