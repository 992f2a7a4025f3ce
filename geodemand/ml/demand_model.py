"""The demand model: a network that predicts a monthly count from month, call type and station."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from geodemand.ml import importance
from geodemand.ml.evaluation import regression_metrics
from geodemand.ml.model import NeuralRegressionModel
from geodemand.ml.regressor import NeuralRegressor
from geodemand.ml.splitting import VALIDATION, split_by_hash
from geodemand.operators import demand
from geodemand.operators.skew import skew_aware_join
from geodemand.storage import collect_or_materialize, create_small_table

CATEGORICAL_COLUMNS = ("call_type", "station_name")
INPUT_COLUMNS = ("call_month", *CATEGORICAL_COLUMNS)
# With three features, wider layers take longer to train without improving accuracy.
HIDDEN_LAYERS = (64, 64)
# The (center, scale) that a pretrained network expects for the month.
PRETRAINED_NUMERIC_SCALING = {"call_month": (6.5, 3.5)}

_HISTORY_SCHEMA = "epochs int, train_loss double, validation_loss double, kept boolean"


class FitResult(NamedTuple):
    """A trained model and its input rows, each tagged with its train/validation `subset`."""

    model: NeuralRegressionModel
    rows: DataFrame

    def scored(self) -> DataFrame:
        """Return the rows with the model's `predicted` column appended."""
        return self.model.transform(self.rows)

    def validation_rows(self) -> DataFrame:
        """Return the rows held out from training."""
        return self.rows.filter(F.col("subset") == VALIDATION)

    def metrics(self) -> DataFrame:
        """Compute regression metrics for each subset."""
        return regression_metrics(self.scored(), ["subset"])

    def metrics_by_subset(self) -> dict[str, Row]:
        """Collect the one or two rows of `metrics` into a dict keyed by subset."""
        return {row.subset: row for row in self.metrics().collect()}

    def importances(self) -> DataFrame:
        """Rank all inputs by importance. Levels absent from the training rows are listed with zero importance."""
        return importance.ranked(
            importance.compute_ablation_importances(self.model, self.rows)
        )

    def history(self) -> DataFrame:
        """Return the loss history, with `kept` marking the entry whose weights were selected."""
        best_entry = min(
            self.model.history, key=lambda entry: entry.score, default=None
        )
        entries = [(*entry, entry is best_entry) for entry in self.model.history]
        return create_small_table(self.rows.sparkSession, entries, _HISTORY_SCHEMA)


def fit(
    counts: DataFrame, input_cols: Sequence[str] = INPUT_COLUMNS, **params
) -> FitResult:
    """Fit a network to `occurrences` on an 80/20 train/validation split. `params` are passed to `NeuralRegressor`."""
    split_df = split_by_hash(counts, ["call_year", *input_cols])
    regressor = NeuralRegressor(
        inputCols=list(input_cols),
        labelCol="occurrences",
        predictionCol="predicted",
        validationIndicatorCol="held_out",
        **{"hiddenLayers": HIDDEN_LAYERS, **params},
    )
    return FitResult(
        regressor.fit(split_df.withColumn("held_out", F.col("subset") == VALIDATION)),
        split_df,
    )


def score_requests(
    requests: DataFrame, model: NeuralRegressionModel, counts: DataFrame
) -> DataFrame:
    """Append a prediction and a `known` flag: true if the month is valid and the type and station appear in `counts`."""
    flagged = requests
    for name in CATEGORICAL_COLUMNS:
        flagged = _with_membership_flag(
            flagged, collect_or_materialize(counts.select(name).distinct(), "levels")
        )
    is_known = F.expr(
        "(call_month BETWEEN 1 AND 12 AND has_call_type AND has_station_name) IS TRUE AS known"
    )
    flagged = flagged.select(*requests.columns, is_known)
    return (
        flagged.selectExpr("*", "double(NULL) AS predicted")
        if counts.isEmpty()
        else model.transform(flagged)
    )


def predict_expected_demand(
    counts: DataFrame, stations: DataFrame, **params
) -> DataFrame:
    """Return the `predicted` match count for every calendar month, type and station in a typical year.

    The training data includes months with no calls. The Poisson loss keeps predictions positive.
    """
    model = fit(
        demand.fill_missing_months(counts, stations), loss="poisson", **params
    ).model
    type_station_pairs = demand.cross_join_types_and_stations(counts, stations)
    return model.transform(
        type_station_pairs.selectExpr(
            "explode(sequence(1, 12)) AS call_month", *CATEGORICAL_COLUMNS
        )
    )


def predict_hours_of_week(hourly_counts: DataFrame, **params) -> DataFrame:
    """Fit a network to counts by station, weekday and hour, and append their `subset` and prediction."""
    time_cols = ["week_day", "hour_of_day"]
    # Cast to string to treat them as categorical: hours wrap around at midnight, and weekday numbers are not quantities.
    categorical_df = hourly_counts.withColumns(
        {name: F.col(name).cast("string") for name in time_cols}
    )
    scored = fit(categorical_df, ["station_name", *time_cols], **params).scored()
    return scored.withColumns({name: F.col(name).cast("int") for name in time_cols})


def model_from_connections(connections: DataFrame) -> NeuralRegressionModel:
    """Build the demand model from a pretrained network's connection table."""
    return NeuralRegressionModel.from_connections(
        connections, PRETRAINED_NUMERIC_SCALING, CATEGORICAL_COLUMNS
    ).setPredictionCol("predicted")


def with_unknown_input_count(
    requests: DataFrame, model: NeuralRegressionModel
) -> DataFrame:
    """Append `unknown_inputs`, the number of a row's categorical values that match no input node of the model."""
    flagged = requests
    for name, levels in model.encoding.categories.items():
        flagged = _with_membership_flag(
            flagged,
            create_small_table(requests.sparkSession, zip(levels), f"{name} string"),
        )
    unknown_count_sql = " + ".join(
        f"int(has_{name} IS NULL)" for name in model.encoding.categories
    )
    return flagged.select(
        *requests.columns, F.expr(unknown_count_sql).alias("unknown_inputs")
    )


def _with_membership_flag(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Append `has_<column>`: true if the row's value is in the single-column `lookup_df`, otherwise null."""
    (join_key,) = lookup_df.columns
    return skew_aware_join(
        df, lookup_df.withColumn(f"has_{join_key}", F.lit(True)), [join_key], "left"
    )
