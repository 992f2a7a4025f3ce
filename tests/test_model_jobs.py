"""Test model jobs by evaluating their accuracy on held-out rows."""

import math

import numpy as np
import pytest

from geodemand.ml.demand_model import INPUT_COLUMNS
from geodemand.ml.model import load_published_model
from geodemand.operators.matching import COUNT_KEYS
from geodemand.plans import models
from geodemand.sources.versioned import BatchTable
from geodemand.storage import create_small_table
from tests.compare import run_query, collect_sorted_rows

KEYS = list(COUNT_KEYS)


@pytest.fixture(scope="module")
def counts(small_city):
    return run_query(small_city, "FROM counts")


@pytest.fixture(scope="module")
def latest_year(counts):
    return counts[counts.call_year == counts.call_year.max()]


def assert_same_counts(result, expected):
    assert (
        result.set_index(KEYS).occurrences.to_dict()
        == expected.set_index(KEYS).occurrences.to_dict()
    )
    assert len(result) == len(expected)


def error_ratio(scored, baseline):
    assert np.isfinite(scored.predicted).all()
    return ((scored.predicted - scored.occurrences) ** 2).mean() / (
        (baseline - scored.occurrences) ** 2
    ).mean()


def validation_error_ratio(scored, feature_columns):
    train = scored[scored.subset == "train"]
    validation = scored[scored.subset == "validation"]
    assert abs(len(train) - 0.8 * len(scored)) <= 2 * math.sqrt(len(scored)) and len(
        train
    ) + len(validation) == len(scored)
    assert (scored.groupby(list(feature_columns)).predicted.nunique() == 1).all()
    return error_ratio(validation, train.occurrences.mean())


def test_demand_model_halves_mean_baseline_mse(spark, small_city, counts):
    scored = models.train_demand_model(spark, small_city).toPandas()
    assert_same_counts(scored, counts)
    assert validation_error_ratio(scored, INPUT_COLUMNS) <= 0.5


def test_validation_metrics_cover_all_counts(spark, small_city, counts):
    metrics = (
        models.validation_metrics(spark, small_city).toPandas().set_index("subset")
    )
    assert (metrics.count_rows.sum(), metrics.total_occurrences.sum()) == (
        len(counts),
        counts.occurrences.sum(),
    )
    assert metrics.r2["validation"] >= 0.5 and (metrics.mae <= metrics.rmse).all()


def test_training_keeps_weights_with_lowest_validation_loss(spark, tiny_city):
    history = models.training_history(spark, tiny_city).toPandas()
    assert history.epochs[0] == 0 and (history.epochs.diff().dropna() > 0).all()
    assert list(history.validation_loss[history.kept]) == [
        history.validation_loss.min()
    ]


def test_every_feature_has_normalized_importance_and_rank(spark, odd_city):
    features_expr = (
        "['call_month', 'call_type=' || call_type, 'station_name=' || station_name]"
    )
    features = run_query(
        odd_city, f"SELECT DISTINCT unnest({features_expr}) AS name FROM counts"
    )
    ranked = (
        models.variable_importance(spark, odd_city)
        .toPandas()
        .sort_values("importance_rank")
    )
    assert sorted(ranked.input_name) == sorted(features.name)
    assert (
        list(ranked.importance_rank) == list(range(1, len(features) + 1))
        and ranked.importance.is_monotonic_decreasing
    )
    assert (
        ranked.importance.sum() == pytest.approx(1) and ranked.importance.nunique() > 1
    )
    np.testing.assert_allclose(
        ranked.scaled_importance, ranked.importance / ranked.importance.max()
    )
    np.testing.assert_allclose(
        ranked.column_importance,
        ranked.groupby("source_column").importance.transform("sum"),
    )


def test_most_frequent_call_type_and_station_have_highest_importance(
    spark, small_city, counts
):
    ranked = (
        models.variable_importance(spark, small_city)
        .toPandas()
        .sort_values("importance_rank")
    )
    top_features = ranked.groupby("source_column").input_name.first()
    for column in ("call_type", "station_name"):
        assert (
            top_features[column]
            == f"{column}={counts.groupby(column).occurrences.sum().idxmax()}"
        )


def test_request_predictions_correlate_with_observed_means(spark, small_city, counts):
    predictions = models.predict_requests(spark, small_city).toPandas()
    assert sorted(predictions.request_id) == sorted(
        run_query(small_city, "FROM forecast_requests").request_id
    )
    is_seen = predictions.call_type.isin(
        counts.call_type
    ) & predictions.station_name.isin(counts.station_name)
    assert (
        predictions.known == (is_seen & predictions.call_month.between(1, 12))
    ).all() and np.isfinite(predictions.predicted).all()
    means = counts.groupby(list(INPUT_COLUMNS)).occurrences.mean().reset_index()
    observed = predictions.drop_duplicates(list(INPUT_COLUMNS)).merge(means)
    assert observed.predicted.corr(observed.occurrences) >= 0.7


def test_forecast_matches_zero_filled_history_and_overwrites_only_target_year(
    spark, small_city, counts, tmp_path
):
    year = int(counts.call_year.max()) + 1
    forecast_table = BatchTable(spark, f"{tmp_path}/forecasts", models.FORECAST_SCHEMA)
    for existing_year in (year - 1, year):
        forecast_table.write(
            create_small_table(
                spark, [(existing_year, 1, "Aid", "A", -1.0)], models.FORECAST_SCHEMA
            ),
            existing_year,
        )
    forecast = models.forecast_next_year(spark, small_city, str(tmp_path)).toPandas()
    parquet_df = spark.read.parquet(f"{tmp_path}/forecasts")
    assert collect_sorted_rows(
        parquet_df.where("predicted < 0").select("forecast_year")
    ) == [(year - 1,)]
    assert (forecast.forecast_year == year).all()
    assert (
        len(forecast)
        == 12
        * counts.call_type.nunique()
        * run_query(small_city, "FROM stations").station_name.nunique()
    )

    month_index = counts.call_year * 12 + counts.call_month
    num_years = (month_index.max() - month_index.min() + 1) / 12
    totals = counts.groupby(list(INPUT_COLUMNS)).occurrences.sum().reset_index()
    means = forecast.merge(totals, how="left").occurrences.fillna(0) / num_years
    assert forecast.predicted.sum() == pytest.approx(means.sum(), rel=0.25)
    assert ((forecast.predicted - means) ** 2).mean() <= means.var() / 2


def test_backtest_outperforms_historical_mean(spark, small_city, counts, latest_year):
    backtest = models.backtest_latest_year(spark, small_city).toPandas()
    assert_same_counts(backtest, latest_year)
    prior_year_counts = (
        backtest[KEYS]
        .merge(counts.assign(call_year=counts.call_year + 1), how="left")
        .occurrences.fillna(0)
    )
    assert (backtest.prior_occurrences == prior_year_counts).all()
    assert (
        error_ratio(backtest, counts.drop(latest_year.index).occurrences.mean()) <= 0.6
    )


def test_upper_bounds_meet_coverage_and_outperform_constant_bound(
    spark, small_city, latest_year
):
    bounds = models.demand_upper_bounds(spark, small_city).toPandas()
    assert_same_counts(bounds, latest_year)

    def pinball_loss(bound):
        return np.maximum(
            0.9 * (bounds.occurrences - bound), 0.1 * (bound - bounds.occurrences)
        ).mean()

    assert (
        bounds.upper_bound.min() >= 1
        and (bounds.occurrences <= bounds.upper_bound).mean() >= 0.8
    )
    assert pinball_loss(bounds.upper_bound) <= 0.7 * min(
        map(pinball_loss, bounds.occurrences.unique())
    )


def test_cross_validation_holds_out_each_year(spark, small_city, counts, tmp_path):
    folds = models.cross_validate_demand_model(
        spark, small_city, str(tmp_path)
    ).toPandas()
    assert_same_counts(folds, counts)
    assert error_ratio(folds, folds.baseline) <= 0.5
    fold_errors_df = spark.read.parquet(f"{tmp_path}/fold_errors")
    mse_by_year = dict(fold_errors_df.select("call_year", "mse").collect())
    for year, fold in folds.groupby("call_year"):
        np.testing.assert_allclose(
            fold.baseline, counts[counts.call_year != year].occurrences.mean()
        )
        assert mse_by_year[year] == pytest.approx(
            ((fold.predicted - fold.occurrences) ** 2).mean()
        )


def test_tuning_saves_model_with_lowest_validation_mse(
    spark, small_city, counts, tmp_path
):
    trials = models.tune_demand_model(spark, small_city, str(tmp_path)).toPandas()
    assert (
        list(trials.hidden_units) == [16, 64, 200]
        and (trials.count_rows == len(counts)).all()
    )
    (best_trial,) = trials[trials.chosen].itertuples()
    assert (
        best_trial.validation_mse
        == trials.validation_mse.min()
        <= best_trial.baseline_mse / 2
    )
    assert (
        load_published_model(spark, f"{tmp_path}/model").network.sizes[1:3]
        == [best_trial.hidden_units] * 2
    )


def test_hourly_model_trains_on_zero_filled_grid(spark, small_city):
    scored = models.hourly_demand_model(spark, small_city).toPandas()
    group_keys = "call_year, station_name, isodow(call_time), hour(call_time)"
    hourly_counts = run_query(
        small_city, f"SELECT {group_keys}, count(*) FROM matches GROUP BY ALL"
    )
    assert (
        len(scored)
        == hourly_counts.call_year.nunique()
        * hourly_counts.station_name.nunique()
        * 168
    )
    assert sorted(
        scored[scored.occurrences > 0].iloc[:, :5].to_numpy().tolist()
    ) == sorted(hourly_counts.to_numpy().tolist())
    assert (
        validation_error_ratio(scored, ["station_name", "week_day", "hour_of_day"])
        <= 0.8
    )


def test_permuting_call_type_or_station_increases_validation_error(spark, small_city):
    errors_df = models.shuffled_input_errors(spark, small_city)
    factors = dict(errors_df.select("source_column", "error_factor").collect())
    assert (
        factors.keys() == set(INPUT_COLUMNS)
        and min(factors["call_type"], factors["station_name"]) > 1.5
    )
