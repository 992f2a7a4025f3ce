import math
import tracemalloc

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from geodemand.ml import importance, shards
from geodemand.ml.evaluation import regression_metrics
from geodemand.ml.network import EncodedRows, FeatureEncoding, Loss, Network
from geodemand.ml.regressor import LOSSES, NeuralRegressor
from geodemand.storage import materialize, create_small_table
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def planted(spark):
    """Ten years of synthetic data: label = station * type * seasonality + noise, with one uninformative feature."""
    df = spark.range(10 * 12 * 4 * 8).selectExpr(
        "int(id % 12) AS month",
        "concat('type ', id div 12 % 4) AS type",
        "concat('station ', id div 48 % 8) AS station",
        "string(pmod(hash(id, 1), 3)) AS useless",
        "(1 + id div 12 % 4) * (1 + id div 48 % 8) * (2 + sin(id % 12 / 2)) + hash(id, 2) / 2e9 AS label",
        "pmod(hash(id, 3), 5) = 0 AS held_out",
    )
    return materialize(df, "planted")


@pytest.fixture(scope="module")
def pipeline(planted):
    return Pipeline(
        stages=[NeuralRegressor(validationIndicatorCol="held_out", tol=0.2)]
    ).fit(planted)


@pytest.fixture(scope="module")
def model(pipeline):
    return pipeline.stages[0]


@pytest.mark.parametrize("name", LOSSES)
def test_gradients_match_finite_differences(name):
    rng = np.random.default_rng(9)
    loss = Loss(name, 0.9)
    layer_sizes = [7, 4, 3, 1]
    one_hot_indices = np.column_stack(
        [rng.choice([-1, 2, 3, 4], 30), rng.choice([-1, 5, 6], 30)]
    )
    inputs = EncodedRows(rng.normal(size=(30, 2)), one_hot_indices)
    labels = rng.random(30)
    parameters = rng.normal(0.1, 0.5, 8 * 4 + 5 * 3 + 4)

    def total_loss(weights):
        return loss.value(Network(layer_sizes, weights).output(inputs), labels).sum()

    perturbations = np.eye(len(parameters)) * 1e-6
    numerical_gradient = [
        (total_loss(parameters + delta) - total_loss(parameters - delta)) / 2e-6
        for delta in perturbations
    ]
    gradient = Network(layer_sizes, parameters).gradient(
        inputs, lambda output: loss.slope(output, labels)
    )
    np.testing.assert_allclose(gradient, numerical_gradient, rtol=1e-5, atol=1e-6)


def test_learns_synthetic_signal_and_restores_best_weights(model, planted):
    metrics_df = regression_metrics(
        model.transform(planted), ["held_out"], "label", "prediction"
    )
    metrics = {row.held_out: row for row in metrics_df.collect()}
    assert metrics[True].r2 > 0.99
    best_entry = min(model.history, key=lambda entry: entry.validation_loss)
    assert best_entry[1:] == pytest.approx(
        (metrics[False].mse, metrics[True].mse), rel=1e-3
    )


def test_metrics_match_spark_regression_evaluator(planted):
    predictions_df = planted.withColumn(
        "prediction", F.col("label") * 0.9 + F.col("month")
    )
    metrics = regression_metrics(predictions_df, [], "label", "prediction").first()
    for name in ("mse", "rmse", "mae", "r2"):
        assert metrics[name] == pytest.approx(
            RegressionEvaluator(metricName=name).evaluate(predictions_df)
        )


def test_predictions_are_deterministic_and_finite(spark, settings, model, planted):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    schema = "month int, type string, station string, useless string"
    edge_case_df = create_small_table(
        spark, [(None, None, None, None), (2**31 - 1, "new", "", "0")] * 3, schema
    )
    predictions_df = model.transform(
        planted.select(*edge_case_df.columns).union(edge_case_df)
    )
    assert (
        predictions_df.distinct().count()
        == predictions_df.select(*edge_case_df.columns).distinct().count()
    )
    assert all(math.isfinite(row.prediction) for row in predictions_df.collect())


def test_pipeline_save_and_load_preserves_predictions(
    pipeline, model, planted, tmp_path
):
    pipeline.save(f"{tmp_path}/model")
    loaded = PipelineModel.load(f"{tmp_path}/model")
    assert collect_sorted_rows(loaded.transform(planted)) == collect_sorted_rows(
        model.transform(planted)
    )
    assert loaded.stages[0].history == model.history


def test_weights_are_independent_of_partitioning_and_validation_labels(planted):
    regressor = NeuralRegressor(
        validationIndicatorCol="held_out", hiddenLayers=[8], maxEpochs=20
    )
    modified_df = planted.withColumn(
        "label", F.expr("if(held_out, label + 1, label)")
    ).repartition(5)
    baseline_model = regressor.fit(planted)
    modified_model = regressor.fit(modified_df)
    assert [entry.epochs for entry in baseline_model.history] == [0, 20]
    np.testing.assert_allclose(
        baseline_model.network.parameters, modified_model.network.parameters, atol=1e-4
    )


def test_learns_every_level_of_high_cardinality_feature(spark):
    df = spark.range(20_000).selectExpr(
        "string(id) AS x", "double(pmod(hash(id), 3)) AS label"
    )
    model = NeuralRegressor(hiddenLayers=[64, 16], maxEpochs=480).fit(df)
    assert len(model.encoding.input_names) == 20_000
    assert model.transform(df).filter("round(prediction) <> label").count() == 0


def test_gradient_does_not_allocate_dense_one_hot_matrix():
    rng = np.random.default_rng(1)
    num_levels = 2_000
    num_rows = 100_000
    network = Network([num_levels, 8, 1], rng.normal(size=(num_levels + 1) * 8 + 9))
    inputs = EncodedRows(
        np.zeros((num_rows, 0)), rng.integers(num_levels, size=(num_rows, 1))
    )
    tracemalloc.start()
    network.gradient(inputs, lambda output: output)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < num_levels * num_rows / 4


def test_early_stopping_waits_until_validation_loss_stops_improving(model):
    *earlier_losses, penultimate_loss, final_loss = (
        entry.validation_loss for entry in model.history
    )
    assert min(penultimate_loss, final_loss) >= min(earlier_losses)


def test_deep_network_weight_importances_match_matrix_product(spark, planted):
    model = NeuralRegressor(
        validationIndicatorCol="held_out", hiddenLayers=[6, 5, 4], maxEpochs=5
    ).fit(planted)
    magnitudes = [np.abs(layer[:-1]) for layer in model.network.layers()]
    expected = np.linalg.multi_dot(
        [weights / weights.sum(axis=0) for weights in magnitudes]
    )[:, 0]
    actual = dict(
        importance.compute_weight_importances(model.connections(spark)).collect()
    )
    assert actual == pytest.approx(dict(zip(model.encoding.input_names, expected)))


def test_uninformative_feature_has_lowest_ablation_importance(model, planted):
    importances_df = importance.with_column_importance(
        importance.compute_ablation_importances(model, planted)
    )
    importance_by_column = dict(
        importances_df.select("source_column", "column_importance").collect()
    )
    assert sum(importance_by_column.values()) == pytest.approx(1)
    assert importance_by_column.pop("useless") < min(importance_by_column.values()) / 2


def test_permutation_increases_error_only_for_informative_features(model, planted):
    errors_df = importance.compute_permutation_errors(
        model, planted.filter("held_out"), ["label"], "label"
    )
    error_factors = dict(errors_df.select("source_column", "error_factor").collect())
    assert error_factors.pop("useless") < 1.5 and error_factors.keys() == {
        "month",
        "type",
        "station",
    }
    assert min(error_factors.values()) > 10


def test_tree_aggregation_sums_across_many_shards(spark):
    df = spark.range(400).selectExpr(
        "id AS x", f"double(id) AS {shards.LABEL}", f"false AS {shards.HELD_OUT}"
    )
    with shards.ShardedDataset(
        shards.aggregate_duplicate_rows(df, ["x"]),
        FeatureEncoding({"x": (0, 1)}, {}),
        400,
        10,
    ) as dataset:
        assert dataset.total(
            lambda shard: np.array([1, shard.label.sum()])
        ).tolist() == [40, sum(range(400))]


def test_shards_are_recomputed_identically_after_cache_eviction(spark):
    def fingerprint(shard):
        return np.array(
            [(shard.number + 1) * shard.label @ np.arange(len(shard.label))]
        )

    df = spark.range(2000).selectExpr(
        "id AS x", f"double(id) AS {shards.LABEL}", f"false AS {shards.HELD_OUT}"
    )
    with shards.ShardedDataset(
        shards.aggregate_duplicate_rows(df, ["x"]),
        FeatureEncoding({"x": (0, 1)}, {}),
        2000,
    ) as dataset:
        original_fingerprint = dataset.total(fingerprint)
        spark.catalog.clearCache()
        assert dataset.count > 1 and dataset.total(fingerprint) == original_fingerprint


@pytest.mark.parametrize("params", [{"loss": "hinge"}, {"hiddenLayers": []}])
def test_rejects_invalid_network_params(planted, params):
    with pytest.raises(ValueError, match="A network"):
        NeuralRegressor(**params).fit(planted)
