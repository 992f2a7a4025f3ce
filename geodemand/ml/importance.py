"""Feature importance for neural networks: weight-based, ablation and permutation methods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodemand.ml.connections import BIAS, OUTPUT
from geodemand.ml.evaluation import regression_metrics
from geodemand.ml.model import NeuralRegressionModel
from geodemand.ml.network import Network
from geodemand.operators.columns import union_all
from geodemand.operators.ranking import with_row_index
from geodemand.storage import collect_or_materialize, create_small_table


def compute_weight_importances(connections: DataFrame) -> DataFrame:
    """Compute the `importance` of each `input_name` from weights alone (Gedeon, 1997), with one join per layer.

    A connection's share is its absolute weight divided by the sum of absolute weights into the same node, excluding
    biases. An input's importance is the sum, over all paths to the output, of the product of the shares.
    """
    edges = connections.filter(F.col("from_node") != BIAS)
    incoming_totals = edges.groupBy("layer_no", "to_node").agg(
        F.expr("sum(abs(weight)) AS inflow")
    )
    shares = edges.join(incoming_totals, ["layer_no", "to_node"]).selectExpr(
        "layer_no",
        "from_node",
        "to_node",
        "coalesce(try_divide(abs(weight), inflow), 0) AS share",
    )
    shares = collect_or_materialize(shares, "shares")
    node_importances = create_small_table(
        connections.sparkSession, [(OUTPUT, 1.0)], "to_node string, importance double"
    )
    for layer_no in range(shares.agg(F.max("layer_no")).first()[0] or 1, 0, -1):
        node_importances = (
            shares.filter(F.col("layer_no") == layer_no)
            .join(node_importances, "to_node", "left")
            .groupBy(F.col("from_node").alias("to_node"))
            .agg(F.expr("coalesce(sum(share * importance), 0) AS importance"))
        )
    return node_importances.toDF("input_name", "importance")


def compute_ablation_importances(
    model: NeuralRegressionModel, df: DataFrame
) -> DataFrame:
    """Compute the `importance` of each `input_name` as its share of the absolute prediction change under ablation.

    After a short training run, weight magnitudes still mostly reflect the random initialization, whereas their effect
    on predictions for real rows does not. An input is ablated by setting it to null, which acts as an average level or value.
    """
    model = _center_category_weights(model)
    columns = model.encoding.columns
    prediction_col = model.getPredictionCol()

    def ablate_column(name: str) -> Column:
        input_name = (
            F.lit(name)
            if name in model.encoding.numbers
            else F.concat(F.lit(f"{name}="), name)
        )
        values = [
            F.lit(None).alias(column) if column == name else column
            for column in columns
        ]
        return F.struct(input_name.alias("input_name"), *values)

    scored = model.transform(df.groupBy(*columns).agg(F.count("*").alias("rows")))
    ablated = scored.select(
        "rows",
        F.col(prediction_col).alias("with_all"),
        F.inline(F.array(*map(ablate_column, columns))),
    )
    total_abs_change = F.sum(
        F.col("rows") * F.abs(F.col(prediction_col) - F.col("with_all"))
    ).alias("moved")
    effects = collect_or_materialize(
        model.transform(ablated).groupBy("input_name").agg(total_abs_change).dropna(),
        "effects",
    )
    share = F.coalesce(
        F.try_divide("moved", effects.agg(F.sum("moved")).scalar()), F.lit(0.0)
    )
    return effects.select("input_name", share.alias("importance"))


def with_column_importance(importances: DataFrame) -> DataFrame:
    """Add each input's `source_column`, and `column_importance`, the sum over all inputs from that column."""
    inputs = collect_or_materialize(
        importances.withColumn(
            "source_column", F.substring_index("input_name", "=", 1)
        ),
        "importances",
    )
    totals = inputs.groupBy("source_column").agg(
        F.sum("importance").alias("column_importance")
    )
    return inputs.join(totals, "source_column").select(
        "input_name", "source_column", "importance", "column_importance"
    )


def ranked(importances: DataFrame) -> DataFrame:
    """Add column totals, the importance scaled by the maximum, and a rank with ties broken by input name."""
    inputs = with_column_importance(importances).selectExpr("*", "-importance AS order")
    indexed, _ = with_row_index(inputs, ["order", "input_name"], "position")
    return indexed.select(
        "input_name",
        "source_column",
        "importance",
        F.try_divide("importance", indexed.agg(F.max("importance")).scalar()).alias(
            "scaled_importance"
        ),
        "column_importance",
        F.expr("int(position + 1) AS importance_rank"),
    )


def compute_permutation_errors(
    model: NeuralRegressionModel, df: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Compute the model's error with each input column permuted across rows in turn (Breiman, 2001).

    On held-out rows, this shows whether a column improves accuracy, not just whether the model is sensitive to it.
    The permutation is a cyclic shift: rows are ordered by a hash of their `keys`, and each takes the next row's value.
    """
    columns = model.encoding.columns
    indexed, row_count = with_row_index(
        df.withColumn("_lot", F.hash(*keys)), ["_lot", *keys], "position"
    )
    shifted = indexed.select(
        F.pmod(F.col("position") - 1, row_count).alias("position"),
        F.struct(*columns).alias("donor"),
    )
    joined = indexed.join(shifted, "position")
    variants = [joined.withColumn("source_column", F.lit(None))]
    variants += [
        joined.withColumns({name: F.col("donor")[name], "source_column": F.lit(name)})
        for name in columns
    ]
    scored = model.transform(union_all(variants))
    metrics = collect_or_materialize(
        regression_metrics(
            scored, ["source_column"], label_col, model.getPredictionCol()
        ),
        "errors",
    )
    unpermuted_mse = metrics.filter(F.isnull("source_column")).select("mse").scalar()
    return metrics.filter(F.isnotnull("source_column")).select(
        "source_column",
        "count_rows",
        unpermuted_mse.alias("mse"),
        F.col("mse").alias("shuffled_mse"),
        F.try_divide("mse", unpermuted_mse).alias("error_factor"),
    )


def _center_category_weights(model: NeuralRegressionModel) -> NeuralRegressionModel:
    """Return a copy with each categorical column's mean weights moved into the biases, so no level is credited for them."""
    network = Network(model.network.sizes, model.network.parameters.copy())
    first_layer = network.layers()[0]
    offset = len(model.encoding.numbers)
    for num_levels in filter(None, map(len, model.encoding.categories.values())):
        mean_weights = first_layer[offset : offset + num_levels].mean(axis=0)
        first_layer[offset : offset + num_levels] -= mean_weights
        first_layer[-1] += mean_weights
        offset += num_levels
    return NeuralRegressionModel(
        model.encoding, network, model.log_output
    ).setPredictionCol(model.getPredictionCol())
