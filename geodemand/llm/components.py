"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodemand.operators.skew import skew_aware_join
from geodemand.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` in the edge list (`node`, `other`) a `label`, a representative node of its component.

    In each iteration, every node is labeled with the minimum of itself and its neighbors under a pseudo-random
    ordering, and nodes with the same label are contracted. The graph shrinks by a constant factor per iteration, so
    even long chains converge quickly. Each iteration is materialized to bound recomputation after an executor is
    lost, and joins on high-degree nodes are salted.
    """
    edges, label_maps = _stored(edges), []
    while not label_maps or not edges.isEmpty():
        symmetric_edges = edges.union(edges.select("other", "node"))
        min_priority = F.least(
            _node_priority("node", len(label_maps)),
            _node_priority("other", len(label_maps)),
        )
        label_map = symmetric_edges.groupBy("node").agg(
            F.min(min_priority)["name"].alias("label"), F.count("*").alias("degree")
        )
        label_map = materialize(label_map, "names")
        label_maps.append(label_map)
        for _ in ("node", "other"):
            edges = skew_aware_join(
                edges, label_map, ["node"], sizes="degree"
            ).selectExpr("other AS node", "label AS other")
        edges = _stored(edges)

    labels = label_maps.pop().drop("degree")
    for label_map in reversed(label_maps):
        joined = skew_aware_join(
            label_map, labels.toDF("label", "later"), ["label"], "left"
        )
        labels = materialize(
            joined.select("node", F.coalesce("later", "label").alias("label")), "labels"
        )
    return labels


def _node_priority(node_col: str, iteration: int) -> Column:
    return F.struct(
        F.xxhash64(node_col, F.lit(iteration)).alias("order"),
        F.col(node_col).alias("name"),
    )


def _stored(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return materialize(
        edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct(),
        "links",
    )
