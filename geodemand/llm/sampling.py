"""Bounded, deterministic stratified sampling of labelled rows for training classifiers."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodemand.llm.columns import text_or_empty
from geodemand.storage import materialize

_HASH_RANGE = 1 << 52
_OVERSAMPLING_FACTOR = 2
_ROW_OVERHEAD_BYTES = 64


def sample_texts(df: DataFrame, bytes_per_label: int) -> DataFrame:
    """Sample distinct, untruncated `text` values per `label` until they reach `bytes_per_label`. See `_sample_per_label`."""
    return _sample_per_label(
        df, "text", bytes_per_label, F.octet_length("text") + _ROW_OVERHEAD_BYTES
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, rows_per_label: int
) -> DataFrame:
    """Return `text`, `label` and `label_rows` for at most `rows_per_label` documents from each of classes 0 and 1.

    `label_rows` is the class size before sampling. Other labels, null labels and null ids are ignored. An id
    with both labels is an example of each class, and an id with several texts uses the one that sorts first. The
    sampled ids are broadcast so that only the sampled texts are shuffled.
    """
    valid_df = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_df = valid_df.where(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    class_size = _lookup_by_label(
        dict(valid_df.groupBy("label").count().collect())
    ).cast("long")
    sampled_ids_df = _sample_per_label(valid_df, "doc_id", rows_per_label, F.lit(1))
    examples_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_ids_df), "doc_id"
    )
    examples_df = examples_df.groupBy("doc_id", "label").agg(
        F.min("text").alias("text")
    )
    return examples_df.select("text", "label", class_size.alias("label_rows"))


def get_labels_and_weights(sample: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the labels of collected `sample_labelled_texts` rows and mean-1 weights that restore class proportions."""
    labels = sample["label"].to_numpy()
    weights = sample["label_rows"].to_numpy() / np.bincount(labels)[labels]
    return labels, weights * len(labels) / max(weights.sum(), 1)


def _sample_per_label(
    df: DataFrame, key_col: str, budget: int, cost: Column
) -> DataFrame:
    """Sample distinct rows per non-null `label`, ordered by the hash of `key_col`, until their `cost` reaches `budget`.

    The row that reaches the budget is the last one included. The sample is independent of row order and
    partitioning. A hash prefilter keeps about twice the budget, and only the labels, hashes and costs of those
    rows are collected.
    """
    key_hash = F.pmod(F.xxhash64(key_col), F.lit(_HASH_RANGE))
    df = df.where(F.isnotnull("label")).withColumns({"ticket": key_hash, "cost": cost})
    fractions = {
        label: _OVERSAMPLING_FACTOR * budget / total
        for label, total in df.groupBy("label").agg(F.sum("cost")).collect()
    }
    candidates_df = materialize(
        df.where(
            F.col("ticket") < _HASH_RANGE * _lookup_by_label(fractions)
        ).distinct(),
        "sample",
    )
    costs_pdf = (
        candidates_df.select("label", "ticket", "cost")
        .toArrow()
        .to_pandas()
        .sort_values("ticket")
    )
    costs_pdf = costs_pdf[
        costs_pdf.groupby("label")["cost"].cumsum() - costs_pdf["cost"] < budget
    ]
    hash_threshold = _lookup_by_label(
        costs_pdf.groupby("label")["ticket"].max().to_dict()
    )
    return candidates_df.where(F.col("ticket") <= hash_threshold).drop("ticket", "cost")


def _lookup_by_label(values: dict) -> Column:
    if not values:
        return F.lit(None)
    return F.create_map(*map(F.lit, chain.from_iterable(values.items())))[
        F.col("label")
    ]
