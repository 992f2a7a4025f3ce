"""Quality classifier using histogram gradient-boosted trees on document-level text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodemand.llm.arrays import lists_from_offsets
from geodemand.llm.boosting import TreeEnsemble, fit_boosted_trees
from geodemand.llm.columns import apply_in_chunks, text_or_empty
from geodemand.llm.sampling import sample_labelled_texts, get_labels_and_weights
from geodemand.llm.text_statistics import compute_text_statistics

SAMPLE_ROWS_PER_LABEL = 10_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    rows_per_label: int = SAMPLE_ROWS_PER_LABEL,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.2,
) -> TreeEnsemble:
    """Fit a binary classifier for the 0/1 column `label` of `labels`, joined to the texts of `docs` on `doc_id`.

    At most `rows_per_label` documents per class are sampled (see `sample_labelled_texts`) and reweighted to the
    original class proportions. Features are computed on the executors, so no text is collected for training. With
    a single class, predictions are close to that class; with no labelled text, they are 0.5.
    """
    examples_df = sample_labelled_texts(docs, labels, label, rows_per_label)
    features = apply_in_chunks(lambda: _feature_lists, text_or_empty(), "array<double>")
    sample = examples_df.select(
        "label",
        "label_rows",
        F.xxhash64("text").alias("hash"),
        features.alias("statistics"),
    )
    # Sort for reproducibility: floating-point sums depend on row order, which varies with the cluster.
    sample = sample.toArrow().sort_by([("label", "ascending"), ("hash", "ascending")])
    return fit_boosted_trees(
        np.array(sample["statistics"].to_pylist()),
        *get_labels_and_weights(sample),
        trees,
        depth,
        rate,
    )


def with_quality(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add `score`, the probability of label 1, computed only from the full `text`.

    Identical texts get the same score. Null and empty texts are scored with all features set to zero.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_feature_matrix(texts)))

    return docs.withColumn(
        "score", apply_in_chunks(lambda: score_texts, text_or_empty(), "double")
    )


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))


def _feature_lists(texts: pa.Array) -> pa.Array:
    features = _feature_matrix(texts)
    return lists_from_offsets(
        features.ravel(), np.arange(len(features) + 1) * features.shape[1]
    )
