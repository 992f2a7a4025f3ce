"""Toxicity classification by compression distance.

Each window of a text is compressed with two dictionaries, one trained on toxic text and one on non-toxic text.
A window is flagged if the toxic dictionary saves at least a threshold number of bytes. Logistic regression maps the
count and fraction of flagged windows to a probability. Threshold and coefficients are calibrated by cross-validation.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geodemand.llm.arrays import list_offsets, sizes_to_offsets
from geodemand.llm.boosting import sigmoid
from geodemand.llm.class_dictionaries import (
    ClassDictionaries,
    train_dictionaries,
    encode_words,
)
from geodemand.llm.columns import apply_in_chunks, text_or_empty
from geodemand.llm.sampling import (
    sample_labelled_texts,
    get_labels_and_weights,
    sample_texts,
)
from geodemand.storage import materialize

SAMPLE_ROWS_PER_LABEL = 2_000
SAMPLE_BYTES_PER_LABEL = 3 << 20

_NUM_FOLDS = 4
_THRESHOLDS = range(1, 13)
_L2_REGULARIZATION = 0.05
_NEWTON_STEPS = 25


class ToxicityModel(NamedTuple):
    """Per-class dictionaries, the byte-savings threshold for flagging a window, and logistic coefficients (`curve`)."""

    dictionaries: ClassDictionaries
    threshold: int
    curve: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        savings = self.dictionaries.savings(encode_words(texts))
        return pa.array(
            sigmoid(_calibration_features(savings, self.threshold) @ self.curve)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    rows_per_label: int = SAMPLE_ROWS_PER_LABEL,
    bytes_per_label: int = SAMPLE_BYTES_PER_LABEL,
) -> ToxicityModel:
    """Fit a model that predicts the binary `label` column of `labels` from the texts in `docs`, joined on `doc_id`.

    Zstandard trains on a single machine, so a sample is collected to the driver: at most `rows_per_label` full texts
    per class (see `sample_labelled_texts`), stopping once they reach `bytes_per_label`. With only one class, every
    text scores close to that class. With no labelled texts, every text scores 0.5.
    """
    examples = materialize(
        sample_labelled_texts(docs, labels, label, rows_per_label), "examples"
    )
    sample = (
        sample_texts(examples, bytes_per_label)
        .toArrow()
        .sort_by([("label", "ascending"), ("text", "ascending")])
    )
    return fit_calibrated_model(
        sample["text"].combine_chunks().cast(pa.string()),
        *get_labels_and_weights(sample),
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability of label 1, computed from all windows of `text` and no other column.

    Identical texts get the same score. A null text, or one without letters, scores as if no window were flagged.
    """
    return docs.withColumn(
        "score", apply_in_chunks(lambda: model.probabilities, text_or_empty(), "double")
    )


def fit_calibrated_model(
    texts: pa.Array, labels: np.ndarray, weights: np.ndarray
) -> ToxicityModel:
    """Train the dictionaries and calibrate the threshold and coefficients on out-of-fold byte savings."""
    encoded = encode_words(texts)

    def train_on_subset(mask: np.ndarray) -> ClassDictionaries:
        return train_dictionaries(
            *(encoded.filter(mask & (labels == label)) for label in (0, 1))
        )

    fold_ids = np.arange(len(labels)) % _NUM_FOLDS
    fold_savings = [
        train_on_subset(fold_ids != fold).savings(encoded.filter(fold_ids == fold))
        for fold in range(_NUM_FOLDS)
    ]
    savings = pa.concat_arrays(fold_savings)
    order = np.argsort(fold_ids, kind="stable")
    fits = {
        threshold: _fit_logistic_regression(
            _calibration_features(savings, threshold), labels[order], weights[order]
        )
        for threshold in _THRESHOLDS
    }
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return ToxicityModel(
        train_on_subset(fold_ids >= 0), best_threshold, fits[best_threshold][1]
    )


def _calibration_features(savings: pa.ListArray, threshold: int) -> np.ndarray:
    """Return per-text features: intercept, saturating flagged-window count and square root of the flagged fraction."""
    offsets = list_offsets(savings)
    num_flagged = np.diff(
        sizes_to_offsets(savings.flatten().to_numpy() >= threshold)[offsets]
    )
    flagged_fraction = num_flagged / np.maximum(np.diff(offsets), 1)
    return np.column_stack(
        (
            np.ones(len(num_flagged)),
            num_flagged / (num_flagged + 1),
            np.sqrt(flagged_fraction),
        )
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit L2-regularized logistic regression with Newton's method and return the loss and coefficients."""
    coef = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ coef)
        gradient = (
            features.T @ (weights * (predicted - labels)) + _L2_REGULARIZATION * coef
        )
        hessian = (
            features.T * weights * predicted * (1 - predicted)
        ) @ features + _L2_REGULARIZATION * np.eye(len(coef))
        coef -= np.linalg.solve(hessian, gradient)
    losses = np.logaddexp(0, (1 - 2 * labels) * (features @ coef))
    return float(weights @ losses + _L2_REGULARIZATION / 2 * coef @ coef), coef
