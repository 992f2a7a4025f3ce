"""Language identification by word-level backoff (the HeLI method of Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word
backs off to the mean log frequency of its character n-grams, using the longest n for which at least one n-gram
is in the model. A text's score is the mean of its word scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodemand.llm.arrays import (
    chunk_slices,
    hash_ngrams,
    ngram_starts,
    split_letter_words,
    list_offsets,
    offsets_to_run_ids,
    sizes_to_offsets,
    split_words,
    hash_strings,
)
from geodemand.llm.columns import apply_in_chunks, text_or_empty, with_struct_fields
from geodemand.llm.sampling import sample_texts

UNDETERMINED = "und"
SAMPLE_BYTES_PER_LANGUAGE = 4 << 20
MAX_NGRAM_LENGTH = 5

_WHOLE_WORD = 0
_SMOOTHING_COUNT = 0.1
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class _FeatureFrequencies:
    """Sparse feature-by-language table for one n-gram length. A gain is a log frequency minus the smoothing floor."""

    features: pd.Index
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, counts: pd.DataFrame) -> _FeatureFrequencies:
        """Build the table from feature counts. Unseen features get the same floor log frequency in every language."""
        counts = counts.sort_values(["feature", "language"])
        features, sizes = np.unique(counts["feature"].to_numpy(), return_counts=True)
        totals = counts.groupby("language")["count"].transform("sum")
        gains = np.log(counts["count"] / totals) - np.log(
            _SMOOTHING_COUNT / totals.max()
        )
        return cls(
            pd.Index(features),
            sizes_to_offsets(sizes),
            counts["language"].to_numpy(),
            gains.to_numpy(np.float32),
        )

    def mean_gains(
        self, features: np.ndarray, word_indices: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean gain of each word's known features per language, or zero if it has none."""
        rows = self.features.get_indexer(features.view(np.int64))
        rows, word_indices = rows[rows >= 0], word_indices[rows >= 0]
        match_offsets = sizes_to_offsets(self.offsets[rows + 1] - self.offsets[rows])
        match_ids = offsets_to_run_ids(match_offsets)
        entries = (
            self.offsets[rows][match_ids]
            + np.arange(len(match_ids))
            - match_offsets[match_ids]
        )
        sums = np.bincount(
            word_indices[match_ids] * shape[1] + self.languages[entries],
            self.gains[entries],
            shape[0] * shape[1],
        )
        return (
            sums.reshape(shape)
            / np.maximum(np.bincount(word_indices, minlength=shape[0]), 1)[:, None]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Frequencies of whole words (length 0) and character n-grams, keyed by length."""

    languages: tuple[str, ...]
    frequencies: dict[int, _FeatureFrequencies]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its per-word likelihood, normalized over all languages."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        if self.languages:
            totals = self._text_totals(texts)
            has_words = totals[:, -1] > 0
            means = totals[has_words, :-1] / totals[has_words, -1:]
            predictions[has_words] = np.array(self.languages, object)[
                means.argmax(axis=1)
            ]
            confidence[has_words] = means.any(axis=1) / np.exp(
                means - means.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(confidence)],
            ["lang_pred", "score"],
        )

    def _text_totals(self, texts: pa.Array) -> np.ndarray:
        """Return each text's summed word scores per language, with its word count in the last column."""
        tokens = split_words(texts)
        encoded_tokens = tokens.flatten().dictionary_encode()
        words = split_letter_words(encoded_tokens.dictionary)
        encoded_words = words.flatten().dictionary_encode()
        scores = np.column_stack(
            (
                self._word_scores(encoded_words.dictionary),
                np.ones(len(encoded_words.dictionary)),
            )
        )
        return _sum_rows(
            _sum_rows(scores, encoded_words, words), encoded_tokens, tokens
        )

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for length in sorted(
            self.frequencies, key=lambda length: (length != _WHOLE_WORD, -length)
        ):
            features, word_indices = _extract_features(words.take(unscored), length)
            scores[unscored] = self.frequencies[length].mean_gains(
                features, word_indices, scores[unscored].shape
            )
            unscored = unscored[~scores[unscored].any(axis=1)]
        return scores


def fit_language_model(
    docs: DataFrame,
    sample_bytes: int = SAMPLE_BYTES_PER_LANGUAGE,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, sampling whole distinct texts per language until they reach `sample_bytes`.

    Sampling bounds the size of the broadcast model to a multiple of `sample_bytes` per language. Rows with a
    null `lang` or no letters are ignored; if no other rows exist, the model predicts `und` for every text.
    """
    labelled_df = docs.select(
        text_or_empty().alias("text"), F.col("lang").cast("string").alias("label")
    )
    sample_df = sample_texts(labelled_df, sample_bytes)
    partial_counts_df = sample_df.mapInArrow(
        lambda batches: _count_features(batches, max_ngram_length),
        "label string, length long, feature long, count long",
    )
    counts = (
        partial_counts_df.groupBy("label", "length", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = pc.unique(counts["label"]).sort()
    counts = counts.append_column(
        "language", pc.index_in(counts["label"], languages)
    ).drop_columns("label")
    by_length = counts.to_pandas().groupby("length")
    return LanguageModel(
        tuple(languages.to_pylist()),
        {length: _FeatureFrequencies.of(rows) for length, rows in by_length},
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` between 0 and 1, computed only from the full `text`.

    A text that is null or has no letters gets `und` with score 0. Ties resolve to the first language by name.
    A text whose letters are all unknown to the model also gets the first language, but with score 0 regardless
    of the number of languages.
    """
    return with_struct_fields(docs, _predict_language(model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.35
) -> DataFrame:
    """Return the documents whose language is identified with a score of at least `min_score`."""
    return docs.where(
        _predict_language(model)["score"] >= max(min_score, np.finfo(float).tiny)
    )


def _predict_language(model: LanguageModel) -> Column:
    return apply_in_chunks(lambda: model.predict, text_or_empty(), _PREDICTION_SCHEMA)


def _extract_features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word or n-gram hashes and their word indices. Spaces mark word boundaries but are never unigrams."""
    if length == _WHOLE_WORD:
        return hash_strings(words), np.arange(len(words))
    code_points = np.frombuffer(
        f" {'  '.join(words.to_pylist())} ".encode("utf-32-le"), "<u4"
    )
    offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy() + 2)
    starts = (
        ngram_starts(offsets, length)
        if length > 1
        else np.flatnonzero(code_points != ord(" "))
    )
    return hash_ngrams(code_points, length)[starts], offsets_to_run_ids(offsets)[starts]


def _sum_rows(
    table: np.ndarray, encoded: pa.DictionaryArray, lists: pa.ListArray
) -> np.ndarray:
    """For each list, sum the rows of `table` selected by the dictionary indices of its elements."""
    list_indices = offsets_to_run_ids(list_offsets(lists))
    rows = encoded.indices.to_numpy()
    return np.column_stack(
        [
            np.bincount(list_indices, column[rows], len(lists))
            for column in np.ascontiguousarray(table.T)
        ]
    )


def _count_features(
    batches: Iterator[pa.RecordBatch], max_ngram_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in pc.unique(batch["label"]):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for chunk in chunk_slices(texts):
                words, counts = pc.value_counts(
                    split_letter_words(texts[chunk]).flatten()
                ).flatten()
                for length in range(max_ngram_length + 1):
                    features, word_indices = _extract_features(words, length)
                    codes, unique_features = pd.factorize(features.view(np.int64))
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(label, len(unique_features)),
                            "length": np.full(len(unique_features), length),
                            "feature": unique_features,
                            "count": np.bincount(
                                codes, counts.to_numpy()[word_indices]
                            ).astype(np.int64),
                        }
                    )
