"""Substring deduplication: remove passages that occur in an earlier document, using relative Lempel-Ziv parsing.

Every document is a reference for all documents with a larger id, but almost all block pairs have no overlap.
Two indexes find the candidate pairs with no false negatives:

1. Each window of words is represented by its minimizer (seed), the shorter n-gram with the smallest hash. Text
   whose seeds occur in no other document cannot contain a shared window. The remaining text is split into blocks.
2. A block that exactly duplicates one in an earlier document is a single factor. All windows of the other blocks
   are indexed to find the earlier blocks that each must be parsed against.

Parsing compares the actual words, so a hash collision cannot cause a word to be removed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from geodemand.llm.arrays import (
    chunk_slices,
    hash_ngrams,
    ngram_starts,
    list_offsets,
    offsets_to_run_ids,
    split_words,
    hash_strings,
)
from geodemand.llm.columns import IS_SPACE_BYTE, unique_column_name, text_hash
from geodemand.llm.relative_lz import find_long_factors
from geodemand.llm.shared_hashes import find_shared_hashes
from geodemand.operators.skew import skew_aware_join
from geodemand.storage import materialize

WINDOW_WORDS = 13
BLOCK_WINDOWS = 256

_BLOCK_KEY = ["doc_id", "place"]
_LONG = pa.int64()
_BLOCK_SCHEMA = pa.schema(
    {
        "doc_id": _LONG,
        "version": _LONG,
        "start": _LONG,
        "end": _LONG,
        "text": pa.string(),
    }
)
_FACTOR_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "doc_id": _LONG,
        "first_word": _LONG,
        "end_word": _LONG,
        "source_id": _LONG,
    }
)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def find_duplicate_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the word spans [`start`, `end`) of each `doc_id` that also occur in a smaller `source_id`.

    Spans may overlap. Their union is exactly the words inside any window of `window_words` words that also occurs
    in a document with a smaller id. Words are split on ASCII whitespace and compared exactly. `version` is the
    `text_hash`. Rows with the same id are not matched against each other, and rows with a null id or text are
    ignored.
    """
    blocks = _find_candidate_blocks(
        docs.select(F.col("doc_id").cast("long"), "text").dropna(), window_words
    )
    distinct_blocks = blocks.groupBy("digest", "text").agg(
        F.min("doc_id").alias("doc_id")
    )
    distinct_blocks = _materialize(
        distinct_blocks.withColumn("place", F.xxhash64("digest")), "first-blocks"
    )
    factors = _materialize(
        _factorize_against_earlier_blocks(distinct_blocks, window_words), "factors"
    )

    matches = skew_aware_join(
        blocks, distinct_blocks.selectExpr("digest", "doc_id AS source_id"), ["digest"]
    )
    full_matches = matches.where("source_id < doc_id").select(
        "doc_id", "version", "start", "end", "source_id"
    )
    partial_matches = blocks.join(factors, ["digest", "doc_id"])
    partial_matches = partial_matches.selectExpr(
        "doc_id", "version", "start + first_word", "start + end_word", "source_id"
    )
    return full_matches.union(partial_matches).distinct()


def with_duplicates_removed(
    docs: DataFrame, window_words: int = WINDOW_WORDS, count_column: str = "n_removed"
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from `text` and add the removed word count as `count_column`.

    Each word is removed with its trailing whitespace. All other text is unchanged, and null text stays null.
    """
    spans = find_duplicate_spans(docs, window_words).groupBy("doc_id", "version")
    spans_by_doc = _materialize(
        spans.agg(F.collect_list(F.array("start", "end")).alias("spans")), "cuts"
    )
    id_col, version_col, spans, result_col = (
        unique_column_name(docs, name)
        for name in ("_id", "_version", "_spans", "_rest")
    )
    join_condition = (F.col("doc_id") == F.col(id_col)) & (
        text_hash() == F.col(version_col)
    )
    joined = docs.join(
        spans_by_doc.toDF(id_col, version_col, spans), join_condition, "left"
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "text string, words long"
    ).asNondeterministic()
    cleaned = joined.withColumn(
        result_col, remove_spans_udf(F.when(F.isnotnull(spans), F.col("text")), spans)
    )
    output_columns = {
        "text": F.coalesce(F.col(result_col)["text"], "text"),
        count_column: F.col(result_col)["words"],
    }
    return cleaned.withColumns(output_columns).drop(
        id_col, version_col, spans, result_col
    )


def drop_duplicate_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, length_column: str = ""
) -> DataFrame:
    """Remove duplicate spans and drop documents that lose all their words. Already blank documents are kept.

    If `docs` has `length_column`, it is updated to the remaining number of code points for each modified text.
    """
    count_column = unique_column_name(docs, "_removed")
    cleaned = with_duplicates_removed(docs, window_words, count_column)
    is_unchanged = F.col(count_column) == 0
    if length_column in docs.columns:
        new_length = F.length("text").cast(docs.schema[length_column].dataType)
        cleaned = cleaned.withColumn(
            length_column,
            F.when(is_unchanged, F.col(length_column)).otherwise(new_length),
        )
    return cleaned.where(is_unchanged | F.col("text").rlike(r"[^ \t-\r]")).drop(
        count_column
    )


def _find_candidate_blocks(texts: DataFrame, window: int) -> DataFrame:
    """Return the blocks of text around seeds shared by multiple documents, each with its `digest`."""
    seeds = find_shared_hashes(texts, functools.partial(_seed_entries, window))
    seeds = _materialize(
        seeds.groupBy("doc_id").agg(
            F.sort_array(F.collect_set("place")).alias("seeds")
        ),
        "seeds",
    )
    candidates = texts.join(seeds, "doc_id").withColumn("version", text_hash())
    blocks = candidates.mapInArrow(
        functools.partial(_extract_blocks, window, BLOCK_WINDOWS),
        from_arrow_schema(_BLOCK_SCHEMA),
    )
    return _materialize(
        blocks.withColumn("digest", F.unhex(F.sha2("text", 256))), "blocks"
    )


def _factorize_against_earlier_blocks(blocks: DataFrame, window: int) -> DataFrame:
    """Return the long factors of distinct blocks. Each block is parsed against at most two references per window."""
    pairs = find_shared_hashes(
        blocks.select(*_BLOCK_KEY, "text"), functools.partial(_window_entries, window)
    )
    pairs = _materialize(
        pairs.where(F.col("first_doc_id") < F.col("doc_id")).distinct(), "block-pairs"
    )
    sources = blocks.select(
        F.col("doc_id").alias("first_doc_id"),
        F.col("place").alias("first_place"),
        "text",
    )
    sorted_references = F.sort_array(
        F.collect_list(F.struct("first_doc_id", "text"))
    ).alias("references")
    references = (
        skew_aware_join(pairs, sources, ["first_doc_id", "first_place"])
        .groupBy(*_BLOCK_KEY)
        .agg(sorted_references)
    )
    factorize = functools.partial(_factorize_blocks, window)
    return blocks.join(references, _BLOCK_KEY).mapInArrow(
        factorize, from_arrow_schema(_FACTOR_SCHEMA)
    )


def _materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result with shuffle cleanup enabled, so Spark frees its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _seed_slack(window: int) -> int:
    """Return window length minus seed length, in words. More slack gives fewer seeds but more false positives."""
    return window * 2 // 5


def _hash_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(batch["text"])
    encoded = words.flatten().dictionary_encode()
    return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()], list_offsets(
        words
    )


def _seed_entries(window: int, batch: pa.RecordBatch) -> np.ndarray:
    """Return the minimizer hash of each window (leftmost on ties), with its document id and word position."""
    word_hashes, offsets = _hash_words(batch)
    seeds = hash_ngrams(word_hashes, window - _seed_slack(window))
    starts = ngram_starts(offsets, window)
    is_minimizer = np.zeros(len(word_hashes), dtype=bool)
    is_minimizer[
        starts
        + np.argmin(
            [seeds[starts + shift] for shift in range(_seed_slack(window) + 1)], axis=0
        )
    ] = True
    positions = np.flatnonzero(is_minimizer)
    row_ids = offsets_to_run_ids(offsets)[positions]
    return np.stack(
        (
            seeds[positions].view(np.int64),
            batch["doc_id"].to_numpy()[row_ids],
            positions - offsets[row_ids],
        )
    )


def _window_entries(window: int, batch: pa.RecordBatch) -> np.ndarray:
    """Return the hash of every window in a batch of blocks, with its block key."""
    word_hashes, offsets = _hash_words(batch)
    starts = ngram_starts(offsets, window)
    row_ids = offsets_to_run_ids(offsets)[starts]
    hashes = hash_ngrams(word_hashes, window)[starts].view(np.int64)
    return np.stack((hashes, *(batch[name].to_numpy()[row_ids] for name in _BLOCK_KEY)))


def _extract_blocks(
    window: int, block_windows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract overlapping blocks so that each window around a shared seed is fully contained in one block."""
    for rows in _iter_row_chunks(batches):
        blocks = []
        for row in rows:
            words = row["text"].encode().split()
            seeds = np.array(row["seeds"])
            for region in np.split(seeds, np.flatnonzero(np.diff(seeds) > window) + 1):
                first = max(region[0] - _seed_slack(window), 0)
                last = min(region[-1], len(words) - window)
                for start in range(first, last + 1, block_windows):
                    end = min(start + block_windows - 1, last) + window
                    blocks.append(
                        {
                            **row,
                            "start": start,
                            "end": end,
                            "text": b" ".join(words[start:end]),
                        }
                    )
        yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def _factorize_blocks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _iter_row_chunks(batches):
        factors = []
        for row in rows:
            source_ids, references = zip(
                *(reference.values() for reference in row["references"])
            )
            for start, end, source_index in find_long_factors(
                row["text"], references, window
            ):
                factors.append(
                    {
                        **row,
                        "first_word": start,
                        "end_word": end,
                        "source_id": source_ids[source_index],
                    }
                )
        yield pa.RecordBatch.from_pylist(factors, _FACTOR_SCHEMA)


def _iter_row_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    return (
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in chunk_slices(batch["text"])
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = [
        (
            _remove_word_spans(text.as_py(), np.array(text_spans.as_py()))
            if text.is_valid
            else (None, 0)
        )
        for text, text_spans in zip(texts, spans)
    ]
    return pa.array(results, pa.struct({"text": pa.string(), "words": pa.int64()}))


def _remove_word_spans(text: str, spans: np.ndarray) -> tuple[str, int]:
    data = np.frombuffer(text.encode(), np.uint8)
    is_space = IS_SPACE_BYTE[data]
    word_starts = np.flatnonzero(~is_space & np.append(True, is_space[:-1]))
    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(word_starts) + 1) for bounds in spans.T
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    keep_mask = np.repeat(
        np.append(True, ~is_removed), np.diff(word_starts, prepend=0, append=len(data))
    )
    return data[keep_mask].tobytes().decode(), int(is_removed.sum())
