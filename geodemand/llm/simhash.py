"""Near-duplicate detection using SimHash fingerprints and a self-join of binary tries.

Two fingerprints that differ in at most d bits match on at least one of any d + 1 disjoint bit blocks. Each
fingerprint is therefore inserted into d + 1 tries, each prefixed by a different block, and Spark partitions the
sub-tries by that prefix. A sub-trie too large for one task is split recursively in the same way. Tasks then
traverse pairs of nodes (see `trie_join`).
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from geodemand.llm.arrays import (
    ngram_starts,
    list_offsets,
    offsets_to_run_ids,
    run_offsets,
    split_words,
)
from geodemand.llm.columns import apply_in_chunks, text_or_empty, text_hash
from geodemand.llm.components import connected_components
from geodemand.llm.survivors import select_retained_documents
from geodemand.llm.trie_join import find_spanning_edges
from geodemand.operators.skew import skew_aware_join
from geodemand.storage import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
MAX_TRIE_ROWS = 20_000

_SEED = 42
_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a 64-bit SimHash as a signed long. A bit is set if it is set in the XXH64 of over half the shingles.

    Shingles are consecutive words joined by a space, with ASCII letters lowercased and duplicates included. A text
    with fewer than `shingle_words` words forms a single shingle, and a null or blank text has fingerprint zero.
    """
    return apply_in_chunks(
        lambda: functools.partial(_compute_fingerprints, shingle_words),
        text_or_empty(text),
        "long",
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    trie_rows: int = MAX_TRIE_ROWS,
) -> DataFrame:
    """Return one row per document: `doc_id`, `fingerprint`, `component_id` and `component_size`.

    Fingerprints within Hamming distance `max_distance` are connected, including the zero fingerprint of empty
    texts. A component's id is its smallest non-null `doc_id`, or null if there is none. Rows that share an id are
    connected only through their fingerprints. Other columns are ignored. `trie_rows` does not affect the result.
    """
    clustered_df = _assign_components(docs, shingle_words, max_distance, trie_rows)
    return clustered_df.select(
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, from each component of `find_near_duplicates`."""
    duplicates_df = _assign_components(
        docs, shingle_words, max_distance, MAX_TRIE_ROWS
    ).filter(F.col("component_size") > 1)
    return select_retained_documents(
        docs, duplicates_df.withColumn("kept", F.col("first") == _document_sort_key())
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    trie_rows: int = MAX_TRIE_ROWS,
) -> DataFrame:
    """Return edges (`node`, `other`) that connect distinct `fingerprint` values as all pairs within `max_distance` would."""
    members_df = _partition_into_tries(
        fingerprints, max_distance + 1, max(trie_rows, 2**max_distance)
    )
    partitioned_df = members_df.repartition("mask", "prefix").sortWithinPartitions(
        "mask", "prefix"
    )
    return partitioned_df.mapInArrow(
        functools.partial(_join_tries, max_distance), "node long, other long"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, trie_rows: int
) -> DataFrame:
    """Return each document with its component's `first` document and size. Fingerprints are deduplicated before matching."""
    fingerprints_df = docs.select(
        "doc_id",
        text_hash().alias("version"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    fingerprints_df = materialize(fingerprints_df, "simhashes")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(_document_sort_key()).alias("first"), F.count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df, "distinct-simhashes")

    labels_df = connected_components(
        find_hamming_edges(distinct_df, max_distance, trie_rows)
    ).toDF("fingerprint", "label")
    duplicates_df = distinct_df.join(labels_df, "fingerprint", "left").filter(
        F.isnotnull("label") | (F.col("copies") > 1)
    )
    duplicates_df = materialize(
        duplicates_df.withColumn("label", F.coalesce("label", "fingerprint")),
        "grouped-simhashes",
    )
    aggregations = F.min("first").alias("first"), F.sum("copies").alias(
        "component_size"
    )
    components_df = materialize(
        duplicates_df.groupBy("label").agg(*aggregations), "components"
    )
    members_df = skew_aware_join(
        duplicates_df.drop("first"), components_df, ["label"], sizes="component_size"
    ).drop("label")
    joined_df = skew_aware_join(
        fingerprints_df,
        materialize(members_df, "members"),
        ["fingerprint"],
        "left",
        sizes="copies",
    )
    return joined_df.withColumn(
        "first", F.coalesce("first", _document_sort_key())
    ).fillna({"component_size": 1})


def _document_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "version")


def _partition_into_tries(
    fingerprints: DataFrame, num_blocks: int, trie_rows: int
) -> DataFrame:
    """Return (`fingerprint`, `mask`, `prefix`) rows such that every close pair shares a sub-trie and none exceeds `trie_rows`."""
    members_df, masks, completed_dfs = (
        fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while True:
        extended_masks = F.expr(
            f"map({', '.join(f'{mask}L, {_extend_mask_sql(mask, num_blocks)}' for mask in masks)})"
        )
        members_df = members_df.select(
            "fingerprint", F.explode(extended_masks[F.col("mask")]).alias("mask")
        )
        members_df = members_df.withColumn("prefix", F.expr("fingerprint & mask"))
        if completed_dfs:
            # Deduplicate, since different sequences of splits can produce the same mask.
            members_df = materialize(members_df.distinct(), "trie-members")
        oversized_df = materialize(
            members_df.groupBy("mask", "prefix")
            .count()
            .filter(F.col("count") > trie_rows),
            "crowded",
        )
        if oversized_df.isEmpty():
            return functools.reduce(DataFrame.unionByName, completed_dfs, members_df)
        masks = [mask for (mask,) in oversized_df.select("mask").distinct().collect()]
        completed_dfs.append(
            members_df.join(oversized_df, ["mask", "prefix"], "left_anti")
        )
        members_df = members_df.join(oversized_df, ["mask", "prefix"], "left_semi")


def _extend_mask_sql(mask: int, num_blocks: int) -> str:
    """Build a SQL array of the signed `mask` extended by each of `num_blocks` disjoint blocks of its unset bits."""
    unset_bits = [
        bit
        for bit in (*(1 << shift for shift in range(63)), -1 << 63)
        if not mask & bit
    ]
    return f"array({', '.join(f'{mask + sum(unset_bits[block::num_blocks])}L' for block in range(num_blocks))})"


def _join_tries(
    budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_trie(batches):
        rows = rows[:, np.lexsort(rows[::-1])]
        mask, prefix, fingerprints = rows[:, run_offsets(*rows)[:-1]]
        src, dst = find_spanning_edges(fingerprints, run_offsets(mask, prefix), budget)
        yield pa.record_batch({"node": src.view(np.int64), "other": dst.view(np.int64)})


def _rebatch_by_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches so that no sub-trie spans a batch boundary."""
    remainder = np.zeros((3, 0), np.uint64)
    for batch in batches:
        rows = np.hstack(
            (
                remainder,
                [
                    batch[name].to_numpy().view(np.uint64)
                    for name in ("mask", "prefix", "fingerprint")
                ],
            )
        )
        complete_tries, remainder = np.hsplit(rows, [run_offsets(rows[0], rows[1])[-2]])
        yield complete_tries
    yield remainder


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    shingles, text_indices = _build_shingles(
        split_words(pc.ascii_lower(texts)), shingle_words
    )
    shingle_bytes = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingle_bytes, repeat(_SEED)), "<u8", len(shingles)
    )
    byte_planes = hashes[:, None].view(np.uint8).T
    histograms = (
        np.bincount(text_indices << 8 | byte, minlength=len(texts) << 8)
        for byte in byte_planes
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    is_set = 2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
    return pa.array(np.packbits(is_set, bitorder="little").view("<i8"))


def _build_shingles(words: pa.ListArray, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return all shingles and the index of the text each belongs to."""
    flat_words = words.flatten()
    offsets = list_offsets(words)
    starts = ngram_starts(offsets, length)
    full_shingles = pc.binary_join_element_wise(
        *(flat_words.take(starts + step) for step in range(length)), " "
    )
    short_text_indices = np.flatnonzero(
        (0 < np.diff(offsets)) & (np.diff(offsets) < length)
    )
    text_indices = np.append(offsets_to_run_ids(offsets)[starts], short_text_indices)
    return (
        pa.concat_arrays(
            [full_shingles, pc.binary_join(words.take(short_text_indices), " ")]
        ),
        text_indices,
    )
