"""Finds hashes that occur in multiple documents, for inputs with about one hash per word.

One Spark row per hash would be several times larger than the text. Tasks instead shuffle binary blocks (the
`parcel` column), each holding one hash bucket's entries from a few megabytes of text, packed to compress well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodemand.llm.arrays import chunk_slices, offsets_to_run_ids, run_offsets
from geodemand.operators.skew import task_count

BUCKET_TEXT_BYTES = 4 << 20

_HASH, _DOC = 0, 1
_MATCH_COLUMNS = ("doc_id", "place", "first_doc_id", "first_place")


def find_shared_hashes(
    df: DataFrame, extract_entries: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return positions whose hash also occurs in another document: `doc_id`, `place`, `first_doc_id`, `first_place`.

    `df` must have a non-null `text`. `extract_entries` maps a batch to a 3 x N int64 array of hashes, document ids
    and positions. If the hash occurs in a document with a smaller id, at least one result row for that position
    has such a document as `first_doc_id`.
    """
    text_bytes = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_tasks = task_count(df)
    num_buckets = num_tasks * (text_bytes // (num_tasks * BUCKET_TEXT_BYTES) + 1)

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                yield _bucket_entries(extract_entries(batch[chunk]), num_buckets)

    # An entry's bucket depends on the other rows in its chunk, so a retried task must see rows in the same order.
    packed_df = df.sortWithinPartitions(F.xxhash64(*df.columns)).mapInArrow(
        pack_entries, "bucket int, parcel binary"
    )
    # Hash partitioning so few buckets would give some tasks several times the average load.
    by_bucket = packed_df.repartitionById(num_tasks, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(
        _match_bucket, ", ".join(f"{field} long" for field in _MATCH_COLUMNS)
    )


def _bucket_entries(entries: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack a chunk's entries by bucket, routing each hash's entries from the lowest document id to its primary bucket.

    A hash shared by several documents in the chunk is matched among them in a bucket salted per chunk. This avoids
    skew: a passage found in a third of all documents sends only one document per chunk to its primary bucket.
    """
    entries, is_min_doc, is_shared = _group_by_hash(entries)
    primary_bucket = entries[_HASH] % num_buckets
    salted_bucket = (primary_bucket + entries[_DOC].sum() % num_buckets) % num_buckets
    selected = np.append(np.flatnonzero(is_min_doc), np.flatnonzero(is_shared))
    bucket = np.append(primary_bucket[is_min_doc], salted_bucket[is_shared])
    order = np.argsort(bucket)
    bucket = bucket[order]
    byte_planes = (
        np.ascontiguousarray(entries.T[selected[order]]).view(np.uint8).T.copy()
    )
    boundaries = run_offsets(bucket).tolist()
    blocks = [
        byte_planes[:, start:end].tobytes()
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return pa.record_batch(
        {
            "bucket": bucket[boundaries[:-1]].astype(np.int32),
            "parcel": pa.array(blocks, pa.binary()),
        }
    )


def _match_bucket(parcels: pa.Table) -> pa.Table:
    byte_planes = np.hstack(
        [
            np.frombuffer(block, np.uint8).reshape(24, -1)
            for block in parcels["parcel"].to_pylist()
        ]
    )
    entries, _, is_shared = _group_by_hash(byte_planes.T.copy().view(np.int64).T)
    entries = entries[:, is_shared]
    entries = entries[:, np.lexsort(entries[::-1])]
    offsets = run_offsets(entries[_HASH])
    matches = np.vstack(
        (entries[_DOC:], entries[_DOC:, offsets[offsets_to_run_ids(offsets)]])
    )
    return (
        pa.table(dict(zip(_MATCH_COLUMNS, matches)))
        .group_by(_MATCH_COLUMNS, use_threads=False)
        .aggregate([])
    )


def _group_by_hash(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return entries sorted by hash, with masks for each hash's lowest document id and for multi-document hashes."""
    entries = entries[:, np.argsort(entries[_HASH])]
    offsets = run_offsets(entries[_HASH])
    run_ids = offsets_to_run_ids(offsets)
    min_doc_ids, max_doc_ids = (
        ufunc.reduceat(entries[_DOC], offsets[:-1])
        for ufunc in (np.minimum, np.maximum)
    )
    return (
        entries,
        entries[_DOC] == min_doc_ids[run_ids],
        (min_doc_ids < max_doc_ids)[run_ids],
    )
