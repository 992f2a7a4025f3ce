"""Bloom filters built in parallel across partitions, used to filter out most rows before a shuffle."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BYTES = 64 << 20

_BITS_PER_KEY = 16
_MAX_PROBES = 6
_NUM_SEGMENTS = 64
_SEGMENT_SCHEMA = "segment long, seen binary, twice binary"


class _FilterLayout(NamedTuple):
    size: int
    probes: int

    def bit_places(self, hashes: pa.Array) -> np.ndarray:
        """Return one row of bit positions per hash, using double hashing."""
        base_hash = hashes.to_numpy().view(np.uint64)
        stride = (base_hash >> np.uint64(32) | base_hash << np.uint64(32)) | np.uint64(
            1
        )
        return (
            base_hash[:, None]
            + stride[:, None] * np.arange(self.probes, dtype=np.uint64)
        ) % np.uint64(8 * self.size)


class BloomFilter(NamedTuple):
    """A broadcast Bloom filter. Lookups may return false positives but never false negatives."""

    shape: _FilterLayout
    bits: Broadcast

    def might_hold(self, key: Column | str) -> Column:
        """Check whether `key` may be in the filter. It must have the same data type as the inserted keys."""

        def probe(hashes: pa.Array) -> pa.Array:
            return pa.array(
                _test_bits(self.bits.value, self.shape.bit_places(hashes)).all(axis=1)
            )

        return F.arrow_udf(probe, "boolean")(F.xxhash64(key))


def build_key_filter(
    df: DataFrame, key: str, max_bytes: int = FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter of all values of `key`."""
    return _build_filter(df, key, max_bytes, "seen")


def build_duplicate_key_filter(
    df: DataFrame, key: str, max_bytes: int = FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter of the values of `key` that occur in more than one row."""
    return _build_filter(df, key, max_bytes, "twice")


def _build_filter(
    df: DataFrame, key: str, max_bytes: int, bitmap_col: str
) -> BloomFilter:
    """Build per-partition bitmaps of the bits hit at least once and at least twice, then merge them by segment.

    The filter size is capped at `max_bytes` (rounded up to whole segments). Too many keys for that size
    raise the false positive rate, which slows callers down but does not affect their results.
    """
    num_rows = max(df.count(), 1)
    num_bytes = _NUM_SEGMENTS * math.ceil(
        min(num_rows * _BITS_PER_KEY / 8, max_bytes) / _NUM_SEGMENTS
    )
    shape = _FilterLayout(
        num_bytes,
        max(1, min(_MAX_PROBES, round(8 * num_bytes / num_rows * math.log(2)))),
    )
    bitmaps_df = df.select(F.xxhash64(key)).mapInArrow(
        functools.partial(_build_partition_bitmaps, shape), _SEGMENT_SCHEMA
    )
    merged_df = (
        bitmaps_df.repartition("segment")
        .mapInArrow(_merge, _SEGMENT_SCHEMA)
        .select("segment", bitmap_col)
    )
    bits = np.zeros((_NUM_SEGMENTS, num_bytes // _NUM_SEGMENTS), np.uint8)
    for segment, bitmap in merged_df.collect():
        bits[segment] = np.frombuffer(bitmap, np.uint8)
    return BloomFilter(shape, df.sparkSession.sparkContext.broadcast(bits.ravel()))


def _build_partition_bitmaps(
    shape: _FilterLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    seen, seen_twice = np.zeros((2, shape.size), np.uint8)
    for batch in batches:
        positions, counts = np.unique(
            shape.bit_places(batch.column(0)), return_counts=True
        )
        _set(seen_twice, positions[(counts > 1) | _test_bits(seen, positions)])
        _set(seen, positions)
    for segment, bitmaps in enumerate(
        zip(np.split(seen, _NUM_SEGMENTS), np.split(seen_twice, _NUM_SEGMENTS))
    ):
        if bitmaps[0].any():
            yield _segment_to_batch(segment, *bitmaps)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged = {}
    for batch in batches:
        for row in batch.to_pylist():
            seen = np.frombuffer(row["seen"], np.uint8)
            seen_twice = np.frombuffer(row["twice"], np.uint8)
            prev_seen, prev_seen_twice = merged.get(row["segment"], (0, 0))
            merged[row["segment"]] = (
                seen | prev_seen,
                seen_twice | prev_seen_twice | seen & prev_seen,
            )
    for segment, bitmaps in merged.items():
        yield _segment_to_batch(segment, *bitmaps)


def _segment_to_batch(
    segment: int, seen: np.ndarray, seen_twice: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "segment": [segment],
            "seen": [seen.tobytes()],
            "twice": [seen_twice.tobytes()],
        }
    )


def _test_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (bits[positions >> 3] >> (positions & 7).astype(np.uint8) & 1).astype(bool)


def _set(bits: np.ndarray, positions: np.ndarray) -> None:
    np.bitwise_or.at(bits, positions >> 3, 1 << (positions & 7).astype(np.uint8))
