"""A two-level index from URLs to their captures.

Each line holds a reversed-host key and a JSON entry. Lines are sorted and range-partitioned into shards, one per
task, and each shard is split into compressed blocks. A shard ends with a sparse block index (its directory), which
lists the first key, last key and byte range of each block. A lookup binary-searches the shard key ranges, then the
shard's directory, and reads only the matching blocks.
"""

from __future__ import annotations

import functools
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import batched
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodemand.llm.archive_files import GzipMemberReader, GzipMemberWriter

BLOCK_LINES = 1_000

_SHARD_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)
_URL_PATTERN = r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]+?)\.?(?::(?:80|443)|(:\d+))?(?=[/?#]|$)/?([^#]*)"
_RESULT_BATCH_ROWS = 10_000


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts URLs by domain: `org,example,blog)/a?b` for `https://blog.example.org/a?b`.

    Case, scheme, user info, `www`, ports 80 and 443, and the fragment are ignored. Input that does not parse as a
    URL is lowercased and used as the key.
    """
    host, port, path = (
        F.regexp_extract(F.lower(url), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.when(host == "", F.lower(url)).otherwise(
        F.concat(reversed_host, port, F.lit(")/"), path)
    )


def write_index(
    entries: DataFrame, index_dir: str, block_lines: int = BLOCK_LINES
) -> None:
    """Index a materialized table of `key` and `entry`. Keys must not contain whitespace, nor entries line breaks.

    Shards are range-partitioned by key and entry, so a hot key is spread over several shards. Spark writes the
    `shards` manifest table last, so it lists only files from successful tasks.
    """

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, directory = None, []
        for block in batched(_iter_row_tuples(batches), block_lines):
            writer = writer or GzipMemberWriter(index_dir, ".cdxj.gz")
            lines = "".join(f"{key} {entry}\n" for key, entry in block)
            directory.append(
                (block[0][0], block[-1][0], *writer.append(lines.encode()))
            )
        if writer:
            offset, length = writer.append(json.dumps(directory).encode())
            key_range = {"first_key": directory[0][0], "last_key": directory[-1][1]}
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        **key_range,
                        "file": writer.finish(),
                        "offset": offset,
                        "length": length,
                    }
                ]
            )

    sorted_entries = (
        entries.select("key", "entry")
        .repartitionByRange("key", "entry")
        .sortWithinPartitions("key", "entry")
    )
    sorted_entries.mapInArrow(write_shard, _SHARD_SCHEMA).write.parquet(
        f"{index_dir}/shards"
    )


def search_index(ranges: DataFrame, index_dir: str) -> DataFrame:
    """Return every `entry` whose key is in [`low`, `high`], once per distinct matching range in `ranges`.

    Only the shard manifest is collected to the driver. Each shard is searched by one task, in ascending key order.
    """
    shards = sorted(
        map(
            tuple,
            ranges.sparkSession.read.schema(_SHARD_SCHEMA)
            .parquet(f"{index_dir}/shards")
            .collect(),
        )
    )

    @F.arrow_udf("array<int>")
    def find_overlapping_shards(lows: pa.Array, highs: pa.Array) -> pa.Array:
        shard_ids = map(
            functools.partial(_find_overlapping_parts, shards),
            lows.to_pylist(),
            highs.to_pylist(),
        )
        return pa.array(map(list, shard_ids), pa.list_(pa.int32()))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = ShardSearcher(GzipMemberReader(index_dir))
        entries_by_range = (
            searcher.entries(shards[shard_id][2:], low, high)
            for shard_id, low, high in _iter_row_tuples(batches)
        )
        matches = (entry for entries in entries_by_range for entry in entries)
        for entries in batched(matches, _RESULT_BATCH_ROWS):
            yield pa.record_batch({"entry": list(entries)})

    distinct_ranges = ranges.select("low", "high").dropna().distinct()
    shard_ranges = distinct_ranges.select(
        F.explode(find_overlapping_shards("low", "high")).alias("shard"), "low", "high"
    )
    partitioned_ranges = shard_ranges.repartitionById(
        max(len(shards), 1), "shard"
    ).sortWithinPartitions("shard", "low")
    return partitioned_ranges.mapInArrow(search_partition, "entry string")


class ShardSearcher:
    """Searches shards, caching one directory and one block. Ascending key lookups read each block at most once."""

    def __init__(self, reader: GzipMemberReader):
        self._directory = functools.lru_cache(maxsize=1)(
            lambda *location: json.loads(reader.read(*location))
        )
        self._block = functools.lru_cache(maxsize=1)(
            lambda *location: _parse_index_block(reader.read(*location))
        )

    def entries(
        self, directory_location: tuple[str, int, int], low: str, high: str
    ) -> Iterator[str]:
        """Yield entries with keys in [`low`, `high`] from the shard whose directory is at (file, offset, length)."""
        directory = self._directory(*directory_location)
        for block_id in _find_overlapping_parts(directory, low, high):
            keys, entries = self._block(directory_location[0], *directory[block_id][2:])
            yield from entries[bisect_left(keys, low) : bisect_right(keys, high)]


def _find_overlapping_parts(parts: Sequence[Sequence], low: str, high: str) -> range:
    """Return the indices of the sorted `parts`, each (first key, last key, ...), that overlap [`low`, `high`]."""
    return range(
        bisect_left(parts, low, key=itemgetter(1)),
        bisect_right(parts, high, key=itemgetter(0)),
    )


def _parse_index_block(block: bytes) -> tuple[tuple[str, ...], ...]:
    return tuple(zip(*(line.split(" ", 1) for line in block.decode().split("\n")[:-1])))


def _iter_row_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))
