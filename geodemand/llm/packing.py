"""Packs tokenized documents into training sequences, aiming for the fewest and splitting only oversized documents.

Packing is global: best-two-fit runs on the histogram of all piece lengths, which has at most `capacity`
entries regardless of data size. Spark ranks the pieces of each length, and the rank determines a piece's position.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geodemand.llm.arrays import (
    chunk_slices,
    list_offsets,
    offsets_to_run_ids,
    sizes_to_offsets,
    strings_from_offsets,
)
from geodemand.llm.best_two_fit import bin_patterns
from geodemand.llm.columns import unique_column_name, text_or_empty
from geodemand.llm.library_tokens import TokenizerAdapter
from geodemand.llm.word_cache import TOKENIZING_CHUNK_BYTES
from geodemand.storage import materialize, create_small_table

MAX_SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"
_TOKEN_ID_DTYPE = np.dtype("<u4")


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian uint32).

    Each document is tokenized and terminated with `eos_id`, so a null or empty text yields a single one-token
    piece. A document longer than `capacity` is split into full pieces and a remainder. Duplicate rows yield
    duplicate pieces, null ids stay null, and other columns are ignored. `tokenizer_file` is only read on the driver.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or TokenizerAdapter(tokenizer_broadcast.value)
            texts = batch["text"].cast(pa.string())
            for chunk in chunk_slices(texts, TOKENIZING_CHUNK_BYTES):
                yield _build_piece_batch(
                    batch["doc_id"][chunk],
                    tokenizer.encode(texts[chunk]),
                    capacity,
                    eos_id,
                )

    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def assign_sequence_positions(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length`, filling each sequence contiguously from offset 0.

    Pieces of equal length, including duplicate rows, are assigned in arbitrary order. Both columns are null
    when the length is null or not between 1 and `capacity`. Rows are shuffled once.
    """
    row_col = unique_column_name(pieces, "_row")
    slot_col = unique_column_name(pieces, "_slot")
    indexed_df = materialize(
        pieces.withColumn(row_col, F.monotonically_increasing_id()), "pieces"
    )
    histogram = dict(
        indexed_df.filter(F.col("length").between(1, capacity))
        .groupBy("length")
        .count()
        .collect()
    )
    slots_df = create_small_table(
        pieces.sparkSession, _allocate_slots(histogram, capacity), _SLOT_SCHEMA
    )
    slots_df = slots_df.select(F.struct("*").alias(slot_col))

    length = F.col("length")
    rank = F.col(row_col)
    slot = F.col(slot_col)
    join_condition = (
        (length == slot["length"])
        & (rank >= slot["first_rank"])
        & (rank < slot["end_rank"])
    )
    assigned_df = _rank_within_length(indexed_df, row_col).join(
        F.broadcast(slots_df), join_condition, "left"
    )
    rank_in_slot = rank - slot["first_rank"]
    sequence_id = slot["first_sequence"] + F.call_function(
        "div", rank_in_slot, slot["copies"]
    )
    offset = slot["first_offset"] + rank_in_slot % slot["copies"] * length
    return assigned_df.withColumns({"sequence_id": sequence_id, "offset": offset}).drop(
        row_col, slot_col
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Return one row per training sequence: `sequence_id`, its `ids`, and the `doc_ids` and `offsets` of its pieces."""
    assigned_df = assign_sequence_positions(
        split_into_pieces(docs, tokenizer_file, capacity, eos_id), capacity
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = assigned_df.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences_df.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    offsets = list_offsets(token_ids)
    flat_ids = np.insert(token_ids.flatten().to_numpy(), offsets[1:], eos_id).astype(
        _TOKEN_ID_DTYPE
    )
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    piece_offsets = sizes_to_offsets(-(-doc_lengths // capacity))
    doc_indices = offsets_to_run_ids(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": strings_from_offsets(
                flat_ids,
                sizes_to_offsets(piece_lengths) * _TOKEN_ID_DTYPE.itemsize,
                pa.binary(),
            ),
        }
    )


def _allocate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield slots mapping each length's rank ranges to sequence positions. `capacity` alone bounds the slot count."""
    next_rank, sequence_id = Counter(), 0
    for pattern, num_bins in bin_patterns(histogram, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + num_bins * copies, copies, sequence_id, offset
            next_rank[length] += num_bins * copies
            offset += length * copies
        sequence_id += num_bins


def _rank_within_length(pieces: DataFrame, row_col: str) -> DataFrame:
    """Replace the unique id in `row_col` with a zero-based rank among the pieces of the same length.

    Each length is salted into as many buckets as there are shuffle partitions, so a common length causes no skew.
    """
    salt_col = unique_column_name(pieces, "_lane")
    rank_offset_col = unique_column_name(pieces, "_before")
    num_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = pieces.withColumn(
        salt_col, F.pmod(F.xxhash64(row_col), F.lit(num_salts))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy(salt_col)
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy("length", salt_col)
        .count()
        .select("length", salt_col, preceding_count.alias(rank_offset_col))
    )
    rank = (
        F.col(rank_offset_col)
        + F.row_number().over(Window.partitionBy("length", salt_col).orderBy(row_col))
        - 1
    )
    return (
        salted_df.join(offsets_df, ["length", salt_col], "left")
        .withColumn(row_col, rank)
        .to(pieces.schema)
    )
