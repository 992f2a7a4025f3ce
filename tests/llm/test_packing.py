import itertools
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from geodemand.llm import jobs
from geodemand.llm.best_two_fit import bin_patterns
from geodemand.llm.library_tokens import TokenizerAdapter
from geodemand.llm.packing import pack_sequences, assign_sequence_positions
from geodemand.llm.tables import BYTE_TOKENIZER, PACKING_TOKENIZER, tokenizer_path
from tests.compare import sort_rows, largest_partition_share, collect_sorted_rows
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
)


def reference_pack(lengths, capacity):
    unpacked = sorted(lengths, reverse=True)
    while unpacked:
        bin_items = []
        for length in list(unpacked):
            if sum(bin_items) + length <= capacity:
                bin_items.append(length)
                unpacked.remove(length)
        swap_capacity = capacity - sum(bin_items[:-1])
        pairs = [
            pair
            for pair in itertools.combinations(unpacked, 2)
            if bin_items[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(bin_items) > 1:
            best_pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            unpacked = sorted(
                (Counter([*unpacked, bin_items.pop()]) - Counter(best_pair)).elements(),
                reverse=True,
            )
            bin_items += best_pair
        yield Counter(bin_items)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    strategies.lists(strategies.integers(1, 20), max_size=60),
    strategies.integers(20, 45),
)
def test_histogram_packing_matches_per_item_reference(lengths, capacity):
    bins = [
        pattern
        for pattern, count in bin_patterns(Counter(lengths), capacity)
        for _ in range(count)
    ]
    assert bins == list(reference_pack(lengths, capacity))


def test_pair_swap_improves_on_greedy_packing_at_large_counts():
    assert list(bin_patterns({4: 10**12, 3: 2 * 10**12}, 10)) == [
        ({4: 1, 3: 2}, 10**12 - 1),
        ({4: 1, 3: 2}, 1),
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, BYTE_TOKENIZER])
def test_cached_word_encoding_matches_full_text_encoding(name):
    texts = [text or "" for _, text in make_edge_case_rows(500)]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    adapter = TokenizerAdapter(Path(tokenizer_path(name)).read_text())
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert adapter.encode(pa.array(texts)).to_pylist() == expected
    assert adapter.encode(pa.array(["", " "])[:1]).to_pylist() == [[]]


def assert_contiguous_offsets(positions, capacity):
    for _, sequence in positions.sort_values("offset").groupby("sequence_id"):
        *starts, end = [0, *sequence["length"].cumsum()]
        assert sequence["offset"].tolist() == starts and end <= capacity


def test_edge_case_documents_are_split_and_packed_into_fewest_sequences(
    spark, small_batches
):
    rows = [*make_edge_case_rows(), (30, "a " * 2047), (31, "a " * 2048)]
    rows += [(100 + seed, generate_prose(seed * 7, seed)) for seed in range(60)]
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, chunk in enumerate(itertools.batched(token_ids, 2048)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    chunk_index * 2048,
                    len(chunk),
                    zlib.crc32(np.array(chunk, "<u4")),
                )
            )
    layout_df = jobs.build_packing_layout(create_documents_df(spark, rows))
    assert collect_sorted_rows(layout_df.drop("sequence_id", "offset")) == sort_rows(
        expected
    )
    assert_contiguous_offsets(positions := layout_df.toPandas(), 2048)
    assert positions.sequence_id.nunique() == -(-positions["length"].sum() // 2048)


def test_packed_sequence_contains_token_ids_of_each_chunk(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    (row,) = pack_sequences(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)),
        tokenizer_path(PACKING_TOKENIZER),
    ).collect()
    chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
    assert [chunk.tolist() for chunk in chunks] == [
        [*tokenizer.encode(EDGE_CASE_TEXTS[doc_id] or "").ids, 0]
        for doc_id in row.doc_ids
    ]


def test_skewed_length_is_spread_across_partitions_and_invalid_lengths_are_unassigned(
    spark, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    lengths = [(None,), (0,), (11,), *[(5,)] * 2000]
    chunks_df = (
        create_documents_df(spark, lengths, "size long")
        .drop("length")
        .withColumnRenamed("size", "length")
    )
    positions_df = assign_sequence_positions(chunks_df, capacity=10)
    assert (
        set(COLLIDING_COLUMN_NAMES) < set(positions_df.columns)
        and largest_partition_share(positions_df) < 0.3
    )
    assert collect_sorted_rows(
        positions_df.where("sequence_id IS NULL").select("length")
    ) == [(0,), (11,), (None,)]
    assert_contiguous_offsets(
        positions_df.where("sequence_id IS NOT NULL").toPandas(), 10
    )


def test_empty_input_returns_empty_layout(spark):
    assert jobs.build_packing_layout(create_documents_df(spark, [])).collect() == []
