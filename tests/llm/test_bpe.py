import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from geodemand.llm import jobs, word_cache
from geodemand.llm.bpe import (
    BpeEncoder,
    Vocabulary,
    with_decoded_text,
    with_round_trip,
    with_token_ids,
)
from geodemand.llm.pair_index import MergeTable, apply_merges
from geodemand.llm.tables import BYTE_TOKENIZER, PACKING_TOKENIZER, tokenizer_path
from tests.compare import sort_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_prose

TOKENIZER_FILE = tokenizer_path(BYTE_TOKENIZER)
LIBRARY = Tokenizer.from_file(TOKENIZER_FILE)
VOCABULARY = Vocabulary(TOKENIZER_FILE)
EDGE_CASE_FRAGMENTS = [
    *"  \n\t\r\x0b\x1c \u0085 　aeés'.,!=0٣я",
    "'ll",
    "the",
    "<|endoftext|>",
    "́",
    "ᚠ",
    "‐",
]


@settings(deadline=None, database=None, derandomize=True, max_examples=60)
@given(strategies.lists(strategies.text(), min_size=1))
def test_encoding_matches_reference_tokenizer_and_round_trips(texts):
    ids = BpeEncoder(VOCABULARY).encode(pa.array(texts))
    assert ids.to_pylist() == [LIBRARY.encode(text).ids for text in texts]
    assert VOCABULARY.decode(ids).to_pylist() == texts


def test_whitespace_marks_and_special_tokens_match_reference_tokenizer(monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHED_WORDS", 3000)
    rng = random.Random(5)
    encoder = BpeEncoder(VOCABULARY)
    for _ in range(4):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 12)))
            for _ in range(2000)
        ]
        texts += ["=" * 999, "a" * 1001]
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            LIBRARY.encode(text).ids for text in texts
        ]


def test_overlapping_pairs_merge_left_to_right_within_word_boundaries():
    symbols, offsets = apply_merges(
        np.zeros(8, int), np.array([0, 5, 5, 6, 8]), MergeTable([(0, 0, 1), (1, 1, 2)])
    )
    assert (symbols.tolist(), offsets.tolist()) == ([2, 0, 0, 1], [0, 2, 2, 3, 4])


def test_job_digests_match_reference_tokenizer_without_shuffle(
    spark, as_folder, small_batches
):
    expected = []
    for doc_id, text in make_edge_case_rows():
        ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), LIBRARY.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(part.encode()).hexdigest() for part in hash_inputs),
            )
        )
    result_df = jobs.encode_and_decode(
        spark, as_folder(documents=create_documents_df(spark, make_edge_case_rows()))
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        expected
    ) and "Exchange" not in get_physical_plan(result_df)


def test_separate_encode_and_decode_preserve_input_columns(spark):
    docs_df = create_documents_df(spark, [(1, generate_prose(50, 1)), (2, None)])
    decoded_df = with_decoded_text(
        with_token_ids(docs_df, TOKENIZER_FILE), TOKENIZER_FILE
    )
    assert decoded_df.columns == [*docs_df.columns, "ids", "decoded"]
    assert collect_sorted_rows(decoded_df.select("decoded")) == [
        ("",),
        (generate_prose(50, 1),),
    ]
    assert with_round_trip(docs_df.limit(0), TOKENIZER_FILE).collect() == []


def test_decoding_invalid_ids_matches_reference_tokenizer(spark):
    rng = random.Random(6)
    id_lists = [rng.choices([*range(94, 256), 50256, 60_000], k=8) for _ in range(300)]
    ids_df = create_documents_df(
        spark,
        enumerate([*id_lists, None, [None, -1, 64]]),
        "doc_id long, ids array<int>",
    )
    expected = [
        *(LIBRARY.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]
    assert collect_sorted_rows(
        with_decoded_text(ids_df, TOKENIZER_FILE).select("doc_id", "decoded")
    ) == list(enumerate(expected))


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="normalizer"):
        Vocabulary(tokenizer_path(PACKING_TOKENIZER))
    with pytest.raises(ValueError, match="later merge"):
        MergeTable([(1, 1, 2), (0, 0, 1)])
