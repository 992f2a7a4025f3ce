"""Per-class Zstandard dictionaries that score a text window by the difference in its compressed size.

With raw text and unmodified trained dictionaries, noise outweighs the signal from the few words that make a text
toxic. Two steps remove that noise:

- Each word is encoded as two fixed-width hash codes, one for its stem and one for the full word. Matches therefore
  cover whole stems or words rather than arbitrary substrings, and short words save as many bytes as long ones.
- After training, both dictionaries receive the same trained content, plus the codes that are distinctive of their
  own class. They then differ only in the features that separate the classes.
"""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from geodemand.llm.arrays import (
    hash_ngrams,
    split_letter_words,
    list_offsets,
    lists_from_offsets,
    offsets_to_run_ids,
    sizes_to_offsets,
    split_words,
    hash_strings,
    strings_from_offsets,
)
from geodemand.llm.word_cache import encode_distinct

WINDOW_WORDS = 16

_STEM_LENGTH = 5
_CODES_PER_WORD = 2
_CODE_DTYPE = np.dtype("<u8")
_TRAINED_DICT_BYTES = 1 << 10
_MAX_DISTINCTIVE_CODES = 4096
_MIN_FREQUENCY_RATIO = 10
_MIN_LIKELIHOOD_RATIO_STAT = 11
_COMPRESSION_LEVEL = 1


class ClassDictionaries(NamedTuple):
    """Compression dictionaries for class 0 (non-toxic) and class 1 (toxic)."""

    ordinary: bytes
    toxic: bytes

    def savings(self, encoded_texts: pa.ListArray) -> pa.ListArray:
        """Return the bytes saved by the toxic dictionary over the ordinary one for each window of each text."""
        windows = _windows(encoded_texts)
        window_bytes = windows.flatten().to_numpy(zero_copy_only=False)
        ordinary_sizes, toxic_sizes = (
            np.fromiter(
                map(len, map(_build_compressor(dictionary).compress, window_bytes)),
                np.int64,
            )
            for dictionary in self
        )
        return lists_from_offsets(ordinary_sizes - toxic_sizes, list_offsets(windows))


def encode_words(texts: pa.Array) -> pa.ListArray:
    """Encode each lowercased run of letters as two 64-bit hashes: one of its prefix (stem), one of the full word."""

    def encode_tokens(tokens: pa.Array) -> pa.ListArray:
        return encode_distinct(split_letter_words(tokens), hash_stems_and_words)

    def hash_stems_and_words(words: pa.Array) -> pa.ListArray:
        stems = pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH).dictionary_encode()
        pairs = np.column_stack(
            (
                ~hash_strings(stems.dictionary)[stems.indices.to_numpy()],
                hash_strings(words),
            )
        )
        return lists_from_offsets(
            pairs.ravel(), np.arange(len(words) + 1) * _CODES_PER_WORD
        )

    return encode_distinct(split_words(texts), encode_tokens)


def train_dictionaries(
    ordinary: pa.ListArray, toxic: pa.ListArray
) -> ClassDictionaries:
    """Train one dictionary per class from that class's encoded texts."""
    context_counts = _count_distinct_contexts(ordinary), _count_distinct_contexts(toxic)
    distinctive_codes = _select_distinctive_codes(
        *context_counts
    ), _select_distinctive_codes(*reversed(context_counts))
    shared_content = _train_dictionary(ordinary) + _train_dictionary(toxic)
    for code in chain(*distinctive_codes):
        shared_content = shared_content.replace(code, b"")
    # Put the shared content last so that its matches have the same offset, and so the same cost, in both dictionaries.
    return ClassDictionaries(
        *(b"".join(codes) + shared_content for codes in distinctive_codes)
    )


def _train_dictionary(encoded_texts: pa.ListArray) -> bytes:
    """Train a Zstandard dictionary on the windows, or concatenate them if there is too little data to train on."""
    windows = _windows(encoded_texts).flatten().to_pylist()
    if len(encoded_texts.flatten()) * _CODE_DTYPE.itemsize < 10 * _TRAINED_DICT_BYTES:
        return b"".join(windows)
    return zstandard.train_dictionary(
        _TRAINED_DICT_BYTES, windows, k=32, d=8, accel=10, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _count_distinct_contexts(encoded_texts: pa.ListArray) -> pd.Series:
    """Count the distinct contexts of each code. Unlike raw frequency, this is not inflated by duplicated text."""
    codes = encoded_texts.flatten().to_numpy()
    context_hashes = pd.Series(
        hash_ngrams(np.pad(codes, _CODES_PER_WORD), 2 * _CODES_PER_WORD + 1)
    )
    return pd.Series(codes[~context_hashes.duplicated().to_numpy()]).value_counts(
        sort=False
    )


def _select_distinctive_codes(
    class_counts: pd.Series, other_counts: pd.Series
) -> list[bytes]:
    """Select codes that are far more frequent in `class_counts` and pass a likelihood-ratio test, strongest last."""
    class_share = (class_counts.sum() + 1) / (
        class_counts.sum() + other_counts.sum() + 2
    )
    other_counts = other_counts.reindex(class_counts.index, fill_value=0)
    totals = class_counts + other_counts
    g_statistic = 2 * (
        class_counts * np.log(class_counts / totals / class_share)
        + other_counts * np.log(other_counts.clip(lower=1) / totals / (1 - class_share))
    )
    is_distinctive = (g_statistic >= _MIN_LIKELIHOOD_RATIO_STAT) & (
        class_counts / class_share
        >= _MIN_FREQUENCY_RATIO * other_counts / (1 - class_share)
    )
    top_codes = (
        g_statistic[is_distinctive]
        .sort_index()
        .sort_values(kind="stable")
        .index[-_MAX_DISTINCTIVE_CODES:]
    )
    return [code.tobytes() for code in top_codes.to_numpy(_CODE_DTYPE)]


def _windows(encoded_texts: pa.ListArray) -> pa.ListArray:
    """Split each text's codes into non-overlapping windows, as bytes. The last window may be shorter."""
    offsets = list_offsets(encoded_texts)
    window_size = WINDOW_WORDS * _CODES_PER_WORD
    window_offsets = sizes_to_offsets(-(-np.diff(offsets) // window_size))
    text_ids = offsets_to_run_ids(window_offsets)
    boundaries = np.append(
        offsets[text_ids]
        + (np.arange(len(text_ids)) - window_offsets[text_ids]) * window_size,
        offsets[-1],
    )
    return lists_from_offsets(
        strings_from_offsets(
            encoded_texts.flatten().to_numpy(),
            boundaries * _CODE_DTYPE.itemsize,
            pa.binary(),
        ),
        window_offsets,
    )


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with the greedy strategy, which follows hash chains and so finds every code.

    The faster strategies miss codes because of hash collisions.
    """
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=14,
        hash_log=15,
        chain_log=15,
        search_log=4,
        min_match=6,
    )
    compression_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    compression_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=compression_dict, compression_params=params
    )
