"""Word-level deduplication and caching to avoid tokenizing the same word repeatedly."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geodemand.llm.arrays import (
    get_string_buffers,
    concat_lists,
    list_offsets,
    strings_from_offsets,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())
TOKENIZING_CHUNK_BYTES = 8 << 20

# Punctuation that both supported tokenizer types split from the preceding letters.
PUNCTUATION = "!#$%&*,.:;?"

_CACHED_WORDS = 1_000_000

Encoder = Callable[[pa.Array], pa.ListArray]


def encode_distinct(words: pa.ListArray, encode: Encoder) -> pa.ListArray:
    """Return the token ids for each list of words, encoding each distinct word only once."""
    dict_array = words.flatten().dictionary_encode()
    return concat_lists(
        encode(dict_array.dictionary).take(dict_array.indices), list_offsets(words)
    )


def encode_with_punctuation_split(
    words: pa.Array, can_split: pa.BooleanArray, encode: Encoder
) -> pa.ListArray:
    """Encode trailing punctuation separately where `can_split` is true, which leaves far fewer distinct words."""
    data, offsets = get_string_buffers(words)
    stem_bytes = pc.binary_length(
        pc.if_else(can_split, pc.ascii_rtrim(words, PUNCTUATION), words)
    ).to_numpy()
    split_offsets = np.repeat(offsets, 2)[:-1]
    split_offsets[1::2] += stem_bytes
    return concat_lists(
        encode(strings_from_offsets(data, split_offsets)),
        np.arange(0, len(split_offsets), 2),
    )


class WordCache:
    """An encoder wrapper that only encodes cache misses. The cache is cleared when it exceeds its size limit."""

    def __init__(self, encode: Encoder):
        self._encode = encode
        self._forget()

    def __call__(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _CACHED_WORDS:
            self._forget()
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_array.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(self._words[num_cached:])]
        )
        return self._ids.take(dict_array.indices[num_cached:])

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], TOKEN_IDS_TYPE)
