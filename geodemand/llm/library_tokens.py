"""Tokenization with the `tokenizers` library, encoding each distinct word once when that gives identical ids."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from geodemand.llm.arrays import chunk_slices, split_words
from geodemand.llm.word_cache import (
    PUNCTUATION,
    TOKEN_IDS_TYPE,
    WordCache,
    encode_distinct,
    encode_with_punctuation_split,
)

_LATIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{PUNCTUATION}]*$"
_ENCODE_BATCH_BYTES = 64 << 10
_PROBE_TEXT = " \t".join(
    f"It's 25 Ünusual{mark}  WORDS{mark}{mark}\r\n(here)" for mark in PUNCTUATION
)


class TokenizerAdapter:
    """Encodes texts like `Tokenizer.encode`, without special tokens, truncation or padding.

    A tokenizer that ignores whitespace and case and splits on punctuation gives the same ids word by word.
    This is checked on a probe text; if the ids differ, the adapter falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._new_words)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [_PROBE_TEXT, *(f"a{token}z {token.upper()}." for token in added_tokens)]
        )
        self.encode = (
            self._word_by_word
            if self._word_by_word(probe).equals(self._whole(probe))
            else self._whole
        )

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encoded_chunks = [pa.array([], TOKEN_IDS_TYPE)]
        for chunk in chunk_slices(texts, _ENCODE_BATCH_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(encoded_chunks)

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        return encode_distinct(split_words(texts), self._words)

    def _words(self, words: pa.Array) -> pa.ListArray:
        is_latin = pc.match_substring_regex(words, _LATIN_WORD_PATTERN)
        return encode_with_punctuation_split(
            pc.if_else(is_latin, pc.utf8_lower(words), words), is_latin, self._cache
        )

    def _new_words(self, words: pa.Array) -> pa.ListArray:
        """Encode cache misses. Plain a-z words skip normalization and pre-tokenization, the library's main costs."""
        is_plain = pc.match_substring_regex(words, "^[a-z]+$")
        tokenize = self._tokenizer.model.tokenize
        plain_ids = (
            [token.id for token in tokenize(word)]
            for word in words.filter(is_plain).to_pylist()
        )
        combined_ids = pa.concat_arrays(
            [
                pa.array(plain_ids, TOKEN_IDS_TYPE),
                self._whole(words.filter(pc.invert(is_plain))),
            ]
        )
        return combined_ids.take(pc.sort_indices(pc.sort_indices(pc.invert(is_plain))))
