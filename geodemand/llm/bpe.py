"""Byte-level BPE encoding and decoding that produces the same token ids as the `tokenizers` library.

Merges are vectorized rather than applied word by word. Each task concatenates the uncached words of its partition,
a few megabytes at a time, and `pair_index` applies each merge rank once to the whole chunk. The library is used
only for pre-tokenization.
"""

from __future__ import annotations

import json
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from geodemand.llm.arrays import (
    get_string_buffers,
    filter_lists,
    list_offsets,
    lists_from_offsets,
    sizes_to_offsets,
    strings_from_offsets,
)
from geodemand.llm.columns import (
    IS_SPACE_BYTE,
    ArrayFunction,
    apply_in_chunks,
    text_or_empty,
    with_struct_fields,
)
from geodemand.llm.pair_index import MergeTable, apply_merges
from geodemand.llm.word_cache import (
    PUNCTUATION,
    TOKENIZING_CHUNK_BYTES,
    WordCache,
    encode_distinct,
    encode_with_punctuation_split,
)

_UNICODE_SPACE_PENULTIMATE_BYTES = sorted(
    {c.encode()[-2] for c in map(chr, range(0x80, 0x3001)) if c.isspace()}
)


def with_token_ids(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text`. Null or empty text yields an empty array.

    Special tokens are recognized in the text but never added. `tokenizer_file` is a byte-level BPE tokenizer in
    the `tokenizers` JSON format, and only needs to exist on the driver.
    """
    vocabulary = Vocabulary(tokenizer_file)
    ids = apply_in_chunks(
        lambda: BpeEncoder(vocabulary).encode,
        text_or_empty(),
        "array<int>",
        TOKENIZING_CHUNK_BYTES,
    )
    return docs.withColumn("ids", ids)


def with_decoded_text(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add a `decoded` column with the text decoded from `ids`, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    vocabulary = Vocabulary(tokenizer_file)
    ids = F.coalesce(F.col("ids").cast("array<long>"), F.array())
    return df.withColumn(
        "decoded", apply_in_chunks(lambda: vocabulary.decode, ids, "string")
    )


def with_round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply the equivalent of `with_token_ids` followed by `with_decoded_text` in a single pass."""
    vocabulary = Vocabulary(tokenizer_file)

    def make_round_trip() -> ArrayFunction:
        encoder = BpeEncoder(vocabulary)

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)], ["ids", "decoded"]
            )

        return round_trip

    schema = "ids array<int>, decoded string"
    return with_struct_fields(
        docs,
        apply_in_chunks(
            make_round_trip, text_or_empty(), schema, TOKENIZING_CHUNK_BYTES
        ),
    )


class Vocabulary:
    """The tokens and merge rules of a byte-level BPE tokenizer."""

    def __init__(self, tokenizer_file: str):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _validate_tokenizer(config)
        token_to_id = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self.merges = MergeTable(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ]
        )
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        alphabet = _byte_level_alphabet()
        self.byte_ids = np.array([token_to_id[char] for char in alphabet], np.int32)
        self._letter_bytes = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: self.spelling(token) for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

    def spelling(self, token: str) -> bytes:
        """Convert a token from the printable byte-level alphabet to its raw bytes."""
        return token.translate(self._letter_bytes).encode("latin-1")

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        is_known = pc.and_(
            pc.greater_equal(ids.flatten(), 0),
            pc.less(ids.flatten(), len(self._spellings)),
        )
        ids = filter_lists(ids, is_known.fill_null(False))
        data, offsets = get_string_buffers(self._spellings.take(ids.flatten()))
        bounds = offsets[list_offsets(ids)].tolist()
        return pa.array(
            [
                str(data[start:end], "utf-8", "replace")
                for start, end in zip(bounds, bounds[1:])
            ],
            pa.string(),
        )


class BpeEncoder:
    """Encodes the chunks of one partition, caching encoded words across chunks."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._cache = WordCache(self._merge)
        self._splitter = ByteLevel(add_prefix_space=False)
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return encode_distinct(_split_before_whitespace(texts), self._encode_stretches)

    def _encode_stretches(self, segments: pa.Array) -> pa.ListArray:
        ends_in_punctuation = pc.match_substring_regex(
            segments, rf"^\s*\pL+[{PUNCTUATION}]+$"
        )
        return encode_with_punctuation_split(segments, ends_in_punctuation, self._cache)

    def _merge(self, segments: pa.Array) -> pa.ListArray:
        is_single_word = pc.match_substring_regex(segments, r"^ ?\pL+$").to_pylist()
        segment_bytes = segments.cast(pa.binary()).to_pylist()
        segment_words = [
            [segment] if is_word else self._split(segment.decode())
            for segment, is_word in zip(segment_bytes, is_single_word)
        ]
        words = list(chain.from_iterable(segment_words))
        special_ids_by_index = {
            index: word for index, word in enumerate(words) if isinstance(word, int)
        }
        for index in special_ids_by_index:
            words[index] = b"?"
        data, offsets = get_string_buffers(pa.array(words, pa.binary()))
        symbols = self._vocabulary.byte_ids[data]
        symbols[offsets[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )
        ids, offsets = apply_merges(symbols, offsets, self._vocabulary.merges)
        return lists_from_offsets(
            ids, offsets[sizes_to_offsets([len(parts) for parts in segment_words])]
        )

    def _split(self, segment: str) -> list[bytes | int]:
        """Pre-tokenize a text segment, returning words as bytes and special tokens as ids."""
        words = []
        for part in self._special.split(segment):
            if part in self._vocabulary.special_ids:
                words.append(self._vocabulary.special_ids[part])
            else:
                words += [
                    self._vocabulary.spelling(word)
                    for word, _ in self._splitter.pre_tokenize_str(part)
                ]
        return words


def _split_before_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split texts where ASCII whitespace follows a known non-whitespace character. No word spans such a boundary."""
    data, offsets = get_string_buffers(texts)
    space_positions = np.flatnonzero(IS_SPACE_BYTE[data[2:]]) + 2
    last_byte = data[space_positions - 1]
    penultimate_byte = data[space_positions - 2]
    may_follow_space = IS_SPACE_BYTE[last_byte] | (last_byte >= 0x80) & np.isin(
        penultimate_byte, _UNICODE_SPACE_PENULTIMATE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[space_positions[~may_follow_space]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return lists_from_offsets(
        strings_from_offsets(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def _byte_level_alphabet() -> list[str]:
    """Return the character for each byte: Latin-1 for visible bytes, and code points from U+0100 for the rest."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    special_tokens = config["added_tokens"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = {
        "a model other than plain BPE": model["type"] != "BPE"
        or any(model.get(name) for name in model_options),
        "a normalizer": config["normalizer"],
        "another split into words": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "a prefix space": pre_tokenizer.get("add_prefix_space"),
        "special tokens that hold or depend on white space": any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"\s", token["content"])
            for token in special_tokens
        ),
        "special tokens like words": any(
            re.fullmatch(rf"[\w{PUNCTUATION}]+", token["content"])
            for token in special_tokens
        ),
    }
    if violations := [feature for feature, is_used in unsupported.items() if is_used]:
        raise ValueError(
            f"This tokenizer is not supported, because it has {' and '.join(violations)}."
        )
