"""Arrow and NumPy helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 4 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Offsets for consecutive runs of the given sizes: zero, then every partial sum."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Offsets of the runs in which all `keys` stay the same, from zero to their length."""
    is_edge = np.zeros(len(keys[0]) + 1, dtype=bool)
    is_edge[[0, -1]] = True
    for key in keys:
        is_edge[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_edge)


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def chunk_slices(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut strings or lists into slices that exceed `limit` bytes or elements by less than one value."""
    is_list = pa.types.is_list(values.type)
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    cuts = run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, cuts, cuts[1:])


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in one array, without a copy, and the offsets of the strings in it."""
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """The strings that lie between the byte `offsets` of `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def lists_from_offsets(
    values: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """The lists that lie between the `offsets` of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """The offsets of the lists in `lists.flatten()`."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each two `offsets` into one."""
    return lists_from_offsets(lists.flatten(), list_offsets(lists)[offsets])


def filter_lists(lists: pa.ListArray, keep: pa.BooleanArray) -> pa.ListArray:
    """Keep in each list the elements that `keep` marks in `lists.flatten()`."""
    if keep.false_count == 0:
        return lists
    kept_before = sizes_to_offsets(keep.to_numpy(zero_copy_only=False))
    return lists_from_offsets(
        lists.flatten().filter(keep), kept_before[list_offsets(lists)]
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text: its longest runs without ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    return filter_lists(parts, pc.greater(pc.binary_length(parts.flatten()), 0))


def split_letter_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text in lower case and without punctuation: runs of letters and their combining marks."""
    runs = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM]+")
    return filter_lists(runs, pc.match_substring_regex(runs.flatten(), r"\pL"))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    as_bytes = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every `length` consecutive values, by the place of the first."""
    hashes = np.zeros(max(len(values) - length + 1, 0), np.uint64)
    for step in range(length):
        hashes += values[step : step + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def ngram_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """The places from which `length` consecutive elements lie in one run."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.flatnonzero(np.arange(len(ends)) + length <= ends)
