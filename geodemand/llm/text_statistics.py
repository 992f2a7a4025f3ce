"""Language-independent document statistics covering characters, words, lines and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geodemand.llm.arrays import (
    get_string_buffers,
    filter_lists,
    list_offsets,
    offsets_to_run_ids,
    split_words,
)

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "full_stop": b".",
    "pause": b",;:",
    "emphasis": b"!?",
    "bracket": b"()[]{}<>",
    "symbol": b"#$%&*+=@^_`|~/\\",
    "non_ascii": bytes(range(0x80, 0x100)),
}


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute statistics for non-null texts, keyed by name. All values are finite, and zero for an empty text."""
    words = split_words(texts)
    lines = pc.split_pattern(texts, "\n")
    lines = filter_lists(lines, pc.match_substring_regex(lines.flatten(), r"\S"))
    word_bytes = pc.binary_length(words.flatten()).to_numpy()
    ends_sentence = pc.match_substring_regex(lines.flatten(), r"[.!?\"]\s*$").to_numpy(
        zero_copy_only=False
    )
    return {
        **_byte_statistics(texts),
        **_unit_statistics("word", words),
        **_unit_statistics("line", lines),
        "short_word_share": _mean_per_list(word_bytes <= 3, words),
        "long_word_share": _mean_per_list(word_bytes >= 20, words),
        "closed_line_share": _mean_per_list(ends_sentence, lines),
    }


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_string_buffers(texts)
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    frequencies = counts / np.maximum(np.diff(offsets), 1)[:, None]
    return {
        "bytes": np.diff(offsets),
        "byte_entropy": -(frequencies * np.log2(np.where(counts, frequencies, 1))).sum(
            axis=1
        ),
        **{
            f"{name}_share": frequencies[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
    }


def _unit_statistics(unit_name: str, units: pa.ListArray) -> dict[str, np.ndarray]:
    """Compute the count, mean length and repetition ratios of the words or lines in each text."""
    offsets = list_offsets(units)
    counts = np.diff(offsets)
    keys = (
        offsets_to_run_ids(offsets) << 32
        | units.flatten().dictionary_encode().indices.to_numpy()
    )
    unique_keys, key_counts = np.unique(keys, return_counts=True)
    max_counts = np.zeros(len(units), np.int64)
    np.maximum.at(max_counts, unique_keys >> 32, key_counts)
    return {
        f"{unit_name}s": counts,
        f"mean_{unit_name}_bytes": _mean_per_list(
            pc.binary_length(units.flatten()).to_numpy(), units
        ),
        f"repeated_{unit_name}_share": np.bincount(
            unique_keys >> 32, key_counts - 1, len(units)
        )
        / np.maximum(counts, 1),
        f"commonest_{unit_name}_share": max_counts / np.maximum(counts, 1),
        f"stuttered_{unit_name}_share": _mean_per_list(
            np.diff(keys, prepend=-1) == 0, units
        ),
    }


def _mean_per_list(values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    offsets = list_offsets(lists)
    return np.diff(np.append(0, np.cumsum(values))[offsets]) / np.maximum(
        np.diff(offsets), 1
    )
