"""Relative Lempel-Ziv parsing of a block of words against reference blocks."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate


def find_long_factors(
    block: str, references: Sequence[str], min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start word, exclusive end word, reference index) for each factor of at least `min_words` words.

    All texts must be words joined by single spaces. A factor is the longest match from its start word within a
    single reference. A plain greedy parse would resume at the factor's end and miss matches that span that
    boundary, so parsing resumes at the first window that crosses it. This covers every matching window.
    """
    text = f" {block} "
    space_offsets = [space.start() for space in re.finditer(" ", text)]
    dictionary = "".join(f" {reference} \n" for reference in references)
    reference_ends = list(accumulate(len(reference) + 3 for reference in references))
    start = 0

    def find_match(end: int) -> int:
        return dictionary.find(text[space_offsets[start] : space_offsets[end] + 1])

    while start + min_words < len(space_offsets):
        if find_match(start + min_words) < 0:
            start += 1
            continue
        end = (
            bisect_left(
                range(len(space_offsets)),
                True,
                start + min_words + 1,
                key=lambda end: find_match(end) < 0,
            )
            - 1
        )
        yield start, end, bisect_right(reference_ends, find_match(end))
        start = end - min_words + 1
