"""Document fingerprints for paragraph-level diffs, using invertible Bloom lookup tables (IBLTs) as column expressions.

Each paragraph's digest is inserted into one cell in each of three rows. A cell holds a count, the XOR of its digests
and the XOR of their checksums. Subtracting two tables cancels the shared paragraphs. The difference is decoded by
peeling: a pure cell (one with a single digest) reveals its digest, and removing that digest from its other cells
exposes more pure cells (Eppstein et al., 2011).

Tables are stored sparsely, so the cost scales with the number of paragraphs rather than the table width. Only
row-wise built-in Spark functions are used, so there is no shuffle and no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodemand.llm.columns import WHITESPACE, unique_column_name, text_or_empty

IBLT_WIDTH = 16

_IBLT_ROWS = 3
_RETRY_WIDTHS = [IBLT_WIDTH * 4**attempt for attempt in range(1, 13)]
_MAX_PEELING_ROUNDS = 24
_FORMAT = f"iblt{_IBLT_ROWS}x{IBLT_WIDTH}"


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` column computed from `text`."""
    return docs.withColumn("fingerprint", fingerprint("text"))


def fingerprint(text: Column | str) -> Column:
    """Build a text's 3 x 16 IBLT and serialize it to a string of at most 2 KB, regardless of text length.

    Texts with the same paragraphs, in any order, have the same fingerprint. Null and blank texts have no cells.
    """
    cells = F.transform(
        _sum_cells(_build_cells(paragraph_digests(text), F.lit(IBLT_WIDTH))),
        lambda cell: F.concat_ws(
            ":",
            cell["place"],
            cell["count"],
            F.hex(cell["digests"]),
            F.hex(cell["checksums"]),
        ),
    )
    return F.concat_ws(" ", F.lit(_FORMAT), cells)


def paragraph_digests(text: Column | str) -> Column:
    """Return one digest per non-blank line: the `xxhash64` of the trimmed line.

    Repeats of a paragraph are rehashed with their occurrence index, so that each occurrence has a distinct digest.
    """
    lines = F.transform(
        F.split(text_or_empty(text), "\n"),
        lambda line: F.btrim(line, F.lit(WHITESPACE)),
    )
    digests = F.transform(F.array_remove(lines, ""), lambda line: F.xxhash64(line))

    def rehash_duplicates(occurrences: Column) -> Column:
        return F.transform(
            occurrences,
            lambda digest, index: F.when(index == 0, digest).otherwise(
                F.xxhash64(digest, index)
            ),
        )

    return F.flatten(
        _aggregate_by_key(digests, lambda digest: digest, rehash_duplicates)
    )


def with_fingerprint_diff(
    pairs: DataFrame,
    fingerprint_cols: Sequence[str],
    text_cols: Sequence[str] | None = None,
    output_col: str = "changes",
) -> DataFrame:
    """Diff the (old, new) `fingerprint_cols` and add the result as the struct column `output_col`.

    `removed` and `added` hold the digests of paragraphs found only in the old or only in the new text. `likeness`
    is the Jaccard similarity of their paragraphs (1 if neither has any). A null fingerprint is treated as that of
    an empty text.

    Fingerprints alone can decode up to about 25 differences. Beyond that, `decoded` is false, the lists are
    incomplete and `likeness` is null. If the (old, new) `text_cols` are also given, those rows are retried with
    tables rebuilt from the text, quadrupling the width until they decode. `width` is the width of the last table.
    """
    old_col, new_col, digests_col, diff_col = (
        unique_column_name(pairs, name)
        for name in ("_old", "_new", "_digests", "_attempt")
    )
    diff_df = pairs.withColumns(
        dict(zip((old_col, new_col), map(_parse_fingerprint, fingerprint_cols)))
    )
    diff_df = diff_df.withColumn(
        diff_col, _subtract_and_peel(F.col(old_col), F.col(new_col), F.lit(IBLT_WIDTH))
    )
    diff = F.col(diff_col)

    def retry_decode(previous: Column, width: Column) -> Column:
        old_cells, new_cells = (
            _build_cells(F.col(digests_col)[side], width) for side in (0, 1)
        )
        return F.when(previous["decoded"], previous).otherwise(
            _subtract_and_peel(old_cells, new_cells, width)
        )

    if text_cols:
        diff_df = diff_df.withColumn(
            digests_col,
            F.when(~diff["decoded"], F.array(*map(paragraph_digests, text_cols))),
        )
        diff_df = diff_df.withColumn(
            diff_col, F.aggregate(F.lit(_RETRY_WIDTHS), diff, retry_decode)
        )

    old_size = (
        F.aggregate(old_col, F.lit(0), lambda acc, cell: acc + cell["count"])
        / _IBLT_ROWS
    )
    intersection_size = old_size - F.size(diff["removed"])
    union_size = old_size + F.size(diff["added"])
    similarity = F.when(
        diff["decoded"],
        F.when(union_size == 0, 1.0).otherwise(intersection_size / union_size),
    )
    return diff_df.withColumn(output_col, diff.withField("likeness", similarity)).drop(
        old_col, new_col, digests_col, diff_col
    )


def _parse_fingerprint(text: Column | str) -> Column:
    def parse_cell(fields: Column) -> Column:
        digests, checksums = (
            F.conv(fields[index], 16, -10).cast("long") for index in (2, 3)
        )
        return _cell(fields[0].cast("int"), fields[1].cast("int"), digests, checksums)

    cells = F.array_remove(F.split(F.coalesce(text, F.lit(_FORMAT)), " "), _FORMAT)
    return F.transform(F.transform(cells, lambda cell: F.split(cell, ":")), parse_cell)


def _cell(index: Column, count: Column, digests: Column, checksums: Column) -> Column:
    return F.struct(
        index.alias("place"),
        count.alias("count"),
        digests.alias("digests"),
        checksums.alias("checksums"),
    )


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 16)


def _digest_to_cells(digest: Column, count: Column, width: Column) -> Column:
    indices = (
        F.pmod(F.hash(digest, width, F.lit(row)), width) + row * width
        for row in range(_IBLT_ROWS)
    )
    return F.array(
        *(_cell(index, count, digest, _checksum(digest)) for index in indices)
    )


def _build_cells(digests: Column, width: Column) -> Column:
    """Return the unaggregated cells for all digests."""
    return F.flatten(
        F.transform(digests, lambda digest: _digest_to_cells(digest, F.lit(1), width))
    )


def _sum_cells(cells: Column) -> Column:
    """Aggregate cells by index (`place`) and drop those that cancel out."""

    def add_cell(acc: Column, cell: Column) -> Column:
        digests, checksums = (
            acc[field].bitwiseXOR(cell[field]) for field in ("digests", "checksums")
        )
        return _cell(cell["place"], acc["count"] + cell["count"], digests, checksums)

    zero_cell = _cell(F.lit(0), F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long"))
    sums = _aggregate_by_key(
        cells,
        lambda cell: cell["place"],
        lambda group: F.aggregate(group, zero_cell, add_cell),
    )
    return F.filter(
        sums,
        lambda cell: (cell["count"] != 0)
        | (cell["digests"] != 0)
        | (cell["checksums"] != 0),
    )


def _subtract_and_peel(old_cells: Column, new_cells: Column, width: Column) -> Column:
    """Subtract two IBLTs and peel all pure cells in each round. Decoding succeeds if no cells remain."""

    def make_state(cells: Column, pure_digests: Column, recovered: Column) -> Column:
        return F.struct(
            cells.alias("cells"), pure_digests.alias("lone"), recovered.alias("found")
        )

    def peel_round(state: Column, round_index: Column) -> Column:
        negated_cells = F.transform(
            state["lone"],
            lambda entry: _digest_to_cells(entry["digest"], -entry["count"], width),
        )
        remaining = _sum_cells(F.concat(state["cells"], F.flatten(negated_cells)))
        recovered = F.concat(state["found"], state["lone"])
        next_state = _let(
            remaining,
            lambda cells: make_state(cells, _pure_cell_digests(cells), recovered),
        )
        return F.when(
            (round_index > 0) & (F.size(state["lone"]) == 0), state
        ).otherwise(next_state)

    def build_result(final_state: Column) -> Column:
        def filter_digests(count: int) -> Column:
            return F.sort_array(
                F.filter(final_state["found"], lambda entry: entry["count"] == count)[
                    "digest"
                ]
            )

        is_decoded = F.size(final_state["cells"]) == 0
        fields = {
            "decoded": is_decoded,
            "removed": filter_digests(1),
            "added": filter_digests(-1),
            "width": width,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    difference = F.concat(
        old_cells,
        F.transform(new_cells, lambda cell: cell.withField("count", -cell["count"])),
    )
    empty = F.array().cast("array<struct<digest long, count int>>")
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(_MAX_PEELING_ROUNDS)),
        make_state(difference, empty, empty),
        peel_round,
        build_result,
    )


def _pure_cell_digests(cells: Column) -> Column:
    pure_cells = F.filter(
        cells,
        lambda cell: (F.abs(cell["count"]) == 1)
        & (cell["checksums"] == _checksum(cell["digests"])),
    )
    signed_digests = F.transform(
        pure_cells,
        lambda cell: F.struct(
            cell["digests"].alias("digest"), cell["count"].alias("count")
        ),
    )
    # Deduplicate by sorting, because `array_distinct` is quadratic on structs.
    return _aggregate_by_key(
        signed_digests, lambda entry: entry["digest"], lambda duplicates: duplicates[0]
    )


def _aggregate_by_key(
    values: Column,
    key: Callable[[Column], Column],
    agg_func: Callable[[Column], Column],
) -> Column:
    """Sort an array and apply `agg_func` to each run of equal keys. `key` must be the leading sort field."""

    def aggregate_sorted(sorted_values: Column) -> Column:
        positions = F.transform(sorted_values, lambda _, index: index + 1)
        run_ends = F.filter(
            positions,
            lambda end: ~key(F.get(sorted_values, end)).eqNullSafe(
                key(sorted_values[end - 1])
            ),
        )

        def aggregate_runs(offsets: Column) -> Column:
            end_offsets = F.slice(offsets, 2, F.size(offsets))
            return F.transform(
                end_offsets,
                lambda end, run: agg_func(
                    F.slice(sorted_values, offsets[run] + 1, end - offsets[run])
                ),
            )

        return _let(F.concat(F.array(F.lit(0)), run_ends), aggregate_runs)

    return _let(F.sort_array(values), aggregate_sorted)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would re-evaluate it for each reference."""
    return F.transform(F.array(value), body)[0]
