"""Exact deduplication by two-pass Bloom filtering.

The first pass builds a Bloom filter of the text digests that may be duplicated. The second pass shuffles and
compares only the candidate rows that match the filter; all other rows are unique and skip the shuffle.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geodemand.llm.bloom import FILTER_BYTES, build_duplicate_key_filter
from geodemand.llm.columns import WHITESPACE, text_or_empty, text_hash
from geodemand.llm.survivors import select_retained_documents
from geodemand.operators.skew import skew_aware_join
from geodemand.storage import materialize


def find_exact_duplicates(
    docs: DataFrame, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Return one row per document with `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank texts
    form one group. Each group keeps the row with the longest original text, breaking ties by smallest id (nulls
    last). Exactly one row per group is kept, even if rows are fully identical. Other columns are ignored.

    `filter_bytes` caps the size of the broadcast Bloom filter. Two bytes per document give a false positive rate
    of 0.1%; a smaller filter shuffles more unique rows but gives the same result.
    """
    return _flag_duplicates(docs, filter_bytes).drop("version")


def drop_exact_duplicates(
    docs: DataFrame, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their original columns."""
    return select_retained_documents(
        docs, _flag_duplicates(docs, filter_bytes).filter(F.col("group_size") > 1)
    )


def _flag_duplicates(docs: DataFrame, filter_bytes: int) -> DataFrame:
    digests = docs.select(
        "doc_id",
        text_hash().alias("version"),
        F.sha2(_remove_whitespace(text_or_empty()), 256).alias("text_sha256"),
        F.length(text_or_empty()).alias("length"),
        F.monotonically_increasing_id().alias("row"),
    )
    digests = materialize(digests, "digests")
    is_candidate = build_duplicate_key_filter(
        digests, "text_sha256", filter_bytes
    ).might_hold("text_sha256")

    candidates = digests.filter(is_candidate)
    sort_key = F.struct(
        -F.col("length"), F.isnull("doc_id"), "doc_id", "version", "row"
    )
    groups = candidates.groupBy("text_sha256").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("group_size")
    )
    groups = groups.selectExpr(
        "text_sha256", "group_size", "best.doc_id AS keep_id", "best.row AS keep_row"
    )
    resolved_candidates = skew_aware_join(
        candidates, materialize(groups, "groups"), ["text_sha256"], sizes="group_size"
    )

    singleton_cols = {
        "group_size": F.lit(1).cast("long"),
        "keep_id": F.col("doc_id"),
        "keep_row": F.col("row"),
    }
    all_rows = (
        digests.filter(~is_candidate)
        .withColumns(singleton_cols)
        .unionByName(resolved_candidates)
    )
    is_kept = (F.col("row") == F.col("keep_row")).alias("kept")
    return all_rows.select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "version"
    )


def _remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace. Literal replacements operate on bytes and are several times faster than a regex."""
    return functools.reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text
    )
