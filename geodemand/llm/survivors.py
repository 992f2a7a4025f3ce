"""Filter documents according to deduplication decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodemand.llm.bloom import build_key_filter
from geodemand.llm.columns import text_hash
from geodemand.operators.skew import skew_aware_join
from geodemand.storage import materialize


def select_retained_documents(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the rows of `docs` that have no duplicates, plus one row for each duplicate marked as `kept`.

    `duplicates` has `doc_id`, `version` (see `text_hash`) and `kept` for every member of a group of
    two or more. Only documents whose ids pass a Bloom filter built from these members are shuffled.
    """
    aggregations = F.bool_or("kept").alias("kept"), F.count("*").alias("repeats")
    decisions = materialize(
        duplicates.groupBy("doc_id", "version").agg(*aggregations), "decisions"
    )
    is_candidate = build_key_filter(decisions, "doc_id").might_hold("doc_id")
    # A single non-null join key lets dropDuplicates reuse the join's partitioning.
    key = F.concat_ws(":", "doc_id", "version").alias("key")
    candidates = docs.filter(is_candidate).select(
        "doc_id", text_hash().alias("version"), F.struct("*").alias("row")
    )
    joined = skew_aware_join(
        candidates.select(key, "row"),
        decisions.select(key, "kept", "repeats"),
        ["key"],
        "left",
        "repeats",
    )
    retained = joined.filter(F.coalesce("kept", F.lit(True))).dropDuplicates(["key"])
    return docs.filter(~is_candidate).union(retained.select("row.*"))
