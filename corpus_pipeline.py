"""Five-stage pipeline that turns raw documents into a packing layout of training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last return rows
of `documents` with the schema unchanged, including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geodemand.llm.exact_dedup import drop_exact_duplicates
from geodemand.llm.jobs import build_packing_layout
from geodemand.llm.language_id import filter_by_language_score, fit_language_model
from geodemand.llm.simhash import drop_near_duplicates
from geodemand.llm.substring_dedup import drop_duplicate_passages
from geodemand.llm.tables import read_corpus_table
from geodemand.storage import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the `lang` labels and drop texts that are null, have no letters or match no language.

    Documents with a null `lang` are scored on their text like any other. If no document is labelled, all are dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, including null and blank ones. Keep the longest, then the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts by SimHash (3-word shingles, Hamming distance <= 3) and keep each one's lowest id, nulls last."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans that also occur in a document with a lower id, and drop documents emptied as a result.

    Rows with a null text or id are left unchanged. `n_chars` is updated for modified texts.
    """
    return drop_duplicate_passages(docs, window_words=13, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence. A null or empty text counts as one token."""
    return build_packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
