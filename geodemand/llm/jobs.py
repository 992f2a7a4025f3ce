"""Jobs that run each corpus operator on a full table in a data directory and return one summary row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.llm.bpe import with_round_trip
from geodemand.llm.columns import normalize_whitespace
from geodemand.llm.exact_dedup import find_exact_duplicates
from geodemand.llm.language_id import fit_language_model, with_language
from geodemand.llm.packing import split_into_pieces, assign_sequence_positions
from geodemand.llm.quality import fit_quality_model, with_quality
from geodemand.llm.simhash import find_near_duplicates
from geodemand.llm.substring_dedup import with_duplicates_removed
from geodemand.llm.tables import (
    BYTE_TOKENIZER,
    PACKING_TOKENIZER,
    in_fold,
    read_corpus_table,
    tokenizer_path,
)
from geodemand.llm.toxicity import fit_toxicity_model, with_toxicity
from geodemand.llm.warc import write_archive
from geodemand.storage import output_path

DECISION_THRESHOLD = 0.3


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each piece of `docs` a position in a 2,048-token sequence, replacing its token ids with their CRC-32."""
    pieces = split_into_pieces(docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    return assign_sequence_positions(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `build_packing_layout` on all documents."""
    return build_packing_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read each back through the capture index, and return its record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    records = write_archive(pages, output_path(spark, out_dir, "archive")).read_urls(
        pages
    )
    size = F.length("payload").cast("long")
    digest = F.sha2("payload", 256)
    records_with_metadata = records.withColumns(
        {"payload_bytes": size, "payload_digest": digest}
    )
    return records_with_metadata.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, holding out 20% of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(0, 5)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_round_trip(docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained document in its group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return total and removed word counts and a digest of what remains."""
    deduplicated = with_duplicates_removed(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized = deduplicated.select(
        "doc_id", "n_removed", normalize_whitespace().alias("kept")
    )
    n_spaces = F.octet_length("kept") - F.octet_length(F.replace("kept", F.lit(" ")))
    n_words = F.col("n_removed") + n_spaces + (F.col("kept") != "").cast("int")
    return normalized.select(
        "doc_id",
        n_words.alias("n_words"),
        "n_removed",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out the labels of 20% of the documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(0, 5)
    return _select_predictions(
        with_quality(docs, fit_quality_model(docs, labels.filter(~held_out))), held_out
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, holding out the labels of 25% of the documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(2, 4)
    return _select_predictions(
        with_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out))),
        held_out,
    )


def find_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the first document in its near-duplicate cluster."""
    components = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
