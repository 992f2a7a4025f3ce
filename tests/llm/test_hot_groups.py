"""Data skew tests: with one hot key and broadcast joins disabled, results stay correct and partitions stay balanced."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from geodemand.llm import jobs, sql
from geodemand.llm.components import connected_components
from geodemand.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from geodemand.llm.shared_hashes import find_shared_hashes
from geodemand.llm.simhash import find_near_duplicates
from geodemand.llm.warc import _plan_records
from geodemand.storage import materialize
from tests.compare import (
    assert_same_rows,
    sort_rows,
    largest_partition_share,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.corpus import create_documents_df, generate_prose, run_corpus_sql

pytestmark = pytest.mark.usefixtures("everything_is_large", "many_partitions")

DUPLICATE_TEXT = generate_prose(40, 0)
ROWS = [
    (doc_id, DUPLICATE_TEXT if doc_id % 4 else generate_prose(40, doc_id))
    for doc_id in range(1, 401)
]


@pytest.fixture
def many_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "11"})


def test_large_exact_duplicate_group_is_spread_across_partitions(spark):
    docs = create_documents_df(spark, ROWS)
    duplicates_df = find_exact_duplicates(docs)
    assert_same_rows(
        duplicates_df, run_corpus_sql(sql.EXACT_DUPLICATES, documents=docs)
    )
    assert largest_partition_share(duplicates_df) < 0.5


def test_identical_rows_with_null_id_are_deduplicated(spark):
    rows = [
        (None, text) if text == DUPLICATE_TEXT else (doc_id, text)
        for doc_id, text in ROWS
    ]
    assert collect_sorted_rows(
        drop_exact_duplicates(create_documents_df(spark, rows)).select("doc_id", "text")
    ) == sort_rows(set(rows))


def test_drop_exact_duplicates_uses_two_shuffles(spark):
    deduplicated_df = drop_exact_duplicates(
        materialize(create_documents_df(spark, ROWS), "documents")
    )
    assert get_physical_plan(deduplicated_df, "simple").count("Exchange") == 2
    assert deduplicated_df.count() == 101


def test_hot_fingerprint_is_spread_across_partitions(spark):
    labelled_df = find_near_duplicates(create_documents_df(spark, ROWS))
    expected = [
        (doc_id, 1, 300) if text == DUPLICATE_TEXT else (doc_id, doc_id, 1)
        for doc_id, text in ROWS
    ]
    assert collect_sorted_rows(
        labelled_df.select("doc_id", "component_id", "component_size")
    ) == sort_rows(expected)
    assert largest_partition_share(labelled_df) < 0.5


def test_high_degree_nodes_share_a_component_with_all_neighbours(spark):
    labels = connected_components(
        spark.range(2, 302).selectExpr("id AS node", "id % 2 AS other")
    )
    components = labels.groupBy("label").agg(
        F.count("*"), F.count_distinct(F.col("node") % 2)
    )
    assert collect_sorted_rows(components.drop("label")) == [(151, 1), (151, 1)]


def test_hash_buckets_are_partitioned_evenly_in_one_shuffle(spark):
    def pairwise_hashes(batch):
        ids = batch["doc_id"].to_numpy()
        return np.stack(((ids + 1) // 2, ids, 0 * ids))

    shared_hashes_df = find_shared_hashes(
        create_documents_df(spark, ROWS).select("doc_id", "text"), pairwise_hashes
    )
    assert get_physical_plan(shared_hashes_df, "simple").count("Exchange") == 1
    assert collect_sorted_rows(shared_hashes_df.select("doc_id", "first_doc_id")) == [
        (doc_id, doc_id - 1 | 1) for doc_id, _ in ROWS
    ]
    assert largest_partition_share(shared_hashes_df) < 0.12


def test_frequent_passage_is_removed_whether_standalone_or_embedded(spark, as_folder):
    docs = create_documents_df(
        spark,
        [
            (
                doc_id,
                f"{generate_prose(9, -doc_id)} {text} {doc_id}" if doc_id % 2 else text,
            )
            for doc_id, text in ROWS
        ],
    )
    actual = jobs.deduplicate_passages(spark, as_folder(documents=docs))
    assert_same_rows(actual, run_corpus_sql(sql.DEDUPLICATED_PASSAGES, documents=docs))


def test_revisit_records_of_hot_payload_are_spread_across_partitions(spark, as_folder):
    rows = [(page_id, f"https://example.org/{page_id}", html) for page_id, html in ROWS]
    pages = create_documents_df(spark, rows, "page_id long, url string, html string")
    actual = jobs.archive_pages(spark, as_folder(pages=pages))
    assert_same_rows(actual, run_corpus_sql(sql.ARCHIVED_PAGES, pages=pages))
    assert (
        largest_partition_share(_plan_records(materialize(pages, "pages"), 100)) < 0.5
    )
