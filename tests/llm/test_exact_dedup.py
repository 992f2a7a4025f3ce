import pytest

from geodemand.llm import sql
from geodemand.llm.__main__ import main
from geodemand.llm.bloom import FILTER_BYTES, build_duplicate_key_filter
from geodemand.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from geodemand.llm.tables import read_corpus_table
from tests.compare import assert_same_rows, sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    data_dir,
    create_documents_df,
    make_edge_case_rows,
    run_corpus_sql,
)

DUPLICATE_ROWS = [
    (30, "a b"),
    (31, "a  b"),
    (32, "a\n\x0bb"),
    (None, "ab  "),
    (33, "A b"),
    (34, "a b"),
    (34, "ab"),
]


@pytest.mark.parametrize("filter_bytes", [FILTER_BYTES, 1])
def test_edge_cases_match_reference_sql_with_default_or_saturated_bloom_filter(
    spark, small_batches, filter_bytes
):
    docs_df = create_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            *DUPLICATE_ROWS,
            *((doc_id, str(max(doc_id, 400))) for doc_id in range(100, 900)),
        ],
    )
    assert_same_rows(
        find_exact_duplicates(docs_df, filter_bytes),
        run_corpus_sql(sql.EXACT_DUPLICATES, documents=docs_df),
    )


def test_cli_job_matches_reference_sql(spark, tmp_path):
    docs_df = read_corpus_table(spark, data_dir("sf0.01"), "documents")
    expected = run_corpus_sql(sql.EXACT_DUPLICATES, documents=docs_df)
    main(["find_exact_copies", data_dir("sf0.01"), f"{tmp_path}/result"], spark)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected)


def test_bloom_filter_finds_all_cross_partition_duplicates_with_few_false_positives(
    spark,
):
    keys_df = spark.range(0, 21_000, numPartitions=7).selectExpr("id % 20000 AS key")
    candidate_keys = (
        keys_df.where(build_duplicate_key_filter(keys_df, "key").might_hold("key"))
        .toPandas()
        .key
    )
    assert (candidate_keys < 1000).sum() == 2000 and (candidate_keys >= 1000).sum() < 60


def test_deduplication_keeps_one_complete_row_per_group(spark, small_batches):
    docs_df = create_documents_df(spark, [*make_edge_case_rows(), *DUPLICATE_ROWS])
    expected_dropped = {
        (0, None),
        (1, ""),
        (30, "a b"),
        (32, "a\n\x0bb"),
        (None, "ab  "),
        (34, "ab"),
    }
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        {*make_edge_case_rows(), *DUPLICATE_ROWS} - expected_dropped
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
