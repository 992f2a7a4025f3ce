import random

import numpy as np
from hypothesis import given, settings, strategies

from geodemand.llm import jobs, sql
from geodemand.llm.relative_lz import find_long_factors
from geodemand.llm.shared_hashes import find_shared_hashes
from geodemand.llm.substring_dedup import drop_duplicate_passages, find_duplicate_spans
from geodemand.llm.tables import read_corpus_table
from tests.compare import assert_same_rows, largest_partition_share, collect_sorted_rows
from tests.llm.corpus import (
    data_dir,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    run_corpus_sql,
)

WORDS = strategies.lists(
    strategies.sampled_from(["a", "b", "ab", "ba"]), min_size=1, max_size=25
)


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(WORDS, strategies.lists(WORDS, max_size=3), strategies.integers(1, 4))
def test_factors_are_longest_matches_and_cover_every_matching_window(
    words, references, min_length
):
    def contains_span(reference, start, end):
        return any(
            reference[i : i + end - start] == words[start:end]
            for i in range(len(reference))
        )

    covered = set()
    for start, end, source in find_long_factors(
        " ".join(words), [" ".join(ref) for ref in references], min_length
    ):
        assert end - start >= min_length and contains_span(
            references[source], start, end
        )
        assert end == len(words) or not any(
            contains_span(ref, start, end + 1) for ref in references
        )
        covered.update(range(start, end))
    starts = [
        i
        for i in range(len(words) - min_length + 1)
        if any(contains_span(ref, i, i + min_length) for ref in references)
    ]
    assert covered == {
        start + offset for start in starts for offset in range(min_length)
    }


def make_rows_with_shared_passages():
    """Build documents from shared passages whose lengths are around 13 words or exceed a block."""
    rng = random.Random(4)
    source_words = generate_prose(3000, 0).split()
    rows = []
    for doc_id in rng.sample(range(100, 999), 120):
        parts = [
            generate_prose(rng.randint(0, 20), doc_id),
            " ".join(source_words[:30]) * (doc_id % 3 == 0),
        ]
        for length in rng.choices([7, 12, 13, 14, 25, 600], [3, 3, 3, 3, 3, 1], k=3):
            separator = rng.choice([" ", "\n", " \t"])
            start = rng.randrange(2400)
            parts.append(separator.join(source_words[start : start + length]))
        rows.append((doc_id, " ".join(rng.sample(parts, len(parts)))))
    repetitive_rows = [
        (50, "la " * 900),
        (51, "la " * 13),
        (52, "la " * 12),
        (53, f"{generate_prose(20, 7)} " * 3),
    ]
    return [*rows, *repetitive_rows, (54, generate_prose(30, 3))]


def test_edge_cases_and_shared_passages_match_reference_sql(
    spark, as_folder, small_batches
):
    docs = create_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            *make_rows_with_shared_passages(),
            (55, generate_prose(30, 4)),
            (None, generate_prose(40, 1)),
        ],
    )
    expected = run_corpus_sql(sql.DEDUPLICATED_PASSAGES, documents=docs)
    assert_same_rows(
        jobs.deduplicate_passages(spark, as_folder(documents=docs)), expected
    )


def test_job_matches_reference_sql(spark):
    docs = read_corpus_table(spark, data_dir("sf0.001"), "documents")
    expected = run_corpus_sql(sql.DEDUPLICATED_PASSAGES, documents=docs)
    assert_same_rows(jobs.deduplicate_passages(spark, data_dir("sf0.001")), expected)


def test_passage_removal_preserves_formatting_and_drops_only_emptied_documents(spark):
    texts = ["a b c d", " x\ta b\nc  y\n", "b c d", None, " ", "a b"]
    docs = create_documents_df(
        spark,
        [(*row, -1) for row in enumerate(texts)],
        "doc_id long, text string, n_chars long",
    )
    deduplicated_df = drop_duplicate_passages(
        docs, window_words=3, length_column="n_chars"
    )
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (0, "a b c d", -1),
        (1, " x\ty\n", 5),
        (3, None, -1),
        (4, " ", -1),
        (5, "a b", -1),
    ]
    assert (
        collect_sorted_rows(deduplicated_df.select("doc_id", "text", "n_chars"))
        == expected
    )


def test_hash_shared_by_all_documents_is_spread_across_partitions(spark, settings):
    def constant_hashes(batch):
        return np.stack(
            (
                np.full(len(batch), 5),
                batch["id"].to_numpy(),
                np.zeros(len(batch), np.int64),
            )
        )

    settings(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "101"})
    shared_hashes_df = find_shared_hashes(
        spark.range(0, 6000, numPartitions=2).selectExpr("id", "'x' AS text"),
        constant_hashes,
    )
    assert largest_partition_share(shared_hashes_df) < 0.3
    assert (
        shared_hashes_df.filter("first_doc_id < doc_id")
        .select("doc_id")
        .distinct()
        .count()
        == 5999
    )


def test_empty_input_returns_no_spans(spark):
    assert find_duplicate_spans(create_documents_df(spark, [])).collect() == []
