import numpy as np
import pytest
from xxhash import xxh64_intdigest

from geodemand.llm import jobs
from geodemand.llm.components import connected_components
from geodemand.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicates,
)
from geodemand.llm.trie_join import build_tries, find_close_pairs
from geodemand.storage import create_small_table
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_prose


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_distance(fingerprints, max_distance=3):
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def label_connected_components(adjacency):
    labels = np.arange(len(adjacency))
    while (
        next_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ).sum() < labels.sum():
        labels = next_labels
    return labels


def make_clustered_values(count):
    """Generate fingerprints by random bit-flip walks from a few centres, giving chains, dense clusters and near misses."""
    rng = np.random.default_rng(3)
    fingerprints = [0, 2**64 - 1, 0x123456789ABCDEF0]
    while len(fingerprints) < count:
        flipped_bits = rng.choice(64, rng.integers(1, 6), replace=False).tolist()
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_traversal_finds_each_close_pair_within_a_trie_once(budget):
    fingerprints = make_clustered_values(900)
    offsets = np.array([0, 1, 500, len(fingerprints)])
    trie_ids = np.searchsorted(offsets, np.arange(len(fingerprints)), "right")
    actual = [
        sorted(pair)
        for pairs in find_close_pairs(build_tries(fingerprints, offsets), budget)
        for pair in pairs.T.tolist()
    ]
    assert (
        sorted(actual)
        == np.argwhere(
            np.triu(
                within_hamming_distance(fingerprints, budget)
                & (trie_ids[:, None] == trie_ids),
                1,
            )
        ).tolist()
    )


def test_splitting_oversized_tries_preserves_connectivity(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    fingerprints = make_clustered_values(400)
    fingerprints_df = create_small_table(
        spark, zip(fingerprints.view(np.int64)), "fingerprint long"
    )
    endpoints = np.searchsorted(
        fingerprints,
        find_hamming_edges(fingerprints_df, trie_rows=12)
        .toPandas()
        .to_numpy()
        .T.view(np.uint64),
    )
    adjacency = np.eye(len(fingerprints), dtype=bool)
    adjacency[endpoints[0], endpoints[1]] = adjacency[endpoints[1], endpoints[0]] = True
    assert (
        label_connected_components(adjacency)
        == label_connected_components(within_hamming_distance(fingerprints))
    ).all()


def test_long_chains_and_star_graph_are_separate_components(spark):
    edges_df = spark.range(300).selectExpr(
        "id AS node", "if(id < 200, id - 2, 299) AS other"
    )
    components = (
        connected_components(edges_df).toPandas().groupby("label").node.apply(sorted)
    )
    assert sorted(components) == [
        list(range(-2, 200, 2)),
        list(range(-1, 200, 2)),
        list(range(200, 300)),
    ]


def test_edge_cases_and_near_duplicates_match_brute_force_search(spark, as_folder):
    versions = [
        (100 + step, f"{generate_prose(600, 9).upper()} {generate_prose(3 * step, 10)}")
        for step in range(25)
    ]
    rows = sort_rows([*make_edge_case_rows(5000), *versions, (None, versions[3][1])])
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    labels = label_connected_components(within_hamming_distance(fingerprints))
    assert not within_hamming_distance(fingerprints)[
        labels, np.arange(len(rows))
    ].all(), "some copies should be linked only through others"

    docs = create_documents_df(spark, rows)
    actual = jobs.find_near_duplicate_documents(spark, as_folder(documents=docs)).drop(
        "component_size"
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", rows[label][0])
        for (doc_id, _), fingerprint, label in zip(rows, fingerprints, labels)
    ]
    assert collect_sorted_rows(actual) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        rows[label] for label in np.unique(labels)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
