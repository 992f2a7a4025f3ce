import random
from collections import Counter

import pytest
from xxhash import xxh64

from geodemand.llm.fingerprints import (
    IBLT_WIDTH,
    fingerprint,
    with_fingerprint_diff,
    with_fingerprint,
)
from geodemand.storage import materialize
from tests.compare import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df


def count_paragraphs(text):
    return Counter(
        filter(None, (line.strip() for line in (text or "").encode().split(b"\n")))
    )


def hash_lines(lines):
    return {int.from_bytes(xxh64(line, 42).digest(), signed=True) for line in lines}


def make_version_pairs():
    rng = random.Random(1)

    def generate_text(num_lines, cardinality):
        return "\n".join(
            f"paragraph {rng.randrange(cardinality)}" for _ in range(num_lines)
        )

    long_text = generate_text(3000, 10**9)
    edge_case_pairs = [
        (old, new) for old in EDGE_CASE_TEXTS[:6] for new in EDGE_CASE_TEXTS[:6]
    ]
    random_pairs = [
        (generate_text(num_lines, cardinality), generate_text(num_lines, cardinality))
        for num_lines in range(0, 60, 3)
        for cardinality in (3, 40, 10**6)
    ]
    return [
        *edge_case_pairs,
        *random_pairs,
        (long_text, f"new\n{long_text}"),
        (long_text, generate_text(1000, 10**9)),
        ("a\nb", " b \r\n\na"),
    ]


@pytest.fixture(scope="module")
def pairs(spark):
    pairs_df = with_fingerprint(
        create_documents_df(spark, make_version_pairs(), "text string, new_text string")
    )
    return materialize(pairs_df.withColumn("_new", fingerprint("new_text")), "pairs")


def test_iblt_decoding_with_retries_recovers_exact_paragraph_diff(pairs):
    diff_df = with_fingerprint_diff(
        pairs, ("fingerprint", "_new"), ("text", "new_text")
    )
    assert diff_df.columns == [*pairs.columns, "changes"]
    assert not any(
        operator in get_physical_plan(diff_df, "simple")
        for operator in ("Python", "Arrow", "Exchange")
    )
    rows = diff_df.collect()
    for row in rows:
        old = count_paragraphs(row.text)
        new = count_paragraphs(row.new_text)
        assert (
            row.changes.decoded
            and (row.fingerprint == row["_new"]) == (old == new)
            and len(row.fingerprint) <= 2048
        )
        assert (len(row.changes.removed), len(row.changes.added)) == (
            (old - new).total(),
            (new - old).total(),
        )
        assert hash_lines(old.keys() - new) <= set(row.changes.removed)
        assert hash_lines(new.keys() - old) <= set(row.changes.added)
        assert row.changes.likeness == pytest.approx(
            (old & new).total() / (old | new).total() if old or new else 1
        )
    assert {IBLT_WIDTH, 4 * IBLT_WIDTH} < {row.changes.width for row in rows}


def test_fingerprint_only_diff_decodes_small_changes_and_reports_failure_on_large_ones(
    pairs,
):
    rows = (
        with_fingerprint_diff(
            pairs.filter("length(text) > 9999"), ("fingerprint", "_new")
        )
        .orderBy("new_text")
        .collect()
    )
    small_diff, large_diff = (row.changes for row in rows)
    assert (small_diff.decoded, small_diff.removed, set(small_diff.added)) == (
        True,
        [],
        hash_lines([b"new"]),
    )
    assert (large_diff.decoded, large_diff.likeness) == (False, None)


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprint(create_documents_df(spark, [])).collect() == []
