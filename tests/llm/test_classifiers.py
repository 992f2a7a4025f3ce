"""Tests for the quality and toxicity classifiers and their size-limited training samples."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from geodemand.llm import jobs
from geodemand.llm.boosting import fit_boosted_trees, sigmoid
from geodemand.llm.quality import fit_quality_model, with_quality
from geodemand.llm.sampling import (
    sample_labelled_texts,
    get_labels_and_weights,
    sample_texts,
)
from geodemand.llm.tables import in_fold, read_corpus_table
from geodemand.llm.text_statistics import compute_text_statistics
from geodemand.llm.toxicity import (
    fit_calibrated_model,
    fit_toxicity_model,
    with_toxicity,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    data_dir,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
)

parametrize_classifiers = pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_quality_model, with_quality), (fit_toxicity_model, with_toxicity)],
)


def test_boosting_learns_interaction_and_vectorized_traversal_matches_recursive():
    features = np.random.default_rng(1).random((3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    forest = fit_boosted_trees(
        features[:2500], labels[:2500], np.ones(2500), trees=30, depth=3, rate=0.3
    )
    probabilities = forest.probabilities(features[2500:])
    assert ((probabilities > 0.5) == labels[2500:]).mean() > 0.97

    def get_leaf_value(row, tree, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return get_leaf_value(row, tree, 2 * node + (2 if goes_right else 1))

    expected_logits = [
        forest.base + sum(get_leaf_value(row, tree) for tree in range(30))
        for row in features[2500:2550]
    ]
    np.testing.assert_allclose(probabilities[:50], sigmoid(np.array(expected_logits)))


def test_text_statistics_are_independent_of_adjacent_rows():
    statistics = compute_text_statistics(
        pa.array(["go", "", "go go GO.\n\nx1\nx1", " "])[1:]
    )
    assert all(
        values[0] == 0 and np.isfinite(values).all() for values in statistics.values()
    )
    expected = {
        "words": 5,
        "lines": 3,
        "stuttered_word_share": 0.4,
        "repeated_line_share": 1 / 3,
        "digit_share": 1 / 8,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)


def test_toxicity_model_flags_learned_insults_at_any_position():
    def generate_toxic_text(seed):
        # The insults are made up for the test.
        insults = np.random.default_rng(seed).choice(["grobnik", "zwarfle", "plug"], 2)
        return f"{generate_prose(40, seed)} {insults[0]} {generate_prose(40, seed + 1000)} {insults[1].upper()}!"

    train_texts = [
        *(generate_prose(80, seed) for seed in range(200)),
        *map(generate_toxic_text, range(200, 240)),
    ]
    model = fit_calibrated_model(
        pa.array(train_texts), np.repeat([0, 1], [200, 40]), np.ones(240)
    )
    test_texts = [
        generate_prose(80, 500),
        generate_prose(20_000, 501),
        "",
        generate_toxic_text(502),
        f"{generate_prose(300, 503)} {generate_toxic_text(504)}",
    ]
    assert (model.probabilities(pa.array(test_texts)).to_numpy() >= 0.3).tolist() == [
        False,
        False,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize(
    ("job", "label", "fold", "scale", "least_f1"),
    [
        (jobs.score_quality, "quality", (0, 5), "sf0.01", 0.97),
        (jobs.score_toxicity, "toxic", (2, 4), "sf0.1", 0.85),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, as_folder, job, label, fold, scale, least_f1
):
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir(scale), name)
        for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        label, F.when(in_fold(*fold), 1 - F.col(label)).otherwise(F.col(label))
    )
    scored_df = job(
        spark,
        as_folder(
            documents=docs_df.join(labels_df, "doc_id", "semi"),
            labels=flipped_labels_df,
        ),
    )
    held_out = scored_df.join(labels_df, "doc_id").where("held_out").toPandas()
    assert (held_out.predicted == (held_out.score >= 0.3)).all()
    assert (
        2
        * (held_out.predicted & held_out[label]).sum()
        / (held_out.predicted + held_out[label]).sum()
        >= least_f1
    )


@parametrize_classifiers
def test_scores_every_row_with_edge_case_documents_and_labels(
    spark, small_batches, fit, score
):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(22)),
        (3, 0),
        (3, 0),
        (4, None),
        (None, 1),
        (5, 7),
        (99, 1),
    ]
    scored_df = score(
        docs_df,
        fit(
            docs_df,
            create_documents_df(spark, label_rows, "doc_id long, mark int"),
            "mark",
        ),
    )
    rows = scored_df.collect()
    assert (
        scored_df.columns == docs_df.columns
        and len(rows) == len(make_edge_case_rows())
        and all(0 <= row.score <= 1 for row in rows)
    )
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )


@parametrize_classifiers
def test_score_defaults_to_one_half_without_labels(spark, fit, score):
    model = fit(
        create_documents_df(spark, []),
        create_documents_df(spark, [], "doc_id long, mark int"),
        "mark",
    )
    assert (
        collect_sorted_rows(
            score(
                create_documents_df(spark, [(1, generate_prose(50, 1)), (2, None)]),
                model,
            ).select("score")
        )
        == [(0.5,)] * 2
    )
    assert score(create_documents_df(spark, []), model).collect() == []


def test_sampling_respects_size_limits_and_weights_preserve_class_priors(spark):
    labelled_df = spark.range(1000).selectExpr(
        "id AS doc_id", "lpad(string(id), 36, 'x') AS text", "int(id < 10) AS label"
    )
    labels, weights = get_labels_and_weights(
        sample_labelled_texts(labelled_df, labelled_df, "label", 50).toArrow()
    )
    assert np.bincount(labels).tolist() == [50, 10] and np.average(
        labels, weights=weights
    ) == pytest.approx(0.01)
    sample = collect_sorted_rows(sample_texts(labelled_df, 500))
    assert len(sample) == 2 * 5 and sample == collect_sorted_rows(
        sample_texts(labelled_df.repartition(3), 500)
    )
