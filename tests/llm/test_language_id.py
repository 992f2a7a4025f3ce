import math
from collections import Counter

import numpy as np
import pytest
import regex

from geodemand.llm import jobs
from geodemand.llm.language_id import (
    filter_by_language_score,
    fit_language_model,
    with_language,
)
from geodemand.llm.tables import read_corpus_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    data_dir,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
)

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"aa": "ka lo mi ne", "bb": "ka sch ün ver", "cc": "да ко ми"}
TRAINING_ROWS = [
    (seed, generate_prose(60, seed, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(3)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(8, "zzz", None), (9, None, "dd"), (None, "12", "ee")]
    return fit_language_model(
        create_documents_df(
            spark, [*TRAINING_ROWS, *TRAINING_ROWS, *invalid_rows], SCHEMA
        )
    )


def extract_words(text):
    return [
        word
        for word in regex.findall(r"[\pL\pM]+", text.lower())
        if regex.search(r"\pL", word)
    ]


def extract_features(word, ngram_size):
    padded = f" {word} " if ngram_size > 1 else word
    return (
        [padded[i : i + ngram_size] for i in range(len(padded) + 1 - ngram_size)]
        if ngram_size
        else [word]
    )


def reference_scores(text):
    scores = []
    for word in extract_words(text):
        for ngram_size in (0, 5, 4, 3, 2, 1):
            corpora = (
                " ".join(sample for _, sample, label in TRAINING_ROWS if label == lang)
                for lang in SYLLABLES
            )
            lang_counts = [
                Counter(
                    feature
                    for token in extract_words(corpus)
                    for feature in extract_features(token, ngram_size)
                )
                for corpus in corpora
            ]
            min_prob = 0.1 / max(counts.total() for counts in lang_counts)
            if known_features := [
                feature
                for feature in extract_features(word, ngram_size)
                if any(feature in counts for counts in lang_counts)
            ]:
                log_probs = [
                    [
                        math.log(counts[feature] / counts.total() or min_prob)
                        for feature in known_features
                    ]
                    for counts in lang_counts
                ]
                scores.append(np.mean(log_probs, axis=1))
                break
        else:
            scores.append([0, 0, 0])
    return np.exp(np.mean(scores, axis=0))


def test_scoring_prefers_known_words_and_backs_off_to_shorter_ngrams(spark, model):
    texts = [
        "ka",
        "Lomi, SCHÜN!",
        "kalokalokalo",
        "xverx",
        "xüx q",
        "ко-ко-мидамидами",
        generate_prose(12, 77, "ka ver ne"),
    ]
    predictions = collect_sorted_rows(
        with_language(create_documents_df(spark, enumerate(texts)), model).select(
            "doc_id", "lang_pred", "score"
        )
    )
    for text, (_, lang, score) in zip(texts, predictions, strict=True):
        likelihoods = reference_scores(text)
        assert lang == list(SYLLABLES)[likelihoods.argmax()]
        assert score == pytest.approx(likelihoods.max() / likelihoods.sum(), rel=1e-4)


def test_letterless_texts_are_undetermined_and_filtered_along_with_unknown_scripts(
    spark, model, small_batches
):
    rows = [
        *make_edge_case_rows(),
        (30, "12 _ ́ ٣"),
        (31, f"{generate_prose(2000, 1)} {generate_prose(9000, 1, SYLLABLES['cc'])}"),
        (32, "你好 世界"),
    ]
    docs = create_documents_df(spark, rows)
    predictions = with_language(docs, model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(0, 0), (1, 0), (2, 0), (30, 0)}
    assert [row.lang_pred for row in predictions if row.doc_id == 31] == ["cc"]
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(
        row.doc_id
        for row in filtered_df.where("doc_id IN (0, 1, 2, 20, 30, 31, 32)").collect()
    ) == [20, 20, 31]


def test_single_language_model_filters_out_unknown_script(spark):
    model = fit_language_model(create_documents_df(spark, TRAINING_ROWS[:3], SCHEMA))
    docs = create_documents_df(spark, [(1, "kalo mine"), (2, "你好 世界")])
    assert collect_sorted_rows(
        with_language(docs, model).select("doc_id", "lang_pred", "score")
    ) == [(1, "aa", 1), (2, "aa", 0)]
    assert collect_sorted_rows(
        filter_by_language_score(docs, model).select("doc_id")
    ) == [(1,)]


def test_empty_model_predicts_undetermined(spark):
    empty_df = create_documents_df(spark, [], SCHEMA)
    model = fit_language_model(empty_df)
    assert with_language(empty_df, model).collect() == []
    assert collect_sorted_rows(
        with_language(create_documents_df(spark, [(1, "ka")]), model).select(
            "lang_pred", "score"
        )
    ) == [("und", 0)]


def test_held_out_documents_are_classified_without_label_leakage(spark, as_folder):
    docs = read_corpus_table(spark, data_dir("sf0.001"), "documents")
    masked_df = docs.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 5 = 0, 'wrong', lang) AS lang"
    )
    predictions_df = jobs.identify_languages(spark, as_folder(documents=masked_df))
    held_out = predictions_df.join(docs, "doc_id").where("held_out").toPandas()
    assert len(held_out) > 20 and (held_out.lang_pred == held_out.lang).mean() >= 0.97
