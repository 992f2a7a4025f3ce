import corpus_pipeline
from geodemand.storage import materialize
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_injected_defects_and_preserves_clean_documents(spark):
    clean_texts = {100 + seed: generate_prose(2000, 100 + seed) for seed in range(4)}
    duplicate_passage = " ".join(clean_texts[102].split()[500:560])
    defective_texts = {
        200: "12 + 34",
        201: clean_texts[100].replace(" ", ""),
        202: f"{clean_texts[101]} lo",
        203: f"{generate_prose(300, 5)} {duplicate_passage}",
    }
    texts = [*make_edge_case_rows(), *clean_texts.items(), *defective_texts.items()]
    rows = [(doc_id, text, "aa", None, len(text or "")) for doc_id, text in texts]
    rows += [
        (300, generate_prose(99, 6, "sch ün"), "bb", "web", None),
        (301, generate_prose(99, 7), None, "", 0),
    ]
    docs_df = create_documents_df(spark, rows, SCHEMA)

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, "not read"), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        stage_outputs.append({row.doc_id: row for row in docs_df.collect()})
    assert [sorted(defective_texts.keys() - output) for output in stage_outputs] == [
        [200],
        [200, 201],
        [200, 201, 202],
        [200, 201, 202],
    ]
    assert {
        doc_id: stage_outputs[-1][doc_id].text for doc_id in clean_texts
    } == clean_texts
    assert {None, 19, 20, 21, 300, 301} < stage_outputs[-1].keys()
    assert (stage_outputs[-1][203].text, stage_outputs[-1][203].n_chars) == (
        f"{generate_prose(300, 5)} ",
        len(generate_prose(300, 5)) + 1,
    )
    layout_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "not read")
    assert layout_df.filter("piece = 0").count() == docs_df.count()


def test_pipeline_handles_empty_corpus(spark, as_folder):
    layout_df = corpus_pipeline.run(
        spark, as_folder(documents=create_documents_df(spark, [], SCHEMA))
    )
    assert layout_df.collect() == [] and "sequence_id" in layout_df.columns
