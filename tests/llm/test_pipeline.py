import pytest

import corpus_pipeline
from pointrail.sources.inputs import table_path
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    replace_random_words,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import rows

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, library_ids, tmp_path):
    passage = generate_text("passage", 60)
    texts = {i: f"{generate_text(i, 40)}\nA made-up footer line" for i in range(8)}
    texts |= {
        10: "too short",
        11: generate_text("copied", 30),
        12: generate_text("copied", 30),
    }
    texts |= {
        13: generate_text("near", 200),
        14: replace_random_words(generate_text("near", 200), 0, 2),
    }
    texts |= {
        15: f"{generate_text(15, 90)} {passage}",
        16: f"{passage} {generate_text(16, 90)}",
    }
    create_documents_df(spark, texts).write.parquet(table_path(tmp_path, "documents"))

    expected_texts = {i: generate_text(i, 40) for i in range(8)} | {
        i: texts[i] for i in (12, 13, 15)
    }
    expected_texts[16] = generate_text(16, 90)
    chunks = corpus_pipeline.run(spark, str(tmp_path))
    assert dict(rows(chunks.groupBy("doc_id").sum("length"))) == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_rules", {-5, 0, 1, 2, 3, 7, 8, 9, *range(100, 109)} - {102}),
        ("exact_dedup", {-(2**63), -5, 0}),
        ("near_dedup", {3, 10, 2**63 - 1}),
        ("suffix_dedup", {10}),
    ],
)
def test_cleaning_stages_handle_edge_cases(spark, name, dropped):
    docs = create_edge_case_documents_df(spark)
    result = STAGES[name](spark, docs, "")
    assert result.dtypes == docs.dtypes
    rows_by_id = collect_by_doc_id(result)
    assert set(rows_by_id) == set(EDGE_CASE_TEXTS) - dropped
    assert (
        rows_by_id[5]["text"] == EDGE_CASE_TEXTS[5]
        and rows_by_id[6]["text"] == EDGE_CASE_TEXTS[6]
    )
    assert all(
        row[column] == "extra"
        for row in rows_by_id.values()
        for column in CONFLICTING_COLUMNS
    )


def test_packing_handles_edge_cases(spark):
    chunks = STAGES["packing"](spark, create_edge_case_documents_df(spark), "")
    assert {doc_id for (doc_id,) in rows(chunks, "doc_id")} == set(EDGE_CASE_TEXTS)


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, {}).write.parquet(table_path(tmp_path, "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
