"""Test that each corpus pipeline stage handles its injected bad documents and leaves clean ones unchanged."""

import random

import pytest

import corpus_pipeline
from citylake.llm.corpus import BENCHMARK, DOCUMENTS
from citylake.scratch import materialize
from tests.support import collect_rows


def test_bad_documents_are_handled_by_expected_stage(
    spark, table, data_dir, sample_documents
):
    rng = random.Random(8)
    words = [
        word
        for row in sample_documents
        if row["lang"] == "en"
        for word in row["text"].split()
        if word.isalpha()
    ]
    clean_texts = [" ".join(rng.choices(words, k=200)) for _ in range(32)]
    benchmark_text = BENCHMARK.read(spark, data_dir).first().text
    # The password is a dummy test value.
    bad_docs = {
        40: "Это совсем другой язык, и никто его здесь не знает.",
        41: None,
        42: clean_texts[0],
        43: f"{clean_texts[1]} and more",
        44: f"{clean_texts[30]} {benchmark_text}",
        45: f"{clean_texts[31]} password: hunter22",
    }
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in enumerate(clean_texts[:30])
    ]
    docs_df = table(
        DOCUMENTS.schema,
        *rows,
        rows[2],
        *((*row, None, None, None) for row in bad_docs.items()),
    )

    remaining_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        remaining_ids.append(
            sorted(row.doc_id for row in docs_df.filter("doc_id >= 40").collect())
        )
    assert remaining_ids == [[42, 43, 44, 45], [44, 45], [45], [45]]
    redacted = f"{clean_texts[31]} [SECRET]"
    assert sorted(collect_rows(docs_df)) == [
        *rows,
        (45, redacted, None, None, len(redacted)),
    ]

    segments_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert {row.doc_id for row in segments_df.collect()} == {*range(30), 45}


@pytest.mark.parametrize(
    ("condition", "least", "most"), [("true", 160, 195), ("false", 0, 0)]
)
def test_pipeline_end_to_end(spark, tiny_data_dir, tmp_path, condition, least, most):
    for source in (DOCUMENTS, BENCHMARK):
        source.read(spark, tiny_data_dir).filter(condition).write.parquet(
            f"{tmp_path}/{source.name}"
        )
    assert (
        least
        <= corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count()
        <= most
    )
