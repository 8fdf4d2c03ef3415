"""Tests for language identification, including accuracy on held-out documents."""

import zlib

import pytest

from citylake.llm import queries
from citylake.llm.corpus import DOCUMENTS
from citylake.llm.language import drop_rejected, fit_language_model, identify_languages
from tests.support import assert_rows_equal, collect_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model_without_spanish(spark, data_dir):
    return fit_language_model(
        DOCUMENTS.read(spark, data_dir).filter("lang <> 'es'"), sample_per_language=100
    )


def test_held_out_accuracy(spark, data_dir, sample_documents):
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    predictions = queries.document_languages(spark, data_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert sum(row.rejected for row in predictions) <= 0.01 * len(labels)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_rejects_unseen_language(spark, data_dir, model_without_spanish):
    spanish_df = DOCUMENTS.read(spark, data_dir).filter("lang = 'es' AND n_chars > 300")
    rejected_flags = [
        row.rejected
        for row in identify_languages(spanish_df, model_without_spanish).collect()
    ]
    assert sum(rejected_flags) >= 0.95 * len(rejected_flags) > 0
    assert model_without_spanish.languages.count("en") > 1


def test_handles_edge_cases(docs, sample_documents, model_without_spanish):
    texts = {
        lang: " ".join(row["text"] for row in sample_documents if row["lang"] == lang)
        for lang in ("de", "fr")
    }
    accepted_rows = [
        (1, texts["de"][:2000] + texts["fr"]),
        (None, texts["de"][:500].upper()),
        (None, texts["de"][:500].upper()),
    ]
    non_alpha_rows = [(1, None), (2, ""), (3, "12 + 3 \N{COMBINING ACUTE ACCENT}")]
    docs_df = docs(*accepted_rows, *non_alpha_rows, (4, "Это совсем другой язык."))
    predictions_df = identify_languages(docs_df, model_without_spanish)
    assert_rows_equal(
        predictions_df.filter("NOT rejected").select("lang_pred"),
        [("fr",), ("de",), ("de",)],
    )
    assert_rows_equal(
        predictions_df.filter("lang_pred = 'und'").select("doc_id", "score"),
        [(1, 0.0), (2, 0.0), (3, 0.0)],
    )
    assert_rows_equal(
        drop_rejected(docs_df, model_without_spanish), docs(*accepted_rows)
    )
    assert collect_rows(drop_rejected(docs(), model_without_spanish)) == []


def test_breaks_ties_alphabetically_and_ignores_invalid_training_rows(table, docs):
    invalid_rows = [(3, None, "aa"), (4, "42", "aa"), (5, "word", None)]
    tied_model = fit_language_model(
        table(LABELLED_SCHEMA, (1, "word", "zz"), (None, "word", "yy"), *invalid_rows)
    )
    assert identify_languages(docs((1, "word")), tied_model).first().lang_pred == "yy"
    predictions_df = identify_languages(
        docs((1, "word")), fit_language_model(table(LABELLED_SCHEMA, *invalid_rows))
    )
    assert collect_rows(predictions_df, "lang_pred", "score", "rejected") == [
        ("und", 0.0, False)
    ]
