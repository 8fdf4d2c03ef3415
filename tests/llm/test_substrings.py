"""Test substring deduplication against a brute-force implementation."""

import hashlib
import re

import pytest

from citylake.llm import queries
from citylake.llm.substrings import remove_repeated_passages
from tests.support import assert_rows_equal, collect_rows


def split(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force_deduplicate(rows, window):
    """Yield the document ID, original word count and retained words for each row."""
    tokenized_docs = [(doc_id, split(text)) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = (
            start
            for start in starts
            if first_doc_by_ngram[tuple(words[start : start + window])] < doc_id
        )
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def assert_matches_brute_force(result_df, rows, window):
    expected = [
        (doc_id, count, count - len(retained), retained)
        for doc_id, count, retained in brute_force_deduplicate(rows, window)
    ]
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split(row.text))
        for row in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_keeps_passage_in_first_document_and_preserves_whitespace_in_others(docs):
    docs_df = docs(
        (1, "a b c a b c"), (2, "x\na  b\tc\ny\n\nz"), (3, "A b c"), (4, "q a b c ")
    )
    assert_rows_equal(
        remove_repeated_passages(docs_df, 3, 2).selectExpr(
            "doc_id", "text", "string(removed)"
        ),
        [
            (1, "a b c a b c", "[]"),
            (2, "x\ny\n\nz", "[{1, 4}]"),
            (3, "A b c", "[]"),
            (4, "q ", "[{1, 4}]"),
        ],
    )


@pytest.mark.parametrize(("window", "minimiser"), [(13, 3), (4, 4), (1, 1)])
def test_edge_cases_and_small_vocabulary_match_brute_force(
    docs, prose, window, minimiser
):
    rows = [(i - 20, " ".join(prose(i * 3, vocabulary=2))) for i in range(50)]
    long_text = " ".join(prose(60_000))
    rows += [
        (50, None),
        (51, " \n"),
        (52, long_text),
        (53, f"é {long_text} é"),
        (54, "x " * 5000),
        (55, "x\n" * 20),
    ]
    rows += [rows[30], (10, rows[40][1]), (None, rows[45][1])]
    assert_matches_brute_force(
        remove_repeated_passages(docs(*rows), window, minimiser), rows, window
    )


def test_skewed_minimiser_is_distributed_across_buckets(docs, prose):
    rows = [
        (doc_id, " ".join([*prose(2, 9), "a" * 60, "b" * 60, *prose(2, 9)]))
        for doc_id in range(900)
    ]
    assert_matches_brute_force(
        remove_repeated_passages(docs(*rows), 5, 1, bucket_bytes=2000), rows, 5
    )


def test_empty_input_returns_no_rows(docs):
    assert collect_rows(remove_repeated_passages(docs())) == []


def test_sample_corpus_matches_brute_force(spark, data_dir, sample_documents):
    expected = [
        (
            doc_id,
            count,
            count - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, count, retained in brute_force_deduplicate(
            [(row["doc_id"], row["text"]) for row in sample_documents], 13
        )
    ]
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)
