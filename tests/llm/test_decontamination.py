"""Tests for benchmark decontamination against a dynamic programming edit distance reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citylake.llm import queries
from citylake.llm.corpus import BENCHMARK
from citylake.llm.decontamination import (
    find_best_match,
    contamination_report,
    drop_contaminated,
    find_benchmark_items,
)
from tests.support import assert_rows_equal, collect_rows

ITEM_SCHEMA = "item_id long, text string"


def best_match_by_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == best_match_by_edit_distance(pattern, text)


@pytest.mark.parametrize("block_bytes", [10**6, 250])
def test_finds_exactly_the_matches_within_max_edit_distance(
    docs, table, prose, block_bytes
):
    rng = random.Random(2)
    items = [prose(num_words, 6) for num_words in (3, 5, 9, 10, 17, 30, 75)]
    texts = []
    for item in items * 12:
        words = list(item)
        for _ in range(rng.randrange(len(item) // 3 + 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = prose(rng.randrange(2))
        texts.append(
            prose(rng.choice([0, 20]), 6) + words + prose(rng.choice([0, 20]), 6)
        )
    expected = [
        (doc_id, item_id, len(item), *best_match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (best_match := best_match_by_edit_distance(item, text))[0] <= len(item) // 5
    ]
    docs_df = docs(*enumerate(map(" ".join, texts)))
    benchmark_df = table(ITEM_SCHEMA, *enumerate(map(" ".join, items)))
    assert_rows_equal(
        find_benchmark_items(docs_df, benchmark_df, 0.2, block_bytes).drop("version"),
        expected,
    )


def test_matching_normalizes_text_and_handles_edge_cases(docs, table, prose):
    benchmark_df = table(
        ITEM_SCHEMA,
        *[(1, "Wie groß ist's, der Baum?")] * 2,
        (2, None),
        (3, "?!"),
        (None, "今天天气很好"),
    )
    long_text = " ".join(prose(200_000))
    contaminated = [
        (1, "WIE GROSS\n“IST’S” der — Baum"),
        (2, f"{long_text} wie groß ist s ein baum"),
        (None, "我说今天天氣很好啊"),
    ]
    clean = [
        (3, None),
        (4, ""),
        (5, "?!"),
        (6, "wie groß ist"),
        (7, "s der Baum"),
        (7, "s der Baum"),
        (1, long_text),
    ]
    assert_rows_equal(
        drop_contaminated(docs(*contaminated, *clean), benchmark_df), docs(*clean)
    )
    report_df = contamination_report(
        docs(*contaminated, contaminated[0], *clean[:2]), benchmark_df
    )
    flagged = [(1, True, 1, 0), (2, True, 1, 1), (None, True, 1, 1)]
    assert_rows_equal(report_df, [*flagged, (3, False, 0, None), (4, False, 0, None)])


def test_common_item_prefix_causes_no_false_positives_or_negatives(docs, table, prose):
    prefix = "which of the following is true about".split()
    items = [prefix + prose(23) for _ in range(3000)]
    texts = [prose(40) + prefix + prose(40) for _ in range(200)]
    # Edit one word in every chunk except the first, so the item is a candidate only through the shared prefix.
    texts += [
        ["x" if pos > 5 and pos % 5 == 3 else word for pos, word in enumerate(item)]
        for item in items[:3]
    ]
    docs_df = docs(*enumerate(map(" ".join, texts)))
    benchmark_df = table(ITEM_SCHEMA, *enumerate(map(" ".join, items)))
    matches_df = find_benchmark_items(
        docs_df.coalesce(1), benchmark_df, error_rate=0.17
    )
    assert_rows_equal(
        matches_df.select("doc_id", "item_id", "distance"),
        [(200, 0, 5), (201, 1, 5), (202, 2, 5)],
    )


def test_handles_empty_inputs(docs, table):
    assert (
        collect_rows(contamination_report(docs(), table(ITEM_SCHEMA, (1, "a b")))) == []
    )
    assert_rows_equal(
        contamination_report(docs((1, "a b")), table(ITEM_SCHEMA)),
        [(1, False, 0, None)],
    )


def test_finds_exact_matches_in_sample_corpus(spark, data_dir, sample_documents):
    items = [row.text.casefold() for row in BENCHMARK.read(spark, data_dir).collect()]
    expected_ids = {
        row["doc_id"]
        for row in sample_documents
        if any(map(row["text"].casefold().__contains__, items))
    }
    report = queries.benchmark_contamination(spark, data_dir).collect()
    assert len(report) == len(sample_documents)
    assert {row.doc_id for row in report if row.distance == 0} == expected_ids != set()
