"""Test sketch estimates against exact similarities, and near-duplicate clusters against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from citylake.llm import queries
from citylake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from citylake.llm.set_sketch import SetSketch
from tests.support import assert_rows_equal, collect_rows


def brute_force_clusters(rows, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}
    component = {doc_id: doc_id for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right), 1
        ):
            if 100 * (overlap := len(left & right)) >= threshold_pct * (
                len(left) + len(right) - overlap
            ):
                low, high = sorted((component[a], component[b]))
                component = {
                    doc_id: low if label == high else label
                    for doc_id, label in component.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in component.items()
    ]


def sketches(sketch, *sets):
    return sketch.of_sets(
        np.concatenate(sets), np.array([len(elements) for elements in sets])
    )


@pytest.fixture
def elements():
    return np.random.default_rng(1).integers(2**64, size=6000, dtype=np.uint64)


def test_merged_sketches_equal_sketch_of_union(elements):
    sketch = SetSketch()
    singleton, rest, union, empty = sketches(
        sketch, elements[:1], elements[1:40], elements[:40], elements[:0]
    )
    assert np.array_equal(sketch.merge(singleton, rest), union)
    assert np.array_equal(sketch.merge(union, empty), union)


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 3000), (200, 3200), (1000, 4000), (0, 600), (3000, 6000)]
)
def test_similarity_estimate_approximates_exact_jaccard(elements, start, stop):
    sketch = SetSketch(size=4096)
    registers = sketches(sketch, elements[:3000], elements[start:stop])
    estimate = sketch.similarity(
        registers[0], registers[1:], 3000, np.array([stop - start])
    )
    assert estimate[0] == pytest.approx(
        (min(stop, 3000) - start) / max(stop, 3000), abs=0.02
    )


def test_band_width_is_largest_within_false_negative_rate():
    assert [
        SetSketch().band_width(threshold, 1e-6) for threshold in (0.8, 0.85, 1)
    ] == [4, 5, 128]


def test_clusters_edge_cases_transitive_matches_and_pairs_at_threshold(docs, prose):
    boundary = prose(22)
    short = prose(21)
    chain = prose(200)
    long = prose(50_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one ",
        "ONE two",
        "one\ttwo",
        "É",
        "é",
        "x " * 99,
        "x x x",
    ]
    texts += map(" ".join, [boundary, boundary[:19], short, short[:18], long, long[9:]])
    texts += (" ".join(chain[start : start + 100]) for start in range(0, 60, 6))
    rows = list(
        zip(random.Random(3).sample(range(-9, 99), len(texts)), texts, strict=True)
    )
    clusters_df = cluster_near_duplicates(
        docs(*rows, rows[11], (None, texts[11])), SimilarityConfig(3, 0.85)
    ).drop("version")
    assert_rows_equal(clusters_df, brute_force_clusters(rows, 3, 85))


def test_large_groups_near_threshold_keep_matches_across_blocks(docs, prose):
    rng = random.Random(5)
    original = prose(90)
    template = prose(60)

    def make_variant(num_edits):
        positions = rng.sample(range(len(original)), num_edits)
        return [
            prose(1, 2)[0] if i in positions else word
            for i, word in enumerate(original)
        ]

    texts = [make_variant(rng.choice([1, 2, 2, 2, 3, 3])) for _ in range(300)]
    texts += [template + prose(rng.randrange(3, 15)) for _ in range(200)] + [
        texts[0]
    ] * 600
    rows = list(enumerate(map(" ".join, rng.sample(texts, len(texts)))))
    expected = brute_force_clusters(rows, 3, 85)
    assert 50 < sum(is_canonical for *_, is_canonical in expected) < 400
    assert_rows_equal(
        cluster_near_duplicates(
            docs(*rows), SimilarityConfig(3, 0.85, block_shingles=9000)
        ).drop("version"),
        expected,
    )


def test_keeps_one_row_per_cluster_with_all_columns(docs, prose):
    text = " ".join(prose(80))
    docs_df = docs(
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (4, None),
        (5, None),
        (None, text),
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        docs((2, f"{text} more"), (4, None), (5, None), (None, text)),
    )


def test_empty_input_returns_no_rows(docs):
    assert collect_rows(cluster_near_duplicates(docs())) == []


def test_sample_corpus_matches_brute_force(spark, data_dir, sample_documents):
    rows = [(row["doc_id"], row["text"]) for row in sample_documents]
    assert_rows_equal(
        queries.near_duplicate_groups(spark, data_dir),
        brute_force_clusters(rows, 3, 85),
    )
