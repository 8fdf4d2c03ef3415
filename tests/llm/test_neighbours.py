"""Test the permutation index against brute-force nearest neighbour search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from citylake.llm import queries
from citylake.llm.neighbours import (
    PermutationIndex,
    RerankingConfig,
    footrule_distances,
    recall,
)
from tests.support import assert_rows_equal, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, shard string"


def exact_neighbours(ids, vectors, k=5):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query_idx in np.flatnonzero(ids % 50 == 0):
        scores = (unit_vectors * unit_vectors[query_idx]).sum(axis=1)
        top_k = [idx for idx in np.lexsort([ids, -scores]) if idx != query_idx][:k]
        yield from (
            (int(ids[query_idx]), rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        )


def test_computes_footrule_distances_from_inverted_index():
    # Posting lists for four pivots, indexing three vectors with pivot rankings (0, 1), (1, 0) and (2, 3).
    postings = (
        np.array([0, 2, 4, 5, 6]),
        np.array([0, 1, 0, 1, 2, 2]),
        np.array([0, 1, 1, 0, 0, 1]),
    )
    assert footrule_distances(np.array([0, 1]), *postings).tolist() == [0, 2, 6]
    assert footrule_distances(np.array([3, 0]), *postings).tolist() == [4, 4, 4]


def test_recall_across_shards_with_skewed_vectors(table):
    vectors = np.random.default_rng(0).normal(size=(12_000, 64))
    vectors[::3] = vectors[1] + 0.07 * vectors[::3]
    vectors_df = table(
        VECTOR_SCHEMA,
        *((vec_id, vector, "x") for vec_id, vector in enumerate(vectors.tolist())),
    )
    index = PermutationIndex.build(vectors_df)
    query_df = vectors_df.filter("vec_id % 50 = 0")
    exact_df = index.search(query_df, 5, RerankingConfig(share=1))
    assert index.shard_count == 3
    assert_rows_equal(exact_df, exact_neighbours(np.arange(len(vectors)), vectors))
    assert recall(index.search(query_df, 5, block_rows=100), exact_df) >= 0.95


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0]),
        (2, [1e300, 0.0]),
        (2, [1e300, 0.0]),
        (4, [-3.0, 4.0]),
        (4, [3.0, 4.0]),
    ]
    vectors_df = table(
        VECTOR_SCHEMA,
        *(
            (*row, "x")
            for row in [
                *enumerate(invalid_vectors, 10),
                *valid_rows,
                (None, [1.0, 0.0]),
            ]
        ),
    )
    neighbours_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 1 OR vec_id >= 10"), 5
    )
    assert_rows_equal(neighbours_df, [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, 0.6)])


def test_empty_input_or_single_vector_returns_no_neighbours(table):
    empty_df = table(VECTOR_SCHEMA)
    single_df = table(VECTOR_SCHEMA, (1, [1.0], "x"))
    assert collect_rows(PermutationIndex.build(empty_df).search(single_df, 5)) == []
    index = PermutationIndex.build(single_df)
    assert (
        collect_rows(index.search(single_df, 5))
        == collect_rows(index.search(empty_df, 5))
        == []
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet")
    exact = exact_neighbours(
        embeddings["vec_id"].to_numpy(), np.array(embeddings["embedding"].to_pylist())
    )
    expected = {(query_id, vec_id): score for query_id, _, vec_id, score in exact}
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in queries.nearest_neighbours(spark, data_dir).collect()
    }
    assert len(actual) == len(expected)
    hits = [
        actual.get(pair) == pytest.approx(score, abs=1e-12)
        for pair, score in expected.items()
    ]
    assert np.mean(hits) >= 0.9
