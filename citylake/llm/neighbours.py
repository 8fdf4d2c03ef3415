"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Similar vectors rank a set of pivots in a similar order. Each vector is added to the posting list of each of its nearest
pivots, along with that pivot's rank. A query reads the posting lists of its own nearest pivots, ranks vectors by the
Spearman footrule distance between the two permutations, and reranks the closest by exact cosine similarity. See Amato
and Savino, 'Approximate Similarity Search in Metric Spaces using Inverted Files' (2008).

The index is hash-partitioned by id into shards with their own posting lists, so duplicate vectors do not cause skew.
Queries run against each shard in blocks, and only each query's top-k results per shard are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from citylake.frames import create_local_df
from citylake.llm.arrays import lengths_to_offsets, concat_ranges
from citylake.llm.corpus import broadcast, hash_fraction
from citylake.scratch import materialize

SAMPLE_PER_PIVOT = 4
# Caps the collected sample, and therefore the broadcast pivots, at 128 MB.
_MAX_SAMPLE_COMPONENTS = 2**24
_ROWS_PER_BATCH = 1024
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class RerankingConfig:
    """Controls which vectors in a shard are reranked by exact cosine similarity. Their number is not capped.

    Candidates include every vector within ``radius``, a fraction of the maximum footrule distance. They also include at
    least the closest ``share`` of the shard and the closest ``least`` vectors, plus ties. A ``share`` of 1 makes the
    search exact.
    """

    radius: float = 0.6
    share: float = 0.1
    least: int = 400


DEFAULT_RERANKING = RerankingConfig()


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-length ``pivots`` and a materialized table with one row for each of ``shard_count`` shards.

    A shard holds sorted ``vec_ids`` and their flattened ``vectors``. Its posting lists are concatenated in ``members``
    (indices into ``vec_ids``) and ``positions``, delimited by ``file_offsets``. Each vector appears in ``depth`` lists.
    """

    pivots: np.ndarray
    depth: int
    shards: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = 1024,
        depth: int = 64,
        shard_rows: int = 4096,
    ) -> PermutationIndex:
        """Build an index from all valid rows of ``vec_id`` and ``embedding``.

        Pivots are selected farthest-first from a hash-based sample of at most ``SAMPLE_PER_PIVOT * pivots`` rows. Rows
        with a null id are skipped, as are vectors that are null, zero, or have a null or non-finite component. Shorter
        vectors are zero-padded. An id with several vectors is scored by the nearest one.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        max_dim = coalesce(F.max(size("embedding")), lit(1))
        count, dim, min_hash_fraction = valid_vectors.agg(
            F.count("*"), max_dim, zeroifnull(F.min(hash_fraction("vec_id")))
        ).first()
        sample_rows = min(
            SAMPLE_PER_PIVOT * pivots, math.ceil(_MAX_SAMPLE_COMPONENTS / dim)
        )
        downsampled = valid_vectors.filter(
            hash_fraction("vec_id")
            <= max(sample_rows / max(count, 1), min_hash_fraction)
        )
        sample = (
            downsampled.orderBy(hash_fraction("vec_id"), "embedding")
            .limit(sample_rows)
            .toArrow()
        )
        pivot_vectors = _select_farthest_pivots(
            _normalize_vectors(sample["embedding"], dim), pivots
        )
        depth = min(depth, len(pivot_vectors))
        shard_count = math.ceil(count / shard_rows)
        by_shard = _with_nearest_pivots(
            valid_vectors.distinct(), pivot_vectors, depth
        ).groupBy(_hash_partition_id("vec_id", max(shard_count, 1)))
        schema = """vec_ids array<long>, vectors array<double>, file_offsets array<long>, members array<int>,
            positions array<short>"""
        shards = by_shard.applyInArrow(
            lambda rows: _build_inverted_index(rows, len(pivot_vectors), dim), schema
        )
        with_shard_ids = shards.withColumn(
            "shard", _hash_partition_id(col("vec_ids")[0], max(shard_count, 1))
        )
        return cls(
            pivot_vectors,
            depth,
            materialize(with_shard_ids, "permutation-index"),
            shard_count,
        )

    def search(
        self,
        queries: DataFrame,
        count: int,
        reranking: RerankingConfig = DEFAULT_RERANKING,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return up to ``count`` nearest neighbours per valid query as ``query_id``, ``rank``, ``vec_id``, ``score``.

        Queries have the same columns as the indexed rows and never match their own id. The score is the cosine
        similarity in double precision. Ranks start at 1, and ties go to the smaller id.
        """
        if not self.shard_count:
            return _top_k_per_query(
                create_local_df(queries.sparkSession, [], _RESULT_SCHEMA), count
            )
        valid_queries = _filter_valid_vectors(queries).distinct()
        block_count = max(math.ceil(valid_queries.count() / block_rows), 1)
        with_pivots = _with_nearest_pivots(
            valid_queries, self.pivots, self.depth
        ).withColumn("block", _hash_partition_id("vec_id", block_count))
        query_groups = with_pivots.withColumn(
            "shard", _explode_partition_ids(self.shard_count)
        ).groupBy("shard", "block")
        shard_groups = self.shards.withColumn(
            "block", _explode_partition_ids(block_count)
        ).groupBy("shard", "block")
        cogrouped = query_groups.cogroup(shard_groups)
        results = cogrouped.applyInArrow(
            lambda block, shard: _search_shard(block, shard, count, reranking),
            _RESULT_SCHEMA,
        )
        return _top_k_per_query(results, count)


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of exact neighbours present in the results, or 1 if there are no exact neighbours."""
    total = ground_truth.count()
    return (
        ground_truth.join(results, ["query_id", "vec_id"], "left_semi").count() / total
        if total
        else 1.0
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    is_finite = expr("forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))")
    return typed.filter(
        isnotnull("vec_id") & is_finite & expr("exists(embedding, x -> x <> 0)")
    )


def _hash_partition_id(key: Column | str, partition_count: int) -> Column:
    return pmod(xxhash64(key), lit(partition_count)).cast("int")


def _explode_partition_ids(partition_count: int) -> Column:
    return explode(sequence(lit(0), lit(partition_count - 1)))


def _top_k_per_query(results: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= count
    )


def _normalize_vectors(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """L2-normalize each full vector and return a matrix with rows truncated or zero-padded to ``dim`` components."""
    lists = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True))[:, :dim]


def _select_farthest_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, so dense clusters are not overrepresented."""
    selected = []
    max_similarity = np.full(len(sample), -np.inf)
    for _ in range(min(count, len(sample))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, np.einsum("ij,j->i", sample, sample[selected[-1]])
        )
    return sample[selected]


def _with_nearest_pivots(
    vectors: DataFrame, pivots: np.ndarray, depth: int
) -> DataFrame:
    """Add a ``nearest`` column with the indices of each vector's ``depth`` nearest pivots, closest first."""
    broadcast_pivots = broadcast(vectors.sparkSession, pivots)

    def rank_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH)
                distances = (
                    -_normalize_vectors(
                        rows["embedding"], broadcast_pivots.value.shape[1]
                    )
                    @ broadcast_pivots.value.T
                )
                nearest = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
                permutations = np.take_along_axis(
                    nearest,
                    np.argsort(np.take_along_axis(distances, nearest, 1), axis=1),
                    1,
                )
                yield rows.append_column(
                    "nearest", pa.array(list(permutations.astype(np.int32)))
                )

    return vectors.mapInArrow(
        rank_pivots, "vec_id long, embedding array<double>, nearest array<int>"
    )


def _get_pivot_permutations(rows: pa.Table) -> np.ndarray:
    return rows["nearest"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _build_inverted_index(shard: pa.Table, pivot_count: int, dim: int) -> pa.Table:
    rows = shard.sort_by("vec_id")
    permutations = _get_pivot_permutations(rows)
    members, positions = np.divmod(
        np.argsort(permutations, axis=None, kind="stable"), permutations.shape[1]
    )
    return pa.table(
        {
            "vec_ids": [rows["vec_id"].to_numpy()],
            "vectors": [_normalize_vectors(rows["embedding"], dim).ravel()],
            "file_offsets": [
                lengths_to_offsets(
                    np.bincount(permutations.ravel(), minlength=pivot_count)
                )
            ],
            "members": [members.astype(np.int32)],
            "positions": [positions.astype(np.int16)],
        }
    )


def footrule_distances(
    permutation: np.ndarray,
    file_offsets: np.ndarray,
    members: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Compute each indexed vector's footrule distance from ``permutation``, reading only those pivots' posting lists.

    A pivot missing from a permutation is assigned position ``depth``. Permutations with no pivot in common are thus
    ``depth * (depth + 1)`` apart, and each shared pivot subtracts ``2 * (depth - p)``, where ``p`` is the larger of its
    two positions.
    """
    depth = len(permutation)
    lengths = file_offsets[permutation + 1] - file_offsets[permutation]
    postings = concat_ranges(file_offsets[permutation], lengths)
    max_positions = np.maximum(
        positions[postings], np.repeat(np.arange(depth, dtype=positions.dtype), lengths)
    )
    return depth * (depth + 1) - 2 * np.bincount(
        members[postings], depth - max_positions, len(members) // depth
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, count: int, reranking: RerankingConfig
) -> pa.Table:
    results = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(shard):
        columns = ("vec_ids", "vectors", "file_offsets", "members", "positions")
        ids, flat_vectors, *inverted_index = (
            shard[name][0].values.to_numpy() for name in columns
        )
        vectors = flat_vectors.reshape(len(ids), -1)
        cutoff = (
            min(
                max(math.ceil(reranking.share * len(ids)), reranking.least, count + 1),
                len(ids),
            )
            - 1
        )
        query_vectors = _normalize_vectors(queries["embedding"], vectors.shape[1])
        for query_id, query_vector, permutation in zip(
            queries["vec_id"].to_pylist(),
            query_vectors,
            _get_pivot_permutations(queries),
            strict=True,
        ):
            distances = footrule_distances(permutation, *inverted_index)
            radius = max(
                np.partition(distances, cutoff)[cutoff],
                reranking.radius * len(permutation) * (len(permutation) + 1),
            )
            candidates = np.flatnonzero((distances <= radius) & (ids != query_id))
            id_offsets = np.unique(ids[candidates], return_index=True)[1]
            scores = np.maximum.reduceat(
                (vectors[candidates] * query_vector).sum(axis=1), id_offsets
            )
            top_k = np.argsort(-scores, kind="stable")[:count]
            results["query_id"] += [query_id] * len(top_k)
            results["vec_id"] += ids[candidates[id_offsets[top_k]]].tolist()
            results["score"] += scores[top_k].tolist()
    return pa.table(
        results,
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ),
    )
