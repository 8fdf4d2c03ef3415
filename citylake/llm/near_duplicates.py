"""Near-duplicate clustering using LSH on SetSketch registers, likelihood-based filtering and exact verification.

Documents with identical shingle sets are deduplicated first. Those that share an LSH band are then compared in two
passes. The first compares each member of a bucket only with the bucket's pivot (its lowest id), which resolves a
cluster of near duplicates in linear time. The second handles buckets that still span several components, comparing
each member outside the largest component with all the others. It runs in tiles of bounded size and emits only edges
that merge components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    isnotnull,
    isnull,
    max_by,
    struct,
    xxhash64,
    zeroifnull,
)

from citylake.joins import left_join_lookup
from citylake.llm.arrays import (
    rechunk_batches,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from citylake.llm.corpus import select_versioned_texts, text_version
from citylake.llm.set_sketch import REGISTER_DTYPE, SetSketch
from citylake.llm.shingles import hash_shingles, factorize_shingles
from citylake.operators.graph import connected_components
from citylake.scratch import materialize

# Keys with more rows than this are salted in joins, largest first. Spark's skew handling covers any beyond the cap.
_HOT_KEY_ROW_THRESHOLD = 500
_MAX_HOT_KEYS = 1000
_EDGES_PER_BATCH = 500_000
_EDGE_SCHEMA = "a long, b long"
_COMPARISON_COLUMNS = ("n_shingles", "registers", "text")


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search settings for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. LSH misses a pair exactly at the threshold with probability at most ``miss_chance``, and more similar
    pairs far less often. A task holds two blocks of about ``block_shingles`` shingles at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6
    sketch: SetSketch = SetSketch()
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    def sketch_texts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace each text with the size, 128-bit digest and sketch registers of its shingle set."""
        for chunk in rechunk_batches(batches):
            hashes, sizes = hash_shingles(chunk["text"], self.shingle_words)
            digests = [
                xxhash.xxh3_128_digest(hashes[start:stop])
                for start, stop in pairwise(lengths_to_offsets(sizes))
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "version": chunk["version"],
                    "n_shingles": sizes,
                    "digest": digests,
                    "registers": [
                        row.tobytes() for row in self.sketch.of_sets(hashes, sizes)
                    ],
                }
            )

    def list_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Explode each text into one row per distinct shingle."""
        for chunk in rechunk_batches(batches):
            hashes, sizes = hash_shingles(chunk["text"], self.shingle_words)
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sizes)
            yield pa.record_batch({"doc_id": doc_ids, "shingle": hashes.view(np.int64)})

    def link_pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each document with its pivot and emit an edge for each match."""
        for chunk in rechunk_batches(rechunk_batches(batches), "pivot_text"):
            doc_registers, pivot_registers = (
                self._registers(chunk[name])
                for name in ("registers", "pivot_registers")
            )
            doc_sizes = chunk["n_shingles"].to_numpy()
            pivot_sizes = chunk["pivot_n_shingles"].to_numpy()
            candidates = chunk.filter(
                self._is_likely(doc_registers, pivot_registers, doc_sizes, pivot_sizes)
            )
            texts = pa.concat_arrays([candidates["text"], candidates["pivot_text"]])
            shingles, sizes = factorize_shingles(texts, self.shingle_words)
            keys = np.sort(
                np.repeat(np.tile(np.arange(len(candidates)), 2), sizes) << 32
                | shingles
            )
            overlaps = np.bincount(
                keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(candidates)
            )
            matches = candidates.filter(
                self._is_linked(
                    overlaps, sizes[: len(candidates)], sizes[len(candidates) :]
                )
            )
            yield pa.record_batch({"a": matches["doc_id"], "b": matches["pivot"]})

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Compare the probes in a tile's first block with its second block and return edges that merge components."""
        shingles, sizes = factorize_shingles(tile["text"], self.shingle_words)
        registers = self._registers(tile["registers"])
        components = tile["component"].to_numpy().copy()
        blocks = tile["block"].to_numpy()
        is_pending = blocks == tile["second"].to_numpy()
        offsets = lengths_to_offsets(sizes)
        in_probe = np.zeros(len(shingles), bool)
        edges = []
        for probe in np.flatnonzero(
            tile["is_probe"].to_numpy() & (blocks == tile["first"].to_numpy())
        ):
            is_pending[probe] = False
            targets = np.flatnonzero(is_pending & (components != components[probe]))
            if not len(targets):
                continue
            targets = targets[
                self._is_likely(
                    registers[probe], registers[targets], sizes[probe], sizes[targets]
                )
            ]
            probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_shingles] = True
            hits = in_probe[shingles[concat_ranges(offsets[targets], sizes[targets])]]
            in_probe[probe_shingles] = False
            overlaps = np.add.reduceat(
                hits, lengths_to_offsets(sizes[targets])[:-1], dtype=np.int64
            )
            matched_components = np.unique(
                components[
                    targets[self._is_linked(overlaps, sizes[probe], sizes[targets])]
                ]
            )
            edges.extend(
                (components[probe], component) for component in matched_components
            )
            components[np.isin(components, matched_components)] = components[probe]
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    def _registers(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return (
            flatten_bytes(column)[0].view(REGISTER_DTYPE).reshape(-1, self.sketch.size)
        )

    def _is_likely(
        self, left: np.ndarray, right: np.ndarray, *sizes: np.ndarray
    ) -> np.ndarray:
        return self.sketch.similarity(
            left, right, *sizes
        ) >= self.sketch.lowest_estimate(self.threshold)

    def _is_linked(
        self, overlaps: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        threshold = Fraction(self.threshold).limit_denominator()
        return threshold.denominator * overlaps >= threshold.numerator * (
            left_sizes + right_sizes - overlaps
        )


DEFAULT_SIMILARITY = SimilarityConfig()


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the text ``version`` for each document.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. Every match is
    verified on the full shingle sets. A text that is null or has no words matches nothing. Rows that share an id count
    as one document, represented by the text with the most shingles. Rows with a null id and extra columns are ignored.
    """
    texts = select_versioned_texts(docs).filter(isnotnull("doc_id"))
    sketches = _compute_sketches(texts, config)
    first_doc = F.min(struct("doc_id", "version", "n_shingles", "registers")).alias(
        "first"
    )
    by_digest = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc, count("*").alias("size"))
    )
    distinct_sets = materialize(
        by_digest.select("digest", "size", "first.*"), "distinct-sets"
    )
    labelled_sets = distinct_sets.join(
        _find_duplicate_components(distinct_sets, texts, config).toDF(
            "doc_id", "component"
        ),
        "doc_id",
        "left",
    )
    components = labelled_sets.selectExpr(
        "digest", "coalesce(component, doc_id) AS component"
    )
    labelled_docs = left_join_lookup(
        sketches.drop("registers"),
        components,
        ["digest"],
        _collect_hot_key_hashes(distinct_sets, "digest"),
    )
    component = coalesce("component", "doc_id")
    return labelled_docs.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
        "version",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row, with all columns, for the lowest id in each cluster. Rows with a null id are all kept."""
    representatives = cluster_near_duplicates(docs, config).filter("kept")
    rows = docs.select("doc_id", text_version(), struct("*").alias("row"))
    deduplicated = rows.join(
        representatives, ["doc_id", "version"], "left_semi"
    ).dropDuplicates(["doc_id", "version"])
    return deduplicated.select("row.*").union(docs.filter(isnull("doc_id")))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    schema = (
        "doc_id long, version long, n_shingles long, digest binary, registers binary"
    )
    largest = F.max(struct("n_shingles", "version", "digest", "registers")).alias(
        "largest"
    )
    per_id = (
        texts.mapInArrow(config.sketch_texts, schema).groupBy("doc_id").agg(largest)
    )
    return materialize(per_id.select("doc_id", "largest.*"), "sketches")


def _find_duplicate_components(
    distinct_sets: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for each distinct shingle set connected to one with a lower id."""
    postings = _build_lsh_postings(distinct_sets, config)
    bucket_stats = postings.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("size")
    )
    buckets = materialize(bucket_stats.filter("size > 1"), "buckets")
    collisions = left_join_lookup(
        postings, buckets, ["bucket"], _collect_hot_key_hashes(buckets, "bucket")
    ).filter("size > 1")
    members = materialize(collisions.drop("bucket"), "bucket-members")
    hot_pivots = _collect_hot_key_hashes(buckets, "pivot")
    candidates = _get_candidates(members, distinct_sets, texts)

    pivot_lookup = candidates.selectExpr(
        "doc_id AS pivot", *(f"{name} AS pivot_{name}" for name in _COMPARISON_COLUMNS)
    )
    pairs = _distinct_per_document(members.filter("doc_id <> pivot").drop("size")).join(
        candidates, "doc_id"
    )
    with_pivots = left_join_lookup(pairs, pivot_lookup, ["pivot"], hot_pivots)
    components = _resolve_components(
        with_pivots.mapInArrow(config.link_pairs, _EDGE_SCHEMA)
    )

    remaining = members.filter("size > 2 AND doc_id <> pivot")
    with_groups = left_join_lookup(
        remaining, components.toDF("pivot", "group"), ["pivot"], hot_pivots
    )
    groups = _distinct_per_document(
        with_groups.selectExpr("coalesce(group, pivot) AS group", "doc_id")
    )
    pruned_members = _prune_candidates(groups, candidates, components, config)
    tiles = _assign_tiles(pruned_members, candidates).groupBy(
        "group", "first", "second"
    )
    return _resolve_components(
        tiles.applyInArrow(lambda tile: config.link_tile(tile), _EDGE_SCHEMA).union(
            components
        )
    )


def _collect_hot_key_hashes(key_counts: DataFrame, key: str) -> list[int]:
    hot_keys = (
        key_counts.filter(col("size") > _HOT_KEY_ROW_THRESHOLD)
        .orderBy(desc("size"))
        .limit(_MAX_HOT_KEYS)
    )
    return [key_hash for (key_hash,) in hot_keys.select(xxhash64(key)).collect()]


def _distinct_per_document(df: DataFrame) -> DataFrame:
    """Deduplicate rows after partitioning by ``doc_id``, so later joins on that key avoid another shuffle."""
    return df.repartition("doc_id").distinct()


def _build_lsh_postings(
    distinct_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one row per ``doc_id`` and LSH band, with a hash of the band's registers as the ``bucket`` key."""
    band_width = config.sketch.band_width(config.threshold, config.miss_chance)
    band_bytes = band_width * REGISTER_DTYPE.itemsize
    bands = range(config.sketch.size // band_width)
    keys = ", ".join(
        f"xxhash64({band}, substring(registers, {band * band_bytes + 1}, {band_bytes}))"
        for band in bands
    )
    return distinct_sets.selectExpr("doc_id", f"explode(array({keys})) AS bucket")


def _get_candidates(
    members: DataFrame, distinct_sets: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the comparison columns and largest bucket ``size`` for each document that shares a bucket."""
    max_sizes = members.groupBy("doc_id").agg(F.max("size").alias("size"))
    with_texts = max_sizes.join(distinct_sets.drop("size"), "doc_id").join(
        texts.withColumnRenamed("version", "text_version"), "doc_id"
    )
    sketched_row = max_by(
        struct("size", *_COMPARISON_COLUMNS), col("version") == col("text_version")
    ).alias("sketched")
    return materialize(
        with_texts.groupBy("doc_id").agg(sketched_row).select("doc_id", "sketched.*"),
        "candidates",
    )


def _prune_candidates(
    groups: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Drop group members that have too many unshared shingles to reach the similarity threshold.

    The remaining members are returned with their current ``component`` and their ``share`` of a block. Pruning avoids
    comparing pages with a common template but different content, which fill large buckets without producing a match.
    """
    large_bucket_docs = candidates.filter("size > 2")
    shingles = large_bucket_docs.select("doc_id", "text").mapInArrow(
        config.list_shingles, "doc_id long, shingle long"
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    )
    unshared_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    pruned_members = (
        groups.join(large_bucket_docs, "doc_id")
        .join(unshared_counts, "doc_id", "left")
        .join(components.toDF("doc_id", "component"), "doc_id", "left")
        .filter(
            col("n_shingles") - zeroifnull("private")
            >= floor(col("n_shingles") * config.threshold)
        )
    )
    block_fraction = (
        (col("n_shingles") + config.sketch.size) / config.block_shingles
    ).alias("share")
    component = coalesce("component", "doc_id").alias("component")
    return materialize(
        pruned_members.select("group", "doc_id", component, block_fraction),
        "group-members",
    )


def _assign_tiles(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Split groups that span several components into tiles, returning one row per member of each tile.

    Members outside the largest component are probes. A small group is a single block. In a large group, probes fill the
    first blocks and other members fill the rest. A tile pairs a ``first`` block of probes with a ``second`` block,
    which is either the same block or a later one.
    """
    component_stats = members.groupBy("group", "component").agg(
        F.sum("share").alias("share"), count("*").alias("size")
    )
    group_stats = component_stats.groupBy("group").agg(
        expr("sum(size) AS size"),
        expr("count(*) AS classes"),
        expr("max_by(component, struct(share, component)) AS largest"),
        expr("ceil(sum(share) - max(share)) AS probe_blocks"),
        expr("IF(sum(share) <= 1, 0, ceil(max(share))) AS other_blocks"),
    )
    mixed_groups = materialize(group_stats.filter("classes > 1"), "mixed-groups")
    with_stats = left_join_lookup(
        members, mixed_groups, ["group"], _collect_hot_key_hashes(mixed_groups, "group")
    ).filter("classes > 1")
    with_blocks = with_stats.withColumn(
        "is_probe", col("component") != col("largest")
    ).selectExpr(
        "*",
        """IF(is_probe OR other_blocks = 0, pmod(xxhash64(doc_id), probe_blocks),
              probe_blocks + pmod(xxhash64(doc_id), other_blocks)) AS block""",
        "probe_blocks + IF(is_probe, other_blocks, 0) AS partners",
    )
    replicated = with_blocks.join(candidates, "doc_id").withColumn(
        "partner", expr("explode(sequence(0, partners - 1))")
    )
    tile_keys = ("least(block, partner) AS first", "greatest(block, partner) AS second")
    return replicated.selectExpr(
        "group", *tile_keys, "block", "is_probe", "component", "registers", "text"
    )


def _resolve_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, first resolving bounded batches of edges within each task to reduce joins."""
    materialized = materialize(edges, "links")
    coalesced = materialized.coalesce(materialized.count() // _EDGES_PER_BATCH + 1)
    return connected_components(
        materialize(coalesced.mapInArrow(_to_star_edges, _EDGE_SCHEMA), "stars")
    )


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point each node at the lowest id in its local component, preserving connectivity with no extra edges."""
    edges = (
        edge
        for batch in batches
        for edge in zip(*batch.to_pydict().values(), strict=True)
    )
    for edge_batch in batched(edges, _EDGES_PER_BATCH):
        nodes, endpoints = np.unique(
            np.array(edge_batch, np.int64), return_inverse=True
        )
        parents = np.arange(len(nodes))
        while np.ptp(roots := parents[endpoints], axis=1).any():
            np.minimum.at(parents, roots.max(axis=1), roots.min(axis=1))
            while (parents != parents[parents]).any():
                parents = parents[parents]
        is_non_root = nodes != nodes[parents]
        yield pa.record_batch(
            {"a": nodes[is_non_root], "b": nodes[parents][is_non_root]}
        )
