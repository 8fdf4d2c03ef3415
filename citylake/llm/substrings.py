"""Exact substring deduplication across documents, using super-k-mer partitioning.

A window's minimiser is the smallest hash of its short word n-grams. Identical windows always share a minimiser, and
adjacent windows usually do. Consecutive windows with the same minimiser are shuffled to its bucket as one segment, so
the shuffle is about 3x the text size instead of 13x for individual 13-word windows. Each bucket then sorts its windows
locally. This follows the genome k-mer counting approach of Deorowicz et al., 'KMC 2' (2015).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from citylake.llm.arrays import (
    byte_slices,
    rechunk_batches,
    flatten_bytes,
    from_varints,
    mix64,
    lengths_to_offsets,
    find_run_starts,
    split_bytes,
    to_varints,
)
from citylake.llm.compression import ZstdTextCodec
from citylake.llm.corpus import select_versioned_texts
from citylake.llm.words import Words, hash_ngrams
from citylake.session import task_slots

BUCKET_BYTES = 6 * 2**20
_BUCKETS_PER_SLOT = 4
_BUCKET_SKEW_FACTOR = 2
_SHUFFLE_BATCH_BYTES = 4 * 2**20

_SPAN_SCHEMA = "doc_id long, version long, start long, end long"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start long, end long>>, text string"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    minimiser_words: int = 3,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every window of ``window_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared byte for byte. Windows are matched against the original input, so
    the first document keeps all its occurrences of a passage. Returns one row per input row, with ``doc_id``,
    ``n_words``, ``n_removed``, the ``removed`` spans (0-based word offsets, end exclusive) and the remaining ``text``
    with its original formatting.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows with a null
    id are excluded from matching. Other columns are ignored. ``minimiser_words`` and ``bucket_bytes`` affect only
    performance.
    """
    if not 1 <= minimiser_words <= window_words:
        raise ValueError(
            "a minimiser needs at least one word, and at most those of a window"
        )
    texts = select_versioned_texts(docs)
    n_bytes, has_dup_ids = texts.selectExpr(
        "sum(octet_length(text))", "count(doc_id) > count(DISTINCT doc_id)"
    ).first()
    if not has_dup_ids:
        # The version is shuffled with every segment. When ids are unique, use a constant so it compresses away.
        texts = texts.withColumn("version", lit(0).cast("long"))
    texts_with_id = texts.filter(isnotnull("doc_id"))
    layout = _plan_buckets(
        texts_with_id, n_bytes or 0, window_words, minimiser_words, bucket_bytes
    )
    blocks = texts_with_id.mapInArrow(
        layout.send, "bucket long, places binary, packed binary"
    )
    spans = blocks.groupBy("bucket").applyInArrow(
        lambda bucket: layout.find_repeats(bucket), _SPAN_SCHEMA
    )
    doc_spans = spans.groupBy("doc_id", "version").agg(
        expr("sort_array(collect_set(array(start, end))) AS spans")
    )
    return texts.join(doc_spans, ["doc_id", "version"], "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _plan_buckets(
    texts: DataFrame, n_bytes: int, window: int, minimiser: int, bucket_bytes: int
) -> _BucketLayout:
    """Choose a bucket count so each bucket fits in task memory, and detect buckets skewed by frequent minimisers."""
    windows_per_segment = (window - minimiser + 2) / 2
    shuffle_bytes = n_bytes * (windows_per_segment + window - 1) / windows_per_segment
    buckets = max(
        math.ceil(shuffle_bytes / bucket_bytes),
        _BUCKETS_PER_SLOT * task_slots(texts.sparkSession),
    )
    layout = _BucketLayout(
        window,
        minimiser,
        buckets,
        ZstdTextCodec.fit(texts, n_bytes),
        crowded=np.empty(0, np.int64),
    )
    sizes = (
        texts.select("text")
        .mapInArrow(layout.measure, "bucket long, bytes long")
        .groupBy("bucket")
        .sum("bytes")
    )
    skewed = sizes.filter(
        col("sum(bytes)") > _BUCKET_SKEW_FACTOR * shuffle_bytes / buckets
    ).select("bucket")
    return replace(
        layout, crowded=np.array([bucket for (bucket,) in skewed.collect()], np.int64)
    )


class _SegmentMetadata(NamedTuple):
    """Each segment's document, start offset and length in words, and whether it is a known duplicate (``settled``)."""

    doc_ids: np.ndarray
    versions: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    settled: np.ndarray


@dataclass(frozen=True)
class _BucketLayout:
    """Assigns windows to buckets. Skewed (``crowded``) buckets are spread over all buckets by full-window hash."""

    window: int
    minimiser: int
    buckets: int
    codec: ZstdTextCodec
    crowded: np.ndarray

    def _bucket_of(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys) % np.uint64(self.buckets)).view(np.int64)

    def _strings(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word, word count and bucket of each segment (a run of windows with one partition key)."""
        hashes = words.hashes()
        starts = words.window_starts(self.window)
        ngram_hashes = hash_ngrams(hashes, self.minimiser)
        count = max(len(hashes) - self.window + 1, 0)
        keys = reduce(
            np.minimum,
            (ngram_hashes[i:][:count] for i in range(self.window - self.minimiser + 1)),
        )[starts]
        if len(self.crowded):
            is_skewed = np.isin(self._bucket_of(keys), self.crowded)
            keys[is_skewed] = hash_ngrams(hashes, self.window)[starts[is_skewed]]
        runs = find_run_starts(
            keys, np.repeat(words.offsets[:-1], words.counts)[starts]
        )
        return (
            starts[runs],
            np.diff(runs, append=len(starts)) + self.window - 1,
            self._bucket_of(keys[runs]),
        )

    def measure(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the number of bytes that each chunk of texts contributes to each bucket."""
        for chunk in rechunk_batches(batches):
            words = Words.split(chunk["text"])
            starts, lengths, buckets = self._strings(words)
            unique_buckets, inverse = np.unique(buckets, return_inverse=True)
            sizes = np.bincount(
                inverse, words.ends[starts + lengths - 1] - words.starts[starts]
            )
            yield pa.record_batch(
                {"bucket": unique_buckets, "bytes": sizes.astype(np.int64)}
            )

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split each chunk of texts into segments and compress them into one block per bucket.

        More buckets means fewer segments per block, so segments and their metadata are encoded to stay compact
        regardless of block size.

        A segment that also occurs in an earlier document in the same chunk is marked as a duplicate before the shuffle.
        Only its metadata is sent, partitioned by document id so that frequent duplicates do not cause skew.
        """
        for chunk in rechunk_batches(batches, limit=_SHUFFLE_BATCH_BYTES):
            words = Words.split(chunk["text"]).single_spaced()
            starts, lengths, buckets = self._strings(words)
            rows = words.owners(starts)
            doc_ids, versions = (
                chunk[name].to_numpy()[rows] for name in ("doc_id", "version")
            )
            is_dup = _occurs_in_earlier_doc(words.phrases(starts, lengths), doc_ids)
            buckets[is_dup] = self._bucket_of(doc_ids[is_dup].view(np.uint64))
            order = np.argsort(buckets, kind="stable")
            meta = np.column_stack(
                _SegmentMetadata(
                    doc_ids, versions, starts - words.offsets[rows], lengths, is_dup
                )
            )
            varints, varint_bounds = to_varints(meta[order].ravel())
            stops = np.where(
                is_dup, words.starts[starts], words.ends[starts + lengths - 1] + 1
            )
            segment_bytes, bounds = flatten_bytes(
                byte_slices(words.data, words.starts[starts][order], stops[order])
            )
            splits = np.append(find_run_starts(buckets[order]), len(order))
            yield pa.record_batch(
                {
                    "bucket": buckets[order[splits[:-1]]],
                    "places": split_bytes(
                        varints, varint_bounds[splits * len(_SegmentMetadata._fields)]
                    ).cast(pa.binary()),
                    "packed": self.codec.compress(
                        split_bytes(segment_bytes, bounds[splits])
                    ),
                }
            )

    def find_repeats(self, blocks: pa.Table) -> pa.Table:
        """Return the spans of a bucket's windows that also occur in a document with a smaller id.

        Sorting by hash filters out windows that occur only once. The remaining candidates are compared by exact text.
        """
        meta = _SegmentMetadata(
            *from_varints(flatten_bytes(blocks["places"])[0])
            .reshape(-1, len(_SegmentMetadata._fields))
            .T
        )
        decoded = Words.split(self.codec.decompress(blocks["packed"]))
        words = replace(
            decoded, offsets=lengths_to_offsets(np.where(meta.settled, 0, meta.lengths))
        )
        starts = words.window_starts(self.window)
        matches = starts[
            _is_duplicate_hash(hash_ngrams(words.hashes(), self.window)[starts])
        ]
        dups = matches[
            _occurs_in_earlier_doc(
                words.phrases(matches, self.window), meta.doc_ids[words.owners(matches)]
            )
        ]
        segment_ids = words.owners(dups)
        runs = find_run_starts(segment_ids, dups - np.arange(len(dups)))
        known_dups = np.flatnonzero(meta.settled)
        rows = np.concatenate([segment_ids[runs], known_dups])
        word_offsets = np.concatenate(
            [dups[runs] - words.offsets[segment_ids[runs]], np.zeros_like(known_dups)]
        )
        start = meta.starts[rows] + word_offsets
        end = start + np.concatenate(
            [
                np.diff(runs, append=len(dups)) + self.window - 1,
                meta.lengths[known_dups],
            ]
        )
        return pa.table(
            {
                "doc_id": meta.doc_ids[rows],
                "version": meta.versions[rows],
                "start": start,
                "end": end,
            }
        )


def _is_duplicate_hash(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    dup_indices = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    is_dup = np.zeros(len(hashes), bool)
    is_dup[order[dup_indices]] = is_dup[order[dup_indices + 1]] = True
    return is_dup


def _occurs_in_earlier_doc(phrases: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the phrases that also occur, byte for byte, in a document with a smaller id."""
    codes = phrases.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(phrases), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _merge_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans and return their starts and ends. The input must be sorted."""
    max_ends = np.maximum.accumulate(spans[:, 1])
    gaps = spans[1:, 0] > max_ends[:-1]
    return spans[np.append(True, gaps), 0], max_ends[np.append(gaps, True)]


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each span and its trailing whitespace from the text."""
    for chunk in rechunk_batches(batches):
        words, (_, bounds) = Words.split(chunk["text"]), flatten_bytes(chunk["text"])
        texts, removed = chunk["text"].cast(pa.binary()).to_pylist(), [
            [] for _ in range(len(chunk))
        ]
        for row in np.flatnonzero(chunk["spans"].is_valid()):
            starts, ends = _merge_spans(
                chunk["spans"][row].values.flatten().to_numpy().reshape(-1, 2)
            )
            offsets = (
                np.append(
                    words.starts[words.offsets[row] : words.offsets[row + 1]],
                    bounds[row + 1],
                )
                - bounds[row]
            )
            keep_ranges = zip(
                [0, *offsets[ends]], [*offsets[starts], None], strict=True
            )
            texts[row] = b"".join(texts[row][start:end] for start, end in keep_ranges)
            removed[row] = list(zip(starts.tolist(), ends.tolist(), strict=True))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": [
                    sum(end - start for start, end in spans) for spans in removed
                ],
                "removed": pa.array(
                    removed,
                    pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
                ),
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )
