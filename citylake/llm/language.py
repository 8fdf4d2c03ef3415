"""Nearest-centroid language identification.

Each text is represented as a unit TF-IDF vector of hashed character n-grams. Each language has several centroids,
fitted by spherical k-means, so that different registers and spellings need not share one mean. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that similarity is well below the
expected value for its length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, isnotnull, lit

from citylake.llm.arrays import rechunk_batches, find_run_starts
from citylake.llm.corpus import (
    broadcast,
    select_versioned_texts,
    hash_fraction,
    sanitize_text,
    exclude_documents,
)

UNDETERMINED = "und"
# With 2**16 features, this bounds the broadcast model at 64 MB times the number of centroids per language.
MAX_LANGUAGES = 256
SAMPLE_PER_LANGUAGE = 2000
MIN_SIMILARITY = 0.5

_FEATURE_BITS = 16
_NUM_FEATURES = 2**_FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 2**18
_SPACE = ord(" ")


class _NgramCounts(NamedTuple):
    """The distinct hashed n-grams of one text and their counts."""

    features: np.ndarray
    counts: np.ndarray

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(self.counts, dtype=np.float32)) * idf[self.features]
        return weights / np.sqrt(weights @ weights)


@dataclass(frozen=True)
class LanguageModel:
    """Per-feature ``idf`` weights and a ``centroids`` matrix with one column per entry of ``languages`` and ``noise``.

    For a text with n n-grams, the expected cosine similarity to the nearest centroid of its language is
    ``1 / sqrt(1 + noise / n)``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]
    noise: np.ndarray

    def judge(
        self, ngrams: _NgramCounts, min_similarity: float
    ) -> tuple[str, float, bool]:
        """Return the predicted language, the cosine similarity to the nearest centroid, and the rejection flag."""
        if not len(ngrams.features) or not self.languages:
            return UNDETERMINED, 0.0, not len(ngrams.features)
        cosines = ngrams.unit_weights(self.idf) @ self.centroids.take(
            ngrams.features, axis=0
        )
        best = cosines.argmax()
        expected = (1 + self.noise[best] / ngrams.counts.sum()) ** -0.5
        return (
            self.languages[best],
            min(float(cosines[best]), 1.0),
            bool(cosines[best] < min_similarity * expected),
        )


def fit_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

    Document frequencies are computed over all remaining rows. Centroids are fitted on a hash-based sample of at most
    ``sample_per_language`` distinct, untruncated texts per language, with one task per language.
    """
    texts = labelled.select("doc_id", "lang", sanitize_text()).filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(texts.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not doc_counts:
        return LanguageModel(
            np.ones(_NUM_FEATURES, np.float32),
            np.empty((_NUM_FEATURES, 0), np.float32),
            [],
            np.empty(0),
        )
    idf = _inverse_document_frequencies(texts, sum(doc_counts.values()))
    by_language = _sample_by_language(texts, doc_counts, sample_per_language).groupBy(
        "lang"
    )
    schema = "lang string, noise double, cluster long, centroid array<float>"
    fitted = by_language.applyInArrow(
        lambda group: _fit_language_centroids(group, idf, centroids_per_language),
        schema,
    ).toArrow()
    ordered = fitted.sort_by([("lang", "ascending"), ("cluster", "ascending")])
    centroids = (
        ordered["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    return LanguageModel(
        idf,
        centroids.T.copy(),
        ordered["lang"].to_pylist(),
        ordered["noise"].to_numpy(),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, text ``version``, ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` for each row.

    Each text is classified as a whole. It is rejected if its score is below ``min_similarity`` times the expected score
    for its length; ``lang_pred`` is still the nearest language, with ties broken alphabetically. A text that is null or
    has no letters is rejected as 'und' with score 0. An empty model always predicts 'und', but rejects no other text.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, limit=_CHUNK_BYTES):
            predictions = (
                broadcast_model.value.judge(ngrams, min_similarity)
                for ngrams in _count_ngrams(chunk["text"])
            )
            columns = [
                chunk["doc_id"],
                chunk["version"],
                *map(pa.array, zip(*predictions, strict=True)),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "version", "lang_pred", "score", "rejected"]
            )

    schema = (
        "doc_id long, version long, lang_pred string, score double, rejected boolean"
    )
    return select_versioned_texts(docs).mapInArrow(predict_partition, schema)


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Drop the rows rejected by ``identify_languages``, preserving duplicates and all columns."""
    return exclude_documents(
        docs, identify_languages(docs, model, min_similarity).filter("rejected")
    )


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters and marks, and replace every other code point with a space."""
    lookup = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lookup):
        character = chr(code_point)
        lookup[code_point] = (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else _SPACE
        )
    return lookup[code_points]


def _count_ngrams(texts: pa.Array) -> list[_NgramCounts]:
    """Count hashed n-grams per text: each letter's unigram, the bigram it starts and the trigram centred on it."""
    padded = [
        f" {text} " if any(map(str.isalpha, text)) else " "
        for text in texts.to_pylist()
    ]
    normalized = _normalize_code_points(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    key_bounds = np.arange(len(padded) + 1, dtype=np.uint32) << _FEATURE_BITS
    is_letter = normalized[1:-1] != _SPACE
    doc_prefixes = np.repeat(key_bounds[:-1], [len(text) for text in padded])[1:-1][
        is_letter
    ]
    keys = []
    hashes = np.zeros(len(doc_prefixes), np.uint32)
    for characters in (normalized[1:-1], normalized[2:], normalized[:-2]):
        hashes = ((hashes ^ (hashes >> 15)) + characters[is_letter]) * _HASH_MULTIPLIER
        keys.append(doc_prefixes | (hashes >> (32 - _FEATURE_BITS)))
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts = find_run_starts(sorted_keys)
    unique_keys = sorted_keys[run_starts]
    counts = np.diff(run_starts, append=len(sorted_keys))
    features = (unique_keys & (_NUM_FEATURES - 1)).astype(np.intp)
    return [
        _NgramCounts(features[a:b], counts[a:b])
        for a, b in pairwise(np.searchsorted(unique_keys, key_bounds).tolist())
    ]


def _inverse_document_frequencies(texts: DataFrame, num_docs: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for chunk in rechunk_batches(batches, limit=_CHUNK_BYTES):
            for ngrams in _count_ngrams(chunk["text"]):
                doc_freqs[ngrams.features] += 1
        seen_features = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"feature": seen_features, "holders": doc_freqs[seen_features]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "feature long, holders long"
    )
    total_counts = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[total_counts["feature"].to_numpy()] = total_counts["holders"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_by_language(
    texts: DataFrame, doc_counts: dict[str, int], limit: int
) -> DataFrame:
    """Downsample each language to about ``limit`` rows before shuffling, then deduplicate and enforce the limit."""
    fractions = create_map(
        *(
            lit(item)
            for lang, count in doc_counts.items()
            for item in (lang, limit / count)
        )
    )
    sampled = (
        texts.filter(hash_fraction("doc_id", "text") < fractions[col("lang")])
        .select("lang", "text")
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(hash_fraction("text"), "text")
    )
    return sampled.withColumn("place", row_number).filter(col("place") <= limit)


def _fit_language_centroids(
    sample: pa.Table, idf: np.ndarray, num_clusters: int
) -> pa.Table:
    """Run spherical k-means from a round-robin assignment until the mean cosine similarity converges."""
    batches = rechunk_batches(sample.sort_by("place").to_batches(), limit=_CHUNK_BYTES)
    doc_ngrams = [
        ngrams for chunk in batches for ngrams in _count_ngrams(chunk["text"])
    ]
    vectors = [(ngrams.features, ngrams.unit_weights(idf)) for ngrams in doc_ngrams]
    assignments = np.arange(len(doc_ngrams)) % num_clusters
    cosines = np.zeros(len(doc_ngrams))
    gain = np.inf
    while gain > 1e-4:
        sums = np.zeros((num_clusters, _NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors, strict=True):
            sums[cluster, features] += weights
        nonempty_sums = sums[sums.any(axis=1)]
        centroids = (
            nonempty_sums / np.linalg.norm(nonempty_sums, axis=1, keepdims=True)
        ).T.copy()
        similarity = np.array(
            [
                weights @ centroids.take(features, axis=0)
                for features, weights in vectors
            ]
        )
        assignments, cosines, gain = (
            similarity.argmax(axis=1),
            similarity.max(axis=1),
            (similarity.max(axis=1) - cosines).mean(),
        )
    noise = max(
        float(
            np.median(
                [ngrams.counts.sum() for ngrams in doc_ngrams] * (cosines**-2 - 1)
            )
        ),
        0.0,
    )
    common_fields = {"lang": sample["lang"][0].as_py(), "noise": noise}
    return pa.Table.from_pylist(
        [
            {**common_fields, "cluster": i, "centroid": row}
            for i, row in enumerate(centroids.T)
        ]
    )
