"""Shingle sets: the distinct word n-grams of a text after ASCII lowercasing.

A text shorter than the shingle length yields one shingle of all its words. A text with no words yields none.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citylake.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts
from citylake.llm.words import Words, hash_ngrams


def hash_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, along with the set sizes."""
    words = Words.split(pc.ascii_lower(texts))
    starts, lengths, counts = _shingle_spans(words, length)
    word_hashes = words.hashes()
    hashes = np.empty(len(starts), np.uint64)
    is_full_length = lengths == length
    hashes[is_full_length] = hash_ngrams(word_hashes, length)[starts[is_full_length]]
    for index in np.flatnonzero(~is_full_length):
        hashes[index] = hash_ngrams(
            word_hashes[starts[index] :][: lengths[index]], lengths[index]
        )[0]
    return _deduplicate_per_text(hashes, counts)


def factorize_shingles(
    texts: pa.Array | pa.ChunkedArray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_shingles``, but return collision-free integer codes that are comparable only within ``texts``."""
    words = Words.split(pc.ascii_lower(texts)).single_spaced()
    starts, lengths, counts = _shingle_spans(words, length)
    return _deduplicate_per_text(
        words.phrases(starts, lengths).dictionary_encode().indices.to_numpy().copy(),
        counts,
    )


def _shingle_spans(
    words: Words, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's start index and length in words, and the shingle count per text."""
    lengths = np.clip(words.counts, 1, length)
    counts = words.counts - lengths + 1
    return concat_ranges(words.offsets[:-1], counts), np.repeat(lengths, counts), counts


def _deduplicate_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    run_starts = find_run_starts(values, np.repeat(offsets[:-1], counts))
    return values[run_starts], np.diff(np.searchsorted(run_starts, offsets))
