"""Detect benchmark contamination in documents using word-level approximate matching with a pigeonhole filter.

An item that allows k word edits is split into k + 1 fragments. Any k edits leave at least one fragment intact, so every
match contains an exact fragment hit and there are no false negatives. Edit distance is computed only around these hits,
using Myers, 'A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic Programming' (1999).

Items generated from the same template share fragments, so a common phrase can hit thousands of them. Hits are therefore
processed in bounded batches, and candidate spans with too few of an item's words to meet its edit budget are pruned.
"""

from __future__ import annotations

import math
import re
import string
import unicodedata
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, xxhash64

from citylake.frames import union_all
from citylake.llm.arrays import (
    GOLDEN_GAMMA,
    rechunk_batches,
    lengths_to_offsets,
    slices_by_size,
    concat_ranges,
    find_run_starts,
)
from citylake.llm.corpus import (
    broadcast,
    select_versioned_texts,
    sanitize_text,
    exclude_documents,
)
from citylake.llm.words import Words, hash_ngrams
from citylake.scratch import materialize

ERROR_RATE = 0.2
BLOCK_BYTES = 16 * 2**20

_FILTER_BITS = 22
_SLOTS_PER_WORD = 8
_HITS_PER_BATCH = 2**18
_WORDS_PER_BATCH = 2**18
_MATCH_COLUMNS = ("doc_id", "version", "item_id", "item_words", "distance", "end_word")

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Matches Latin-1, general and CJK punctuation and spaces, plus kana and Han, which are tokenized per character.
_SPLIT_CHARS_PATTERN = re.compile(r"[\x80-\xbf\u2000-\u206f\u3000-\u30ff\u4e00-\u9fff]")


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    An n-word item matches if a span of the document is within ``floor(error_rate * n)`` word insertions, deletions or
    substitutions, ignoring case, punctuation and whitespace. The output has ``doc_id``, the text ``version``,
    ``item_id``, ``item_words``, the minimum ``distance`` and ``end_word``, the exclusive end of the first best match.

    Null texts and texts without words never match. Null IDs are treated as regular IDs, and matches are deduplicated.
    Items are broadcast in blocks of about ``block_bytes``, with one scan of the documents per block.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    texts = select_versioned_texts(docs)
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"), sanitize_text()
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    return union_all(
        _find_matches(texts, items.filter(block_id == block), error_rate)
        for block in range(num_blocks)
    ).distinct()


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Return the ``contaminated`` flag, match count (``n_items``) and minimum ``distance`` for each ``doc_id``."""
    matches = find_benchmark_items(docs, benchmark, error_rate).select(
        "doc_id", "distance"
    )
    num_matches = count("distance")
    grouped = union_all([docs.select("doc_id"), matches]).groupBy("doc_id")
    return grouped.agg(
        (num_matches > 0).alias("contaminated"),
        num_matches.alias("n_items"),
        F.min("distance").alias("distance"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns and any duplicates among the remaining rows."""
    return exclude_documents(docs, find_benchmark_items(docs, benchmark, error_rate))


def find_best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of a non-empty ``pattern`` in ``text``."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        if distance < best[0]:
            best = (distance, end)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return best


def _find_matches(texts: DataFrame, items: DataFrame, error_rate: float) -> DataFrame:
    broadcast_index = broadcast(
        texts.sparkSession, _FragmentIndex(items.toArrow(), error_rate)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(broadcast_index.value.search, rechunk_batches(batches))

    schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
    matches = materialize(texts.mapInArrow(search_partition, schema), "matches")
    broadcast_index.unpersist()
    return matches


def _tokenize_normalized(texts: pa.Array | pa.ChunkedArray) -> Words:
    def replace_split_char(match: re.Match) -> str:
        return f" {match[0]} " if match[0].isalnum() else " "

    def normalize(text: str) -> bytes:
        folded = unicodedata.normalize("NFKC", text).casefold()
        spaced = (
            folded
            if folded.isascii()
            else _SPLIT_CHARS_PATTERN.sub(replace_split_char, folded)
        )
        return spaced.encode().translate(_PUNCTUATION_TO_SPACE)

    return Words.split(pa.array(map(normalize, texts.to_pylist()), pa.large_binary()))


def _filter_slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


class _FragmentIndex:
    """Fragment index for one block of benchmark items, sorted by hash. Words are compared by their 64-bit hashes."""

    def __init__(self, items: pa.Table, error_rate: float) -> None:
        words = _tokenize_normalized(items["text"])
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words.hashes()
        self.offsets = words.offsets
        self.sizes = words.counts
        self.budgets = np.floor(np.round(self.sizes * error_rate, 9)).astype(np.int64)
        fragment_counts = np.minimum(self.budgets + 1, self.sizes)
        item_idx = np.repeat(np.arange(len(items)), fragment_counts)
        fragment_idx = concat_ranges(0, fragment_counts)
        starts = fragment_idx * self.sizes[item_idx] // fragment_counts[item_idx]
        lengths = (fragment_idx + 1) * self.sizes[item_idx] // fragment_counts[
            item_idx
        ] - starts
        self.lengths = np.unique(lengths).tolist()
        hashes = np.empty(len(item_idx), np.uint64)
        for length in self.lengths:
            mask = lengths == length
            hashes[mask] = hash_ngrams(self.words, length)[
                self.offsets[item_idx[mask]] + starts[mask]
            ]
        order = np.argsort(hashes)
        self.piece_hashes = hashes[order]
        self.piece_items = item_idx[order]
        self.piece_starts = starts[order]
        self.may_be_piece = np.zeros(2**_FILTER_BITS, bool)
        self.may_be_piece[_filter_slot(hashes)] = True
        self.may_be_in_item = np.zeros(_SLOTS_PER_WORD * len(self.words) + 1, bool)
        self.may_be_in_item[
            self._word_slot(np.repeat(np.arange(len(items)), self.sizes), self.words)
        ] = True

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best match for each matching document-item pair in a batch of documents."""
        words = _tokenize_normalized(batch["text"])
        hashes = words.hashes()
        best = {}
        for row, item, start, stop in self._stretches(words, hashes):
            pattern = self.words[self.offsets[item] : self.offsets[item + 1]]
            distance, end = find_best_match(
                pattern.tolist(), hashes[start:stop].tolist()
            )
            if distance <= self.budgets[item]:
                match = (distance, start + end - words.offsets[row])
                best[row, item] = min(best.get((row, item), match), match)
        rows, items, distances, ends = (
            np.array([key + match for key, match in best.items()], np.int64)
            .reshape(-1, 4)
            .T
        )
        key_columns = [
            batch["doc_id"].take(rows),
            batch["version"].take(rows),
            self.item_ids.take(items),
        ]
        return pa.record_batch(
            [*key_columns, self.sizes[items], distances, ends], list(_MATCH_COLUMNS)
        )

    def _hits(self, word_hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and fragment indices of exact fragment hits, in bounded batches."""
        hits_by_length = [np.empty((3, 0), np.int64)]
        for length in self.lengths:
            hashes = hash_ngrams(word_hashes, length)
            positions = np.flatnonzero(self.may_be_piece[_filter_slot(hashes)])
            starts = np.searchsorted(self.piece_hashes, hashes[positions])
            hits_by_length.append(
                [
                    positions,
                    starts,
                    np.searchsorted(self.piece_hashes, hashes[positions], "right")
                    - starts,
                ]
            )
        hits = np.concatenate(hits_by_length, axis=1)
        positions, starts, counts = hits[:, np.argsort(hits[0])]
        for batch in slices_by_size(counts, _HITS_PER_BATCH):
            yield np.repeat(positions[batch], counts[batch]), concat_ranges(
                starts[batch], counts[batch]
            )

    def _stretches(self, words: Words, word_hashes: np.ndarray) -> Iterator[list[int]]:
        """Yield ``[row, item, start, stop]`` for each candidate span, merging overlaps within each batch of hits."""
        for positions, fragments in self._hits(word_hashes):
            hits = np.stack(
                [
                    positions - self.piece_starts[fragments],
                    self.piece_items[fragments],
                    words.owners(positions),
                ]
            )
            aligned_starts, items, rows = hits[:, np.lexsort(hits)]
            starts = np.maximum(
                aligned_starts - self.budgets[items], words.offsets[rows]
            )
            stops = np.minimum(
                aligned_starts + self.sizes[items] + self.budgets[items],
                words.offsets[rows + 1],
            )
            run_starts = find_run_starts(
                rows, items, np.cumsum(starts > np.roll(stops, 1))
            )
            merged = np.stack(
                [
                    rows[run_starts],
                    items[run_starts],
                    starts[run_starts],
                    np.maximum.reduceat(stops, run_starts),
                ]
            )
            yield from merged.T[
                self._has_enough_words(word_hashes, *merged[1:])
            ].tolist()

    def _has_enough_words(
        self,
        word_hashes: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Check whether each span has enough of its item's words to meet the edit budget. May give false positives."""
        lengths = stops - starts
        overlap_counts = np.zeros(len(items), np.int64)
        for batch in slices_by_size(lengths, _WORDS_PER_BATCH):
            span_hashes = word_hashes[concat_ranges(starts[batch], lengths[batch])]
            maybe_in_item = self.may_be_in_item[
                self._word_slot(np.repeat(items[batch], lengths[batch]), span_hashes)
            ]
            overlap_counts[batch] = np.add.reduceat(
                maybe_in_item, lengths_to_offsets(lengths[batch])[:-1], dtype=np.int64
            )
        return overlap_counts >= self.sizes[items] - self.budgets[items]

    def _word_slot(self, items: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
        keys = word_hashes + items.view(np.uint64) * GOLDEN_GAMMA
        return (keys % np.uint64(len(self.may_be_in_item))).view(np.int64)
