"""Represent the words in a batch of texts as offsets into one byte array, and hash words and n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from citylake.llm.arrays import (
    GOLDEN_GAMMA,
    byte_slices,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE, _TAB, _CARRIAGE_RETURN = 0x20, 0x09, 0x0D
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans word indices ``[offsets[t], offsets[t + 1])``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        """Split on ASCII whitespace. Null texts produce no words."""
        data, text_offsets = flatten_bytes(texts)
        in_word = (data != _SPACE) & ((data < _TAB) | (data > _CARRIAGE_RETURN))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def window_starts(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of every n-gram that fits within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )

    def phrases(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> pa.LargeBinaryArray:
        """Return the bytes spanning ``lengths`` words from each starting word, preserving the original whitespace."""
        return byte_slices(
            self.data,
            self.starts[start_indices],
            self.ends[start_indices + lengths - 1],
        )

    def single_spaced(self) -> Words:
        """Normalize whitespace to one space after each word, so that equal word sequences have identical bytes."""
        data, bounds = flatten_bytes(
            byte_slices(
                np.append(self.data, np.uint8(_SPACE)), self.starts, self.ends + 1
            )
        )
        normalized = data.copy()
        normalized[bounds[1:] - 1] = _SPACE
        return Words(normalized, bounds[:-1], bounds[1:] - 1, self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in 8-byte chunks."""
        chunks = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_word_indices = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_chunks = (
            chunks[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_word_indices] += np.add.reduceat(
            mix64(mix64(tail_chunks) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return mix64(hashes)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every complete n-gram of ``ngram_size`` words, including those that cross text boundaries."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + num_ngrams]
    return mix64(hashes)
