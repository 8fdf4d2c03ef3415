"""NumPy and Arrow steps that tasks share, for working on many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20
# What a row counts for besides its text, so that a chunk of empty texts is bounded too.
_ROW_BYTES = 256

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_VARINT_LIMITS = np.array([2**bits for bits in range(7, 64, 7)], np.uint64)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of the column, plus one row. No text is ever cut."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        for part in slices_by_size(sizes, limit):
            yield batch[part]


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that cover all sizes, each adding up to less than ``limit`` without its last one."""
    return starmap(
        slice,
        pairwise(
            [
                *find_run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist(),
                len(sizes),
            ]
        ),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + length)``, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the columns differs from the position before, and the first."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def flatten_bytes(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the offsets between them. A null counts as empty."""
    filled = strings.cast(pa.large_binary()).fill_null(b"")
    whole = filled.combine_chunks() if isinstance(filled, pa.ChunkedArray) else filled
    _, offset_buffer, data_buffer = whole.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        whole.offset : whole.offset + len(whole) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The strings between consecutive offsets, without a copy of the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit numbers in as few bytes as each needs, seven bits to a byte, and the offsets between the numbers."""
    unsigned = values.view(np.uint64)
    lengths = np.searchsorted(_VARINT_LIMITS, unsigned, "right") + 1
    data = (
        np.repeat(unsigned, lengths) >> (7 * concat_ranges(0, lengths)).view(np.uint64)
    ).astype(np.uint8) | 0x80
    offsets = lengths_to_offsets(lengths)
    data[offsets[1:] - 1] &= 0x7F
    return data, offsets


def from_varints(data: np.ndarray) -> np.ndarray:
    """The signed numbers that ``to_varints`` gave these bytes for."""
    offsets = np.append(0, np.flatnonzero(data < 0x80) + 1)
    return np.add.reduceat(
        (data & 0x7F).astype(np.int64) << 7 * concat_ranges(0, np.diff(offsets)),
        offsets[:-1],
    )


def byte_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.LargeBinaryArray:
    """A copy of each ``data[start:end]``. Slices may overlap, because what lies between two of them is never read."""
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    return split_bytes(data, bounds).take(np.arange(1, 2 * len(starts), 2))
