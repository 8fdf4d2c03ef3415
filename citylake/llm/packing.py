"""Pack examples into training sequences under multiple limits using vector bin packing.

Each example uses tokens, one segment and loss tokens (tokens included in the loss), and a sequence has a fixed capacity
for each. Examples are placed largest first, each in the sequence whose remaining capacity has the largest dot product
with its demand, following Panigrahy et al., 'Heuristics for Vector Bin Packing' (2011). Response-heavy examples thus go
to sequences with spare loss tokens, and short examples to those with spare segments.

Each task packs its own partition, one bounded pool at a time, so token ids are never shuffled. Packing is deterministic
for the same rows in the same order, so a task that reads a stored table can be retried safely.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from citylake.llm.arrays import rechunk_batches, lengths_to_offsets
from citylake.llm.corpus import broadcast, sanitize_text
from citylake.llm.tokenizing import Encoder

POOL_SEQUENCES = 1024
# Minimum examples per task, since each task adds up to one sequence's worth of padding.
_EXAMPLES_PER_TASK = 2048
_SEQUENCES_PER_TASK = 2**32

_SEGMENT_SCHEMA = """example_id long, start long, length long, loss_tokens long, example_tokens long, sequence_id long,
    offset long, ids binary, loss_mask binary"""


@dataclass(frozen=True)
class PackingLimits:
    """Capacity limits for a single sequence.

    An example is split if it exceeds a limit on its own. If ``min_cut`` is set, it is also split to fill a gap of at
    least that many tokens instead of starting a new sequence.
    """

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048
    min_cut: int | None = None

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1 or (
            self.min_cut is not None and self.min_cut < 1
        ):
            raise ValueError("every limit must be at least 1")


class Segment(NamedTuple):
    """A contiguous span of an example's tokens, beginning at offset ``start``, with its loss mask."""

    example_id: int | None
    example_tokens: int
    start: int
    ids: np.ndarray
    loss: np.ndarray

    def demand(self) -> tuple[int, int, int]:
        """Return the required capacity as (tokens, segments, loss tokens)."""
        return len(self.ids), 1, np.count_nonzero(self.loss)

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Segment, Segment]:
        """Split into the longest prefix within both limits and the remainder."""
        split_at = int(
            np.searchsorted(np.cumsum(self.loss[:max_tokens]), max_loss_tokens, "right")
        )
        prefix = self._replace(ids=self.ids[:split_at], loss=self.loss[:split_at])
        return prefix, self._replace(
            start=self.start + split_at,
            ids=self.ids[split_at:],
            loss=self.loss[split_at:],
        )


def pack_documents(
    docs: DataFrame, encoder: Encoder, eos_id: int, limits: PackingLimits
) -> DataFrame:
    """Pack each row's ``text``, followed by ``eos_id``, with loss on every token. Return one row per segment.

    A segment has ``example_id`` (the ``doc_id``), its ``start`` in the example, its ``length`` and ``loss_tokens``, the
    full example's length as ``example_tokens``, its ``sequence_id`` and ``offset`` in that sequence, its token ``ids``
    as little-endian uint32, and a ``loss_mask`` of one bit per token, least significant bit first. Sequence ids are
    unique but not consecutive.

    A null text produces only the EOS token. Every row is a separate example, even if it is a duplicate or has no id.
    """
    example_parts = docs.select(
        col("doc_id").cast("long").alias("example_id"),
        array(sanitize_text()).alias("parts"),
        array(lit(True)).alias("trained"),
    )
    return _pack_examples(example_parts, docs.count(), encoder, eos_id, limits)


def pack_conversations(
    turns: DataFrame,
    encoder: Encoder,
    eos_id: int,
    limits: PackingLimits,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_example: int = 256,
) -> DataFrame:
    """Pack conversations (``conv_id``, ``turn``, ``role``, ``text``) using the output schema of ``pack_documents``.

    Each turn is encoded as its text followed by ``eos_id``, and counts towards the loss if its role is in
    ``trained_roles``. Turns are sorted by number (nulls first), then role and text. Duplicate rows are dropped, and
    null text is treated as empty. A new example with the same id starts every ``turns_per_example`` turn numbers, so a
    very long conversation is not collected into a single task.
    """
    distinct_turns = turns.select("conv_id", "turn", "role", sanitize_text()).distinct()
    chunk_index = floor(coalesce("turn", lit(0)) / turns_per_example).alias("stretch")
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text"))).alias(
        "turns"
    )
    # Row order after a shuffle is nondeterministic, so sort to ensure a retried task produces the same packing.
    examples = (
        distinct_turns.groupBy("conv_id", chunk_index)
        .agg(sorted_turns)
        .sortWithinPartitions("conv_id", "stretch")
    )
    example_parts = examples.select(
        col("conv_id").cast("long").alias("example_id"),
        col("turns.text").alias("parts"),
        transform(
            "turns.role", lambda role: role.isin(*trained_roles).eqNullSafe(True)
        ).alias("trained"),
    )
    return _pack_examples(example_parts, turns.count(), encoder, eos_id, limits)


def place(segments: Sequence[Segment], limits: PackingLimits) -> list[list[Segment]]:
    """Bin-pack segments that each fit the limits, starting from the lower bound on the number of sequences."""
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array([segment.demand() for segment in segments], float).reshape(-1, 3)
    sequences_needed = demands.sum(axis=0) / capacity
    # Normalize each dimension by its limit and give scarcer dimensions more weight.
    weights = sequences_needed / capacity**2
    sequences = [[] for _ in range(math.ceil(sequences_needed.max()))]
    free_capacity = np.repeat(capacity[:, None], len(sequences), axis=1)
    pending = [
        segments[index]
        for index in np.argsort(demands @ (weights * capacity), kind="stable")
    ]
    while pending:
        segment = pending.pop()
        demand = np.array(segment.demand(), float)
        target = _find_best_fit_sequence(free_capacity, demand, weights)
        if target is None and limits.min_cut:
            target = _find_best_fit_sequence(
                free_capacity, np.minimum(demand, limits.min_cut), weights
            )
            if target is not None:
                segment, remainder = segment.cut(
                    int(free_capacity[0, target]), int(free_capacity[2, target])
                )
                pending.append(remainder)
        if target is None:
            target = len(sequences)
            free_capacity = np.column_stack([free_capacity, capacity])
            sequences.append([])
        sequences[target].append(segment)
        free_capacity[:, target] -= segment.demand()
    return [sequence for sequence in sequences if sequence]


def _find_best_fit_sequence(
    free_capacity: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> int | None:
    fits = (
        (free_capacity[0] >= demand[0])
        & (free_capacity[1] >= demand[1])
        & (free_capacity[2] >= demand[2])
    )
    best = int(np.argmax((weights * demand) @ free_capacity * fits))
    return best if fits[best] else None


def _pack_examples(
    examples: DataFrame,
    row_count: int,
    encoder: Encoder,
    eos_id: int,
    limits: PackingLimits,
) -> DataFrame:
    """Tokenize and pack rows of ``example_id``, ``parts`` (texts) and ``trained`` (one loss flag per part)."""
    broadcast_encoder = broadcast(examples.sparkSession, encoder)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task_id, task_batches in groupby(
            batches, lambda batch: batch["task"][0].as_py()
        ):
            next_id = task_id * _SEQUENCES_PER_TASK
            encoded = chain.from_iterable(
                _encode_examples(batch, broadcast_encoder.value, eos_id)
                for batch in task_batches
            )
            for pool in _iter_segment_pools(encoded, limits):
                sequences = place(pool, limits)
                yield _to_record_batch(sequences, next_id)
                next_id += len(sequences)

    partitioned = examples.coalesce(max(row_count // _EXAMPLES_PER_TASK, 1)).withColumn(
        "task", spark_partition_id()
    )
    return partitioned.mapInArrow(pack_partition, _SEGMENT_SCHEMA)


def _encode_examples(
    batch: pa.RecordBatch, encoder: Encoder, eos_id: int
) -> Iterator[Segment]:
    """Yield one segment per example in the batch, lazily encoding one chunk of text at a time."""

    def iter_encoded_parts() -> Iterator[np.ndarray]:
        for chunk in rechunk_batches(
            [pa.record_batch({"text": batch["parts"].flatten()})]
        ):
            ids, offsets = encoder.encode(chunk["text"])
            yield from np.split(
                np.insert(ids, offsets[1:], eos_id),
                lengths_to_offsets(np.diff(offsets) + 1)[1:-1],
            )

    encoded_parts = iter_encoded_parts()
    for example_id, loss_flags in zip(
        batch["example_id"].to_pylist(), batch["trained"].to_pylist(), strict=True
    ):
        parts = [next(encoded_parts) for _ in loss_flags]
        loss_mask = np.repeat(loss_flags, [len(part) for part in parts])
        yield Segment(example_id, len(loss_mask), 0, np.concatenate(parts), loss_mask)


def _iter_segment_pools(
    examples: Iterable[Segment], limits: PackingLimits
) -> Iterator[list[Segment]]:
    """Split examples to fit the limits and yield pools of at most ``POOL_SEQUENCES`` sequences' worth of segments."""
    pool, pool_tokens = [], 0
    for remainder in examples:
        while len(remainder.ids):
            segment, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            if (
                max(
                    (pool_tokens + len(segment.ids)) / limits.tokens,
                    (len(pool) + 1) / limits.segments,
                )
                > POOL_SEQUENCES
            ):
                yield pool
                pool, pool_tokens = [], 0
            pool.append(segment)
            pool_tokens += len(segment.ids)
    if pool:
        yield pool


def _to_record_batch(sequences: list[list[Segment]], first_id: int) -> pa.RecordBatch:
    segments = [segment for sequence in sequences for segment in sequence]
    segment_counts = np.array([len(sequence) for sequence in sequences])
    lengths, _, loss_tokens = np.array([segment.demand() for segment in segments]).T
    offsets = lengths_to_offsets(lengths)[:-1]
    return pa.record_batch(
        {
            "example_id": pa.array(
                [segment.example_id for segment in segments], pa.int64()
            ),
            "start": [segment.start for segment in segments],
            "length": lengths,
            "loss_tokens": loss_tokens,
            "example_tokens": [segment.example_tokens for segment in segments],
            "sequence_id": np.repeat(
                first_id + np.arange(len(sequences)), segment_counts
            ),
            "offset": offsets
            - np.repeat(
                offsets[lengths_to_offsets(segment_counts)[:-1]], segment_counts
            ),
            "ids": [segment.ids.tobytes() for segment in segments],
            "loss_mask": [
                np.packbits(segment.loss, bitorder="little").tobytes()
                for segment in segments
            ],
        }
    )
