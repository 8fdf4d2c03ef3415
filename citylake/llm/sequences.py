"""Convert packed pieces into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from citylake.llm.arrays import flatten_bytes, slices_by_size, concat_ranges
from citylake.llm.tokenizing import TOKEN_DTYPE
from citylake.scratch import materialize

_TOKENS_PER_BATCH = 2**19
_SEQUENCE_SCHEMA = """sequence_id long, example_ids array<long>, input_ids array<int>, segment_ids array<int>,
    positions array<int>, loss_mask array<boolean>"""


def build_padded_sequences(
    pieces: DataFrame, length: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence from ``pack_documents`` or ``pack_conversations``, padded to ``length`` tokens.

    Alongside ``input_ids``, each token has its piece index in ``segment_ids`` (1-based, for the attention mask), its
    offset within that piece in ``positions``, and a ``loss_mask`` flag. Padding uses ``pad_id``, segment 0 and position
    0, and is excluded from the loss. ``example_ids`` lists each piece's example id, including nulls. Empty input
    produces no rows, and a sequence longer than ``length`` tokens fails the job.

    Pieces are materialized before grouping, so a retry after executor loss cannot mix two packing attempts.
    """

    def pad_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(
                np.full(len(batch), length), _TOKENS_PER_BATCH
            ):
                yield _pad_batch(batch[row_slice], length, pad_id)

    fields = ("offset", "length", "example_id", "ids", "loss_mask")
    materialized = materialize(pieces.select("sequence_id", *fields), "pieces")
    grouped = materialized.groupBy("sequence_id").agg(
        sort_array(collect_list(struct(*fields))).alias("pieces")
    )
    sequences = grouped.select("sequence_id", *(f"pieces.{name}" for name in fields))
    return sequences.mapInArrow(pad_partition, _SEQUENCE_SCHEMA)


def _pad_batch(sequences: pa.RecordBatch, length: int, pad_id: int) -> pa.RecordBatch:
    offsets, sizes = (
        sequences[name].flatten().to_numpy() for name in ("offset", "length")
    )
    if (offsets + sizes).max() > length:
        raise ValueError(f"a sequence has more than {length} tokens")
    piece_counts = sequences["offset"].value_lengths().to_numpy()
    token_indices = concat_ranges(
        np.repeat(np.arange(len(sequences)) * length, piece_counts) + offsets, sizes
    )

    def pad_values(values: np.ndarray, fill_value: np.generic) -> pa.ListArray:
        padded = np.full(len(sequences) * length, fill_value)
        padded[token_indices] = values
        return pa.ListArray.from_arrays(
            np.arange(len(sequences) + 1, dtype=np.int32) * length, padded
        )

    masks, mask_offsets = flatten_bytes(sequences["loss_mask"].flatten())
    loss_mask = np.unpackbits(masks, bitorder="little")[
        concat_ranges(8 * mask_offsets[:-1], sizes)
    ]
    return pa.record_batch(
        {
            "sequence_id": sequences["sequence_id"],
            "example_ids": sequences["example_id"],
            "input_ids": pad_values(
                flatten_bytes(sequences["ids"].flatten())[0].view(TOKEN_DTYPE),
                np.int32(pad_id),
            ),
            "segment_ids": pad_values(
                np.repeat(concat_ranges(1, piece_counts), sizes), np.int32(0)
            ),
            "positions": pad_values(concat_ranges(0, sizes), np.int32(0)),
            "loss_mask": pad_values(loss_mask, np.False_),
        }
    )
