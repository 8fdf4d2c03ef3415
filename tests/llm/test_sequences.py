"""Test that padded sequences contain exactly their packed segments, followed by padding."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from citylake.llm.packing import PackingLimits, pack_conversations, pack_documents
from citylake.llm.queries import END_ID, TRAINING_TOKENIZER
from citylake.llm.sequences import build_padded_sequences
from citylake.llm.tokenizing import Encoder
from tests.support import collect_rows

PAD_ID = 50256


def test_places_segments_at_their_offsets_and_pads_remainder(table, prose):
    # These chat turns are synthetic test data.
    rows = [
        (turn // 3, turn, ("user", "assistant")[turn % 2], " ".join(prose(turn % 17)))
        for turn in range(240)
    ]
    turns_df = table(
        "conv_id long, turn long, role string, text string",
        *rows,
        (None, None, None, None)
    )
    segments_df = pack_conversations(
        turns_df, Encoder.load(TRAINING_TOKENIZER), END_ID, PackingLimits(100, 4, 60)
    )
    expected = {}
    for segment in sorted(segments_df.collect(), key=lambda segment: segment.offset):
        example_ids, tokens = expected.setdefault(segment.sequence_id, ([], []))
        example_ids.append(segment.example_id)
        mask, ids = int.from_bytes(segment.loss_mask, "little"), np.frombuffer(
            segment.ids, "<u4"
        )
        tokens += [
            (token, len(example_ids), position, bool(mask >> position & 1))
            for position, token in enumerate(ids)
        ]
    for row in build_padded_sequences(segments_df, 100, PAD_ID).collect():
        example_ids, tokens = expected.pop(row.sequence_id)
        padding = [(PAD_ID, 0, 0, False)] * (100 - len(tokens))
        assert row.example_ids == example_ids
        assert (
            list(
                zip(
                    row.input_ids,
                    row.segment_ids,
                    row.positions,
                    row.loss_mask,
                    strict=True,
                )
            )
            == tokens + padding
        )
    assert not expected


def test_empty_input_returns_no_rows_and_overflow_raises_instead_of_truncating(docs):
    encoder = Encoder.load(TRAINING_TOKENIZER)
    assert (
        collect_rows(
            build_padded_sequences(
                pack_documents(docs(), encoder, END_ID, PackingLimits()), 8
            )
        )
        == []
    )
    with pytest.raises(PythonException, match="more than 2 tokens"):
        build_padded_sequences(
            pack_documents(docs((1, "a b c")), encoder, END_ID, PackingLimits()), 2
        ).collect()
