"""Test that sequence packing respects all limits and round-trips every example."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from citylake.llm import queries
from citylake.llm.packing import (
    PackingLimits,
    Segment,
    pack_conversations,
    pack_documents,
    place,
)
from citylake.llm.queries import END_ID, TRAINING_TOKENIZER
from citylake.llm.tokenizing import Encoder
from tests.support import assert_rows_equal, collect_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def encoder():
    return Encoder.load(TRAINING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TRAINING_TOKENIZER)
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


def group_contiguous_segments(segments, key_col, offset_col):
    """Group segments by ``key_col`` in ``offset_col`` order, asserting there are no gaps or overlaps."""
    grouped = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment[offset_col]):
        group = grouped[segment[key_col]]
        assert segment[offset_col] == (
            group[-1][offset_col] + group[-1].length if group else 0
        )
        group.append(segment)
    return grouped


def unpack_examples(segments, limits):
    """Assert that every sequence is within the limits, then return each example's token IDs and loss mask."""
    for sequence in group_contiguous_segments(
        segments, "sequence_id", "offset"
    ).values():
        assert sum(segment.length for segment in sequence) <= limits.tokens
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens
        assert len(sequence) <= limits.segments
    return {
        example_id: (
            np.frombuffer(b"".join(segment.ids for segment in group), "<u4").tolist(),
            [
                int.from_bytes(segment.loss_mask, "little") >> bit & 1
                for segment in group
                for bit in range(segment.length)
            ],
        )
        for example_id, group in group_contiguous_segments(
            segments, "example_id", "start"
        ).items()
    }


def example(num_tokens, num_loss_tokens):
    return Segment(
        0, num_tokens, 0, np.zeros(num_tokens), np.arange(num_tokens) < num_loss_tokens
    )


def test_packs_examples_with_complementary_loss_token_counts_together():
    sequences = place(
        [example(50, 5)] * 20 + [example(50, 45)] * 20,
        PackingLimits(tokens=100, segments=4, loss_tokens=50),
    )
    assert [
        sorted(segment.demand()[2] for segment in sequence) for sequence in sequences
    ] == [[5, 45]] * 20


def test_distributes_short_examples_to_fit_segment_limit():
    assert (
        len(
            place(
                [example(1, 1)] * 30 + [example(97, 0)] * 10,
                PackingLimits(tokens=100, segments=4),
            )
        )
        == 10
    )


def test_splits_examples_to_fill_gaps_only_when_enabled():
    assert len(place([example(60, 60)] * 10, PackingLimits(tokens=100))) == 10
    assert (
        len(place([example(60, 60)] * 10, PackingLimits(tokens=100, min_cut=10))) == 6
    )


@pytest.mark.parametrize(
    "limits", [PackingLimits(64, 5, 64, min_cut=4), PackingLimits(64, 3, 40)]
)
def test_edge_case_documents_round_trip(docs, prose, encoder, ids_of, limits):
    rng = random.Random(1)
    rows = [(doc_id, " ".join(prose(rng.randrange(30)))) for doc_id in range(200)]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        (-3, "a <|endoftext|> 😀\n\n"),
        (-4, " ".join(prose(30_000))),
    ]
    examples = unpack_examples(
        pack_documents(docs(*rows), encoder, END_ID, limits).collect(), limits
    )
    assert examples == {
        doc_id: (ids := ids_of(text), [1] * len(ids)) for doc_id, text in rows
    }


def test_keeps_duplicate_rows_and_sequence_ids_are_unique_across_partitions(
    spark, encoder
):
    duplicates_df = spark.range(9000, numPartitions=4).selectExpr(
        "7 AS doc_id", "'same' AS text"
    )
    segments = (
        pack_documents(duplicates_df, encoder, END_ID, PackingLimits(tokens=10))
        .coalesce(1)
        .collect()
    )
    assert (
        len(segments),
        len(group_contiguous_segments(segments, "sequence_id", "offset")),
    ) == (9000, 1800)


def test_loss_applies_only_to_assistant_turns(table, encoder, ids_of):
    # These chat turns are synthetic test data.
    question = "What is a lake?"
    answer = "A large body of water. " * 9
    limits = PackingLimits(32, 2, 20)
    rows = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 0, "user", question),
        (2, None, None, None),
    ]
    examples = unpack_examples(
        pack_conversations(
            table(TURN_SCHEMA, *rows), encoder, END_ID, limits
        ).collect(),
        limits,
    )
    mask = [0] * len(ids_of(question)) + [1] * len(ids_of(answer))
    assert examples == {
        1: (ids_of(question) + ids_of(answer), mask),
        2: ([END_ID], [0]),
    }


def test_conversation_packing_is_independent_of_input_order(table, encoder):
    # These chat turns are synthetic test data.
    rows = [(conv_id, 0, "user", "the same length") for conv_id in range(60)]
    packed_dfs = (
        pack_conversations(
            table(TURN_SCHEMA, *turns), encoder, END_ID, PackingLimits(16)
        )
        for turns in (rows, rows[::-1])
    )
    assert_rows_equal(*packed_dfs)


def test_empty_input_returns_no_rows(docs, table, encoder):
    assert collect_rows(pack_documents(docs(), encoder, END_ID, PackingLimits())) == []
    assert (
        collect_rows(
            pack_conversations(table(TURN_SCHEMA), encoder, END_ID, PackingLimits())
        )
        == []
    )


def test_sample_corpus_packs_with_little_padding(
    spark, data_dir, sample_documents, ids_of
):
    segments = queries.packed_documents(spark, data_dir).collect()
    segments_by_doc = group_contiguous_segments(segments, "doc_id", "start")
    for row in sample_documents:
        ids = np.array(ids_of(row["text"]), "<u4")
        assert sum(segment.length for segment in segments_by_doc[row["doc_id"]]) == len(
            ids
        )
        for segment in segments_by_doc[row["doc_id"]]:
            assert (segment.ids_crc32, segment.doc_tokens) == (
                zlib.crc32(ids[segment.start :][: segment.length]),
                len(ids),
            )
    lengths = [
        sum(segment.length for segment in group)
        for group in group_contiguous_segments(
            segments, "sequence_id", "offset"
        ).values()
    ]
    assert 0.99 * 2048 < np.mean(lengths) <= max(lengths) <= 2048


def test_sample_conversations_pack_into_near_optimal_sequence_count(spark, data_dir):
    sequences_df = (
        queries.packed_conversations(spark, data_dir)
        .groupBy("sequence_id")
        .sum("length", "loss_tokens")
    )
    utilization = np.array(collect_rows(sequences_df))[:, 1:] / [2048, 1536]
    assert utilization.max() <= 1 < 1.1 * utilization.mean(axis=0).max()
