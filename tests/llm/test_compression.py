"""Tests that shuffle payload encodings are lossless and compact, even for short inputs."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from citylake.llm.arrays import from_varints, to_varints
from citylake.llm.compression import DICTIONARY_BYTES, ZstdTextCodec


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_varints_round_trip(values):
    data, offsets = to_varints(np.array(values, np.int64))
    assert from_varints(data).tolist() == values
    assert (
        from_varints(data[offsets[len(values) // 2] :]).tolist()
        == values[len(values) // 2 :]
    )


def test_varint_uses_one_byte_per_seven_bits():
    _, offsets = to_varints(np.array([0, 127, 128, 2**14, 2**63 - 1, -1], np.int64))
    assert np.diff(offsets).tolist() == [1, 1, 2, 3, 9, 10]


@pytest.mark.parametrize(
    "sample",
    [b"", b"short", b"x" * 10**6, np.random.default_rng(1).bytes(2 * DICTIONARY_BYTES)],
    ids=["empty", "short", "one letter", "noise"],
)
def test_codec_round_trips_with_any_dictionary_sample(sample):
    codec = ZstdTextCodec.of_sample(sample)
    payloads = [b"", b"x", bytes(range(256)), "é ".encode() * 100_000]
    assert len(codec.dictionary) <= DICTIONARY_BYTES
    assert codec.decompress(codec.compress(pa.array(payloads))).to_pylist() == payloads


def test_fitted_dictionary_improves_compression_of_unseen_short_texts(docs, prose):
    def make_sentence(num_words):
        return " ".join(f"{word}ification" for word in prose(num_words, vocabulary=300))

    texts = [make_sentence(100) for _ in range(200)]
    fitted_codec = ZstdTextCodec.fit(docs(*enumerate(texts)), sum(map(len, texts)))
    payloads = pa.array([make_sentence(13).encode() for _ in range(100)])
    assert (
        fitted_codec.compress(payloads).nbytes
        < 0.7 * ZstdTextCodec().compress(payloads).nbytes
    )
