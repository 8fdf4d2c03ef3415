"""Compress short texts individually using a shared dictionary trained on their corpus."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from citylake.llm.arrays import flatten_bytes
from citylake.llm.corpus import hash_fraction

DICTIONARY_BYTES = 2**16

_SAMPLE_BYTES = 4 * 2**20
_SAMPLE_TEXTS = 2000
_SAMPLE_TEXT_BYTES = 2**14
_PIECE_BYTES = 256


@dataclass(frozen=True)
class ZstdTextCodec:
    """Zstandard codec with a shared ``dictionary``. Lossless for any input, regardless of the dictionary contents."""

    dictionary: bytes = b""

    @classmethod
    def fit(cls, texts: DataFrame, total_bytes: int) -> ZstdTextCodec:
        """Train on about 4 MB of ``text``, sampled by ``doc_id`` hash: at most 2,000 texts of up to 16 kB each."""
        is_sampled = (hash_fraction("doc_id") * total_bytes < _SAMPLE_BYTES) & (
            octet_length("text") <= _SAMPLE_TEXT_BYTES
        )
        sample = texts.filter(is_sampled).select("text").limit(_SAMPLE_TEXTS).toArrow()
        return cls.of_sample(flatten_bytes(sample["text"])[0].tobytes())

    @classmethod
    def of_sample(cls, sample: bytes) -> ZstdTextCodec:
        """Train a codec on ``sample``, falling back to no dictionary if the sample is too small."""
        if len(sample) < 2 * DICTIONARY_BYTES:
            return cls()
        chunks = [
            sample[start : start + _PIECE_BYTES]
            for start in range(0, len(sample), _PIECE_BYTES)
        ]
        return cls(
            zstandard.train_dictionary(DICTIONARY_BYTES, chunks, k=200, d=6).as_bytes()
        )

    def compress(self, values: pa.Array) -> pa.BinaryArray:
        """Compress each value into a separate Zstandard frame."""
        compressor = zstandard.ZstdCompressor(
            dict_data=self._loaded(), write_dict_id=False
        )
        return pa.array(map(compressor.compress, values.to_pylist()), pa.binary())

    def decompress(self, frames: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
        """Decompress frames produced by ``compress``."""
        decompressor = zstandard.ZstdDecompressor(dict_data=self._loaded())
        return pa.array(
            map(decompressor.decompress, frames.to_pylist()), pa.large_binary()
        )

    def _loaded(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )
