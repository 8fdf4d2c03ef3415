"""Tokenize text with a ``tokenizers`` file, encoding each distinct word only once."""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
import struct
from functools import cached_property
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from citylake.llm.arrays import flatten_bytes, split_bytes

TOKEN_DTYPE = np.dtype("<u4")
MAX_DEFINITION_BYTES = 64 * 2**20

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 48

# ASCII whitespace and control characters, plus the UTF-8 lead bytes of non-ASCII whitespace.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_PUNCTUATION_BYTES = b'.,;:!?")#$%&*'
_LATIN_WORD = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]){1,64}+")
# Byte-level vocabularies map the space and unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [
    value for value in range(256) if value == 0x20 or not chr(value).isprintable()
]
_CHAR_TO_BYTE = {
    chr(0x100 + _UNPRINTABLE.index(value) if value in _UNPRINTABLE else value): value
    for value in range(256)
}
_PROBE_TEXT = "It's one,  two.\n\n Three   été.\nx 12,5... \t(日本) \n'll a.b "


def _build_byte_mask(byte_values: bytes, data: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(value in byte_values for value in range(256))), bool
    )


class Encoder:
    """A caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)`` that is much faster on a corpus.

    Byte-level tokenizers never merge across the start of a word, so texts are split there and each word's token ids
    are kept in a bounded cache. Other tokenizers encode whole texts. Broadcast the encoder so that executors do not
    need the tokenizer file and workers reuse the cache across tasks.
    """

    def __init__(self, name: str, definition: str) -> None:
        self.version = f"{name}@{hashlib.sha256(definition.encode()).hexdigest()[:8]}"
        self._definition = definition
        self._known: dict[bytes, bytes] = {}

    def __reduce__(self) -> tuple:
        return type(self), (self.version.rpartition("@")[0], self._definition)

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> Encoder:
        """Load a tokenizer file of at most 64 MB from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
        if path.stat().st_size > MAX_DEFINITION_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        return cls(path.stem, path.read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets. Null texts produce no tokens."""
        data, offsets = flatten_bytes(texts)
        split_mask = (
            self._word_starts(data, offsets)
            if self._encodes_words_alone
            else np.zeros(len(data) + 1, bool)
        )
        return self._encode_parts(data, offsets, split_mask)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ranked_merges(self) -> tiktoken.Encoding | None:
        """A tiktoken fast path for alphabetic words. None unless this is plain byte-level BPE with ids in merge order."""
        spec = json.loads(self._definition)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        is_plain_bpe = (
            model.get("type") == "BPE"
            and not any(map(model.get, unsupported_options))
            and not spec["normalizer"]
        )
        has_added_words = any(
            token["content"].strip().isalpha() for token in spec["added_tokens"]
        )
        if (
            not is_plain_bpe
            or has_added_words
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
        ):
            return None
        merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
        ids = [model["vocab"].get(token) for token in (*_CHAR_TO_BYTE, *merged_tokens)]
        if None in ids or any(
            prev_id >= next_id
            for prev_id, next_id in pairwise(ids[len(_CHAR_TO_BYTE) :])
        ):
            return None
        ranks = {
            bytes(map(_CHAR_TO_BYTE.get, token)): rank
            for token, rank in zip((*_CHAR_TO_BYTE, *merged_tokens), ids, strict=True)
        }
        return tiktoken.Encoding(
            self.version, pat_str=".+", mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _encodes_words_alone(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.lstrip
            or token.rstrip
            or set(token.content.encode()) & set(b" \n" + _PUNCTUATION_BYTES)
            for token in added_tokens
        ):
            return False
        data, offsets = flatten_bytes(pa.array([_PROBE_TEXT]))
        per_word_ids, _ = self._encode_parts(
            data, offsets, self._word_starts(data, offsets)
        )
        return "ByteLevel" in repr(
            self._tokenizer.pre_tokenizer
        ) and per_word_ids.tobytes() == self._ids(_PROBE_TEXT.encode())

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mark split points: before a word's leading space, around its leading newline and before trailing punctuation."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        raw = data.tobytes()
        before_word = ~_build_byte_mask(
            _WHITESPACE_LEAD_BYTES
            + bytes(token.content.encode()[0] for token in added_tokens),
            raw,
        )[1:]
        before_word[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
        after_letter = _build_byte_mask(string.ascii_letters.encode(), raw)[:-1]
        line_break = before_word & (data[:-1] == ord("\n"))
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[:-2] = line_break | (before_word & (data[:-1] == ord(" ")))
        split_mask[1:-1] |= line_break | (
            after_letter & _build_byte_mask(_PUNCTUATION_BYTES, raw)[1:]
        )
        return split_mask

    def _encode_parts(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        split_mask[offsets] = True
        bounds = np.flatnonzero(split_mask)
        segments = split_bytes(data, bounds).dictionary_encode()
        encoded = self._look_up(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(segments.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            id_offsets[np.searchsorted(bounds, offsets)] // TOKEN_DTYPE.itemsize,
        )

    def _look_up(self, segments: list[bytes]) -> list[bytes]:
        """Return each segment's token ids. A full cache evicts its newest entries, since frequent words appear early."""
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS * 3 // 4))
        get_cached = self._known.get
        return [get_cached(segment) or self._ids(segment) for segment in segments]

    def _ids(self, segment: bytes) -> bytes:
        if self._ranked_merges and _LATIN_WORD.fullmatch(segment):
            ids = self._ranked_merges.encode_ordinary(segment.decode())
        else:
            ids = self._tokenizer.encode(segment.decode(), add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(segment) <= _MAX_CACHED_WORD_BYTES:
            self._known[segment] = packed
        return packed
