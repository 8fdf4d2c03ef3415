"""Test that batched splitting, hashing and tokenization match processing each text individually."""

import os
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from citylake.llm.arrays import rechunk_batches
from citylake.llm.queries import COUNTED_TOKENIZERS
from citylake.llm.tokenizing import Encoder
from citylake.llm.words import Words

FRAGMENTS = [
    *" \n\t\r\x0b\x00\x1f\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}aZ1.,'<éΣ日😀",
    *(" ", "  ", "\n\n", "'s", "word", "averyveryverylongword", "<|endoftext|>"),
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    max_size=6,
)


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_splits_on_ascii_whitespace_and_hashes_entire_words(texts):
    expected = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    words = Words.split(pa.array([None, *texts], pa.string())[1:])
    all_words = [word for text_words in expected for word in text_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.single_spaced().data.tobytes().decode() == "".join(
        f"{word} " for word in all_words
    )
    assert (
        len(set(zip(all_words, words.hashes(), strict=True)))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


def test_rechunking_preserves_rows_and_order():
    texts = ["a" * 3000, None, "", "b" * 700, "c" * 700, "d"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in rechunk_batches([pa.record_batch({"text": texts})], limit=1024)
    ]
    assert len(chunks) > 2
    assert sum(chunks, []) == texts


@pytest.mark.parametrize("file_name", COUNTED_TOKENIZERS)
def test_per_word_encoding_matches_full_text_encoding(file_name):
    encoder = Encoder.load(file_name)
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )

    @settings(deadline=None, max_examples=600)
    @given(TEXTS)
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        for text, start, stop in zip(texts, offsets, offsets[1:], strict=False):
            assert (
                ids[start:stop].tolist()
                == tokenizer.encode(text or "", add_special_tokens=False).ids
            )

    assert_token_ids_match()
