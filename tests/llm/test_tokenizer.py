"""Tests that cached per-word encoding produces the same token IDs as the library's whole-text encoding."""

import json
import pickle

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.llm import word_cache
from pagesift.llm.tokenizer import Tokenizer
from tests.llm.corpora import generate_text

FRAGMENTS = [
    *" \t\n\r\v\f\x1c\x85\xa0\u2028^^'s.,_<=[\\]-1aAjJÉéΣİß\u0301\u030c\u0338\u1100\u1161😀\0",
    *["cat", "<|endoftext|>", "<|ENDOFTEXT|>"],
]


@pytest.fixture(scope="module")
def words() -> Tokenizer:
    return Tokenizer.from_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(words):
    model = tokenizers.Tokenizer.from_buffer(words.vocabulary)
    return lambda texts: [
        model.encode(text, add_special_tokens=False).ids for text in texts
    ]


def encode_to_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    encoded = tokenizer.encode(
        [pa.record_batch({"text": pa.array(texts, pa.string())})]
    )
    return [
        token_ids.tolist()
        for _, flat_ids, offsets in encoded
        for token_ids in np.split(flat_ids, offsets[1:-1])
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_library_for_arbitrary_text(words, library, texts):
    assert encode_to_ids(words, texts) == library(texts)


def test_cache_eviction_does_not_change_token_ids(words, library, monkeypatch):
    monkeypatch.setattr(word_cache, "_SLOT_BITS", 5)
    fresh_tokenizer = pickle.loads(pickle.dumps(words))
    for seed in range(12):
        texts = [
            generate_text(seed, 300),
            f"{'long' * 20} ^ {generate_text(seed, 20, 'east')}",
        ]
        assert encode_to_ids(fresh_tokenizer, texts) == library(texts)


def test_cache_does_not_truncate_token_ids_to_16_bits():
    model = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "cat": 1, "Dog": 70_000}, unk_token="?")
    )
    model.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer = Tokenizer("tokenizers", model.to_str().encode())
    assert tokenizer.encodes_by_word()
    assert [
        encode_to_ids(tokenizer, [text])[0] for text in ("cat", "Dog dog", "Dog cat")
    ] == [[1], [70_000, 0], [70_000, 1]]


def test_per_word_encoding_depends_only_on_tokenizer_config(words):
    assert words.encodes_by_word()
    assert not any(
        Tokenizer.from_file(name).encodes_by_word()
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    for override in (
        {"normalizer": {"type": "Prepend", "prepend": "a"}},
        {"pre_tokenizer": None},
        {"added_tokens": [{"content": "new york"}]},
    ):
        assert not Tokenizer(
            "tokenizers", json.dumps(json.loads(words.vocabulary) | override).encode()
        ).encodes_by_word()
