"""Tests that the word-by-word encoder matches direct tokenizer calls."""

from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import make_edge_case_rows, generate_text
from tillscope.llm import tokenizing
from tillscope.llm.tokenizing import TextEncoder, resolve_vocabulary_path

FRAGMENTS = [
    *" \n\t\r.,'!<|>- \u0085 　\x00\x1f",
    *"a s re ll The 1 23 é 漢 🙂 ... <|endoftext|>".split(),
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, " ", " ", " a"]) | st.text(max_size=2), max_size=30
).map("".join)


def encode_texts(encoder, texts):
    slices = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    return [
        ids[start:stop].tolist()
        for ids, offsets in slices
        for start, stop in pairwise(offsets)
    ]


@pytest.fixture(scope="module")
def encoder(bpe_path):
    return TextEncoder(Path(bpe_path).read_bytes())


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, max_size=6))
def test_token_ids_match_reference_tokenizer(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == [[*plain_ids(text), 7] for text in texts]


def test_cache_eviction_and_slicing_preserve_token_ids(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "KNOWN_WORDS", 50)
    monkeypatch.setattr(tokenizing, "SLICE_BYTES", 300)
    texts = [text or "" for _, text in make_edge_case_rows()] + [
        generate_text(seed, 40) for seed in range(30)
    ]
    assert encode_texts(encoder, texts) == [[*plain_ids(text), 7] for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = resolve_vocabulary_path("word_bpe_49k.json")
    texts = ["", "It's  Two,\nLINES", generate_text(1, 50)]
    expected = [
        [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert encode_texts(TextEncoder(Path(path).read_bytes()), texts) == expected


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_vocabulary_path("any.json")
