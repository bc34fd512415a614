"""Fixtures for the sample corpus and tokenizer vocabulary files."""

import pytest
from tokenizers import Tokenizer

from tests.support import get_data_dir
from tillscope.llm.queries import BPE_FILE, PIECE_FILE
from tillscope.llm.tokenizing import resolve_vocabulary_path


@pytest.fixture(scope="session")
def sample_corpus():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def bpe_path():
    return resolve_vocabulary_path(BPE_FILE)


@pytest.fixture(scope="session")
def piece_path():
    return resolve_vocabulary_path(PIECE_FILE)


@pytest.fixture(scope="session")
def plain_ids(bpe_path):
    """Return a function that computes reference token ids with a single direct tokenizer call."""
    tokenizer = Tokenizer.from_file(bpe_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
