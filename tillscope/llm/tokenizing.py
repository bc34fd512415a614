"""Tokenization with the ``tokenizers`` library, accelerated by a word-level cache.

A byte-level BPE tokenizer pre-tokenizes text with a fixed pattern and never merges across those boundaries. A
text can therefore be split into words at any guaranteed boundary, and the words' token ids concatenated.
Most words are cache hits, and a lookup is many times faster than tokenizing them again.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from tillscope.llm.tasks import (
    TOKEN_DTYPE,
    binary,
    flat,
    lengths_to_offsets,
    cache_per_worker,
    iter_chunk_bounds,
)

# Per-worker word cache limit, at about 40 bytes per word. Above it, the least recently used half is evicted.
KNOWN_WORDS = 1_500_000
# Bytes of text encoded per chunk.
SLICE_BYTES = 3 * 2**20
# The tokenizer is fastest on inputs of a few hundred words.
_WORDS_PER_CALL = 200


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


class TextEncoder:
    """Encodes texts to the same ids as the tokenizer with special tokens, truncation and padding disabled."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_words = _is_byte_level_bpe(tokenizer)
        self._words = self._ids = pa.array([], pa.binary())
        self._last_used = np.zeros(0, np.int32)
        self._clock = 0
        # A byte-level token's string has one character per byte.
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(i) or "")
                for i in range(tokenizer.get_vocab_size())
            ]
        )
        # Lookup tables of byte pairs that span a word end or start a word. No whitespace starts with these bytes.
        alphanumeric = list((ascii_letters + digits).encode())
        utf8_lead_bytes = [*range(0xC3, 0xE1), *range(0xE4, 0xF5)]
        self._ends_word, self._starts_word = np.zeros((2, 256, 256), bool)
        self._ends_word[
            np.ix_(alphanumeric, np.setdiff1d(np.arange(128), alphanumeric))
        ] = True
        self._starts_word[ord(" "), alphanumeric + utf8_lead_bytes] = True
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            content_bytes = token.content.encode()
            self._token_bytes[token_id] = len(content_bytes)
            self._ends_word[list(content_bytes[:-1]), list(content_bytes[1:])] = False
            self._starts_word[ord(" "), content_bytes[0]] = False

    def encode(
        self, texts: pa.Array, end_id: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token ids and per-text offsets for each chunk of ``texts``, appending ``end_id`` to every text."""
        for start, stop in iter_chunk_bounds(flat(texts)[1], SLICE_BYTES):
            ids, offsets = (
                self._encode_words if self._by_words else self._encode_whole
            )(texts[start:stop])
            yield np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [self._ask([text]) for text in texts.to_pylist()]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flat(texts)
        is_boundary = self._cuts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary(data, word_offsets).dictionary_encode()
        ids, id_offsets = flat(
            self._look_up(words.dictionary).take(words.indices), TOKEN_DTYPE
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed token boundaries over the byte offsets of ``data``, including both ends."""
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._ends_word.ravel()[byte_pairs]
        is_boundary[: len(byte_pairs)] |= self._starts_word.ravel()[byte_pairs]
        return is_boundary

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, tokenizing and caching any misses. ``words`` must be distinct."""
        if len(self._words) > KNOWN_WORDS:
            recent_indices = np.argsort(-self._last_used, kind="stable")[
                : KNOWN_WORDS // 2
            ]
            self._words, self._ids = self._words.take(recent_indices), self._ids.take(
                recent_indices
            )
            self._last_used = self._last_used[recent_indices]
        # Build the hash table from the few input words and probe it with the cache, to keep the table small.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[cache_hits]] = cache_hits
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._learn(uncached_words)])
        self._clock += 1
        self._last_used = np.pad(self._last_used, (0, len(uncached_words)))
        self._last_used[cache_indices] = self._clock
        return self._ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> pa.Array:
        """Tokenize ``words``, batching adjacent words into one input where a token boundary is guaranteed."""
        data, offsets = flat(words)
        is_batch_boundary = ~self._cuts(data)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = is_batch_boundary[-1] = True
        # A boundary before a space depends on the byte after that space, which must be in the same word.
        is_batch_boundary[:-1] |= np.diff(offsets) == 1
        ids = self._ask(
            binary(data, offsets[is_batch_boundary]).cast(pa.string()).to_pylist()
        )
        return binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ask(self, texts: Iterable[str]) -> np.ndarray:
        ids_per_text = (
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        return np.fromiter(chain.from_iterable(ids_per_text), TOKEN_DTYPE)


def make_encoder_loader(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], TextEncoder]:
    """Return a function that tasks call to get their worker's cached encoder for a ``tokenizers`` JSON file."""
    return cache_per_worker(spark, TextEncoder, tokenizer_path)


def _is_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether this is a plain byte-level BPE tokenizer. Others bypass the word cache and encode full texts."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word or " " in token.content
            for token in added_tokens
        )
    )
