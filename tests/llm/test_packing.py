"""Tests for the sum-of-squares bin-packing heuristic and for packed sequences against their source documents."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import make_edge_case_rows, make_documents_df, generate_text
from tillscope.llm import packing, queries
from tillscope.llm.packing import (
    SequencePacker,
    Piece,
    pack_sequences,
    explode_sequence_pieces,
)
from tillscope.llm.tasks import TOKEN_DTYPE


def make_piece(doc_id, length):
    return Piece(doc_id, 0, length, np.arange(length, dtype=TOKEN_DTYPE))


def get_window_layout(windows):
    return [
        [(piece.doc_id, piece.start, len(piece.ids)) for piece in window]
        for window in windows
    ]


def test_each_placement_minimises_sum_of_squares():
    def compute_placement_cost(level, length):
        levels = packer.levels.copy()
        levels[level] -= 1
        levels[level + length] += 1
        return np.square(levels[1:-1]).sum()

    packer, rng = SequencePacker(12), random.Random(0)
    for length in rng.choices(range(1, 13), k=2000):
        feasible_levels = [
            level for level in range(13 - length) if level == 0 or packer.levels[level]
        ]
        min_cost = min(
            compute_placement_cost(level, length) for level in feasible_levels
        )
        list(packer.add(make_piece(0, length)))
        assert np.square(packer.levels).sum() == min_cost


def test_prefers_exact_fit_and_splits_long_documents():
    packer = SequencePacker(10)
    full_windows = [
        window
        for doc_id, length in enumerate([7, 6, 24, 3])
        for window in packer.add(make_piece(doc_id, length))
    ]
    assert get_window_layout(full_windows) == [
        [(2, 0, 10)],
        [(2, 10, 10)],
        [(1, 0, 6), (2, 20, 4)],
        [(0, 0, 7), (3, 0, 3)],
    ]


@pytest.mark.parametrize(
    ("max_gap", "expected"),
    [
        (1, [[(0, 0, 9)], [(1, 0, 7), (2, 0, 3)], [(2, 3, 3)]]),
        (10, [[(0, 0, 9)], [(1, 0, 7)], [(2, 0, 6)]]),
    ],
)
def test_close_fills_large_gaps_from_emptiest_window(max_gap, expected):
    packer = SequencePacker(10)
    assert not [
        window
        for doc_id, length in enumerate([9, 7, 6])
        for window in packer.add(make_piece(doc_id, length))
    ]
    assert get_window_layout(packer.close(max_gap)) == expected
    assert packer.n_open == 0


@pytest.mark.parametrize("open_tokens", [packing.OPEN_TOKENS, 200])
def test_packs_each_token_of_edge_case_rows_exactly_once(
    spark, bpe_path, plain_ids, monkeypatch, open_tokens
):
    monkeypatch.setattr(packing, "OPEN_TOKENS", open_tokens)
    rows = make_edge_case_rows() + [
        (100 + i, generate_text(i, i % 25)) for i in range(200)
    ]
    sequences = pack_sequences(
        make_documents_df(spark, rows), bpe_path, capacity=48, end_id=5
    ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    actual = Counter()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.tokens, TOKEN_DTYPE).tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            actual.update(
                (piece.doc_id, piece.doc_tokens, piece.start + i, ids[offset + i])
                for i in range(piece.length)
            )
            offset += piece.length
        assert offset == sequence.n_tokens
        assert ids[offset:] == (
            [] if offset in (1, 2, 4, 8, 16, 32) else [5] * (48 - offset)
        )
    tokenized_docs = [(doc_id, [*plain_ids(text), 5]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )


def test_output_is_independent_of_row_order_within_partition(spark, bpe_path):
    rows = [(i % 40, generate_text(i, i % 25)) for i in range(100)]
    forward_df, reversed_df = (
        pack_sequences(make_documents_df(spark, ordering).coalesce(1), bpe_path, 64)
        for ordering in (rows, rows[::-1])
    )
    assert forward_df.collect() == reversed_df.collect()


def test_empty_input_returns_no_rows(spark, bpe_path):
    assert (
        explode_sequence_pieces(
            pack_sequences(make_documents_df(spark, []), bpe_path)
        ).collect()
        == []
    )


def test_sample_corpus_is_packed_losslessly_with_little_padding(
    spark, sample_corpus, plain_ids
):
    pieces_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in (
        queries.packed_pieces(spark, sample_corpus)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        pieces_by_doc[piece.doc_id].append(piece)
    assert max(
        sequence_lengths.values()
    ) == 1024 and sequence_lengths.total() > 0.995 * 1024 * len(sequence_lengths)
    for doc in queries.DOCUMENTS.read(spark, sample_corpus).collect():
        ids = np.array([*plain_ids(doc.text), 0], TOKEN_DTYPE)
        start = 0
        for piece in sorted(pieces_by_doc[doc.doc_id]):
            checksum = zlib.crc32(ids[start : start + piece.length])
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (
                start,
                len(ids),
                checksum,
            )
            start += piece.length
        assert start == len(ids)
