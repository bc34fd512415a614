"""Tests for subword sampling, using exhaustive path enumeration and encode/decode round trips."""

from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    assert_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows
from tillscope.llm import piece_lattice, queries
from tillscope.llm.piece_sampling import PieceModel, decode_pieces, sample_pieces
from tillscope.llm.tasks import flat


@pytest.fixture(scope="module")
def model(piece_path):
    return PieceModel(Path(piece_path).read_bytes())


def sample_segmentations(model, texts, alpha=0.2):
    seeds = np.random.default_rng(0).integers(2**63, size=len(texts))
    ids, offsets = model.lattice.sample(
        *flat(pa.array(texts, pa.string())), seeds, alpha
    )
    return [tuple(ids[start:stop].tolist()) for start, stop in pairwise(offsets)]


def enumerate_segmentations(model, text):
    if not text:
        return [()]
    lengths = [
        length for length in range(1, len(text) + 1) if text[:length] in model.pieces
    ]
    return [
        (model.pieces[text[:length]], *rest)
        for length in lengths
        for rest in enumerate_segmentations(model, text[length:])
    ]


@pytest.mark.parametrize("alpha", [0, 0.2, 1])
def test_sampled_path_frequencies_match_exact_probabilities(model, alpha):
    text, n_samples = " été, then", 40_000
    paths = enumerate_segmentations(model, text.encode())
    weights = {
        path: np.exp(alpha * model.log_probabilities[list(path)].sum())
        for path in paths
    }
    path_counts = Counter(sample_segmentations(model, [text] * n_samples, alpha))
    assert len(weights) > 50 and path_counts.keys() <= weights.keys()
    for path, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(path_counts[path] - expected) <= 4.5 * np.sqrt(expected) + 2


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" ▁\n\rthe")),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_text_round_trips(model, texts):
    for text, ids in zip(texts, sample_segmentations(model, texts), strict=True):
        assert b"".join(model.spellings[i].as_py() for i in ids) == text.encode()


def test_byte_fallback_applies_only_to_out_of_vocabulary_characters(model, piece_path):
    processor = SentencePieceProcessor(model_file=piece_path)
    for ids in sample_segmentations(model, ["é\na𓀀"] * 20, alpha=0):
        assert processor.id_to_piece(list(ids)) == [
            "é",
            "<0x0A>",
            "a",
            "<0xF0>",
            "<0x93>",
            "<0x80>",
            "<0x80>",
        ]


def test_slice_size_does_not_affect_samples(model, monkeypatch):
    texts = [generate_text(seed, 300) for seed in range(3)]
    expected = sample_segmentations(model, texts)
    monkeypatch.setattr(piece_lattice, "SLICE_BYTES", 50)
    assert sample_segmentations(model, texts) == expected


@pytest.mark.parametrize("limit", [0, 3])
@pytest.mark.parametrize("alpha", [0, 0.2, 1])
def test_unbatched_span_sampling_matches_batched(model, monkeypatch, limit, alpha):
    texts = [
        generate_text(0, 300),
        "",
        "a" * 3000,
        " " * 500 + "the" * 400,
        "é\na𓀀" + "о" * 900,
    ]
    batched_samples = sample_segmentations(model, texts, alpha)
    monkeypatch.setattr(piece_lattice, "STRETCH_BYTES", limit)
    assert sample_segmentations(model, texts, alpha) == batched_samples


def test_long_span_has_no_forced_piece_boundaries(model):
    text = "a" * (2 * piece_lattice.STRETCH_BYTES + 9)
    lengths = np.diff(flat(model.spellings)[1])
    end_offsets = [
        set(np.cumsum(lengths[list(ids)]).tolist())
        for ids in sample_segmentations(model, [text] * 30)
    ]
    assert set.intersection(*end_offsets) == {len(text)}


def test_edge_case_rows_round_trip(spark, piece_path):
    rows = [
        *make_edge_case_rows(),
        (8, "a" * 10_000),
        (9, "x" + "о" * 5_000),
        (10, " " * 5_000),
    ]
    result = decode_pieces(
        sample_pieces(
            make_documents_df(spark, rows), piece_path, lossless_column="same"
        ),
        piece_path,
    )
    assert all(row.same for row in result.select("same").collect())
    assert_same_rows(
        result.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert_columns_preserved(result)


def test_samples_depend_on_key_and_epoch_but_not_partitioning(spark, piece_path):
    def collect_samples(docs, epoch=0):
        return {
            row.doc_id: tuple(row.piece_ids)
            for row in sample_pieces(docs, piece_path, epoch=epoch).collect()
        }

    text = generate_text(0, 80)
    docs = make_documents_df(spark, [(i, text) for i in range(12)])
    baseline = collect_samples(docs)
    assert collect_samples(docs.repartition(5)) == baseline
    assert len({*baseline.values(), *collect_samples(docs, epoch=1).values()}) == 24
    assert {
        SentencePieceProcessor(model_file=piece_path).decode(list(ids))
        for ids in baseline.values()
    } == {text}


def test_decode_skips_special_and_invalid_ids_and_replaces_invalid_utf8(
    spark, model, piece_path
):
    word_id = model.pieces[b" the"]
    lead_byte_id = 3 + 0xC3
    rows = [
        (1, None),
        (2, []),
        (3, [1, word_id, None, -4, 10**6, word_id, 2]),
        (4, [lead_byte_id]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "n INT, piece_ids ARRAY<INT>"), piece_path
    )
    assert_same_rows(
        decoded_df.select("n", "decoded"), [(1, ""), (2, ""), (3, "the the"), (4, "�")]
    )


def test_empty_input_returns_no_rows(spark, piece_path):
    assert (
        decode_pieces(
            sample_pieces(make_documents_df(spark, []), piece_path), piece_path
        ).collect()
        == []
    )


def test_sample_corpus_is_tokenized_losslessly(spark, sample_corpus):
    lossless_counts = (
        queries.sampled_pieces(spark, sample_corpus)
        .groupBy("lossless")
        .count()
        .collect()
    )
    assert lossless_counts == [
        (True, queries.DOCUMENTS.read(spark, sample_corpus).count())
    ]
