"""Tests for token encoding against hand-computed bytes and for token file round trips."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.support import make_edge_case_rows, make_documents_df, generate_text
from tests.support import assert_same_rows
from tillscope.llm import queries
from tillscope.llm.tasks import TOKEN_DTYPE, flat, lengths_to_offsets
from tillscope.llm.token_files import (
    decode_values,
    encode_values,
    read_token_files,
    write_token_files,
)

VALUES = st.sampled_from([8, 16, 24, 32]).flatmap(
    lambda bits: st.integers(0, 2**bits - 1)
)


def test_encoding_matches_hand_computed_bytes():
    control, data = encode_values(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 255, 256], TOKEN_DTYPE),
        np.array([0, 5, 6]),
    )
    assert control.to_pylist() == [bytes([0b11100100, 0]), bytes([1])]
    assert data.to_pylist() == [bytes([*range(1, 11), 255]), bytes([0, 1])]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(VALUES, min_size=1), min_size=1))
def test_encode_decode_round_trip(sequences):
    values = np.concatenate(sequences).astype(TOKEN_DTYPE)
    lengths = np.array([len(sequence) for sequence in sequences])
    control, data = encode_values(values, lengths_to_offsets(lengths))
    assert (
        decode_values(flat(control)[0], flat(data)[0], lengths).tolist()
        == values.tolist()
    )


def test_edge_case_rows_are_written_sorted_and_round_trip(
    spark, bpe_path, plain_ids, tmp_path
):
    rows = [
        (1000 - i, generate_text(i, 20)) for i in range(300)
    ] + make_edge_case_rows()
    expected = [(doc_id, [*plain_ids(text), 70_000]) for doc_id, text in rows]
    write_token_files(
        make_documents_df(spark, rows), str(tmp_path), bpe_path, end_id=70_000
    )
    decoded_rows = read_token_files(spark, str(tmp_path)).collect()
    assert_same_rows(
        [
            (row.doc_id, np.frombuffer(row.tokens, TOKEN_DTYPE).tolist())
            for row in decoded_rows
        ],
        expected,
    )

    files = sorted((tmp_path / "shards").glob("part-*"))
    shard_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [row["doc_id"] for row in shard_rows] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row["start"] for row in shard_rows] == list(
        accumulate((row["n_tokens"] for row in shard_rows[:-1]), initial=0)
    )

    counts = Counter(token for _, ids in expected for token in ids)
    ranked = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "ranks")),
        [(rank, *item) for rank, item in enumerate(ranked)],
    )


def test_empty_input_writes_empty_files_and_overwrite_is_rejected(
    spark, bpe_path, tmp_path
):
    write_token_files(make_documents_df(spark, []), str(tmp_path), bpe_path, end_id=2)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            make_documents_df(spark, [(1, "text")]), str(tmp_path), bpe_path, end_id=2
        )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_corpus_round_trip(spark, sample_corpus, plain_ids):
    expected, start = [], 0
    for doc in queries.DOCUMENTS.read(spark, sample_corpus).orderBy("doc_id").collect():
        ids = np.array([*plain_ids(doc.text), 2], TOKEN_DTYPE)
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_file_contents(spark, sample_corpus), expected)
