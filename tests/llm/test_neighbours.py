"""Tests for nearest-neighbour search against brute-force and SQL reference implementations."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import CONFLICTING_COLUMNS, assert_matches_sql
from tests.support import assert_same_rows, get_executed_plan
from tillscope.llm import neighbours, queries, sql
from tillscope.llm.neighbours import (
    Block,
    compute_cosine_bounds,
    find_nearest_neighbours,
)


def make_embeddings_df(spark, rows):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    )
    return embeddings_df.select(
        "*", *(lit(0).alias(name) for name in CONFLICTING_COLUMNS)
    )


def brute_force_knn(query_rows, candidate_rows, k):
    def cosine(a, b):
        return math.fsum(x * y for x, y in zip(a, b, strict=True)) / (
            math.hypot(*a) * math.hypot(*b)
        )

    for query_id, query in query_rows:
        nearest = sorted(
            (-cosine(query, vector), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(nearest[:k], 1)
        )


@pytest.mark.parametrize("size", [1, 3, 64, 1500])
def test_cosine_bounds_are_valid_and_tight(size):
    vectors = np.random.default_rng(size).standard_t(5, (200, size))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    block = Block.quantise(np.arange(200), vectors)
    lower, upper = compute_cosine_bounds(block, block)
    assert block.codes.dtype == np.int8
    assert np.all(lower <= unit_vectors @ unit_vectors.T) and np.all(
        unit_vectors @ unit_vectors.T <= upper
    )
    assert np.median(upper - lower) < 0.08


def test_full_recall_across_blocks_and_tiles_with_many_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 1500)
    monkeypatch.setattr(neighbours, "TILE_SHAPE", (4, 16))
    vectors = np.random.default_rng(0).normal(size=(600, 12))
    vectors[::3] = vectors[0]
    # These vectors differ by far less than the int8 quantisation step.
    vectors[1::6] = vectors[1] + 1e-3 * vectors[1::6]
    rows = list(enumerate(vectors.tolist(), -300))
    result = find_nearest_neighbours(
        make_embeddings_df(spark, rows[::13]), make_embeddings_df(spark, rows), 5
    )
    assert_same_rows(result, brute_force_knn(rows[::13], rows, 5))
    assert "Join" not in get_executed_plan(
        result
    ) and "Cartesian" not in get_executed_plan(result)


def test_handles_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (3, [-1e-200, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    expected = {
        1: [(2, 0.6), (3, -1.0)],
        2: [(1, 0.6), (1, 0.6), (3, -0.6)],
        3: [(2, -0.6), (1, -1.0), (1, -1.0)],
    }
    ranked = [
        (query_id, rank, *hit)
        for query_id, nearest in expected.items()
        for rank, hit in enumerate(nearest, 1)
    ]
    assert_same_rows(find_nearest_neighbours(embeddings_df, embeddings_df, 5), ranked)


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = make_embeddings_df(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = make_embeddings_df(spark, [])
    assert (
        find_nearest_neighbours(df, empty_df, 5).collect()
        == find_nearest_neighbours(empty_df, df, 5).collect()
        == []
    )


def test_sample_embeddings_match_sql(spark, sample_corpus):
    assert_matches_sql(
        queries.nearest_embeddings(spark, sample_corpus),
        sql.NEAREST_EMBEDDINGS,
        sample_corpus,
    )
