"""Exact nearest neighbour search by cosine similarity, using a block matrix join over int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of query and candidate
blocks is processed in one task, which estimates similarities with tiled int8 matrix products. Each vector's known
quantisation error gives guaranteed bounds on the estimates, so only pairs that could still reach a query's top k
are rescored in double precision. Heaps merge the results across tiles and then blocks, with no loss of recall.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    forall,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillscope.functions.columns import named
from tillscope.operators.joins import choose_task_count

# Average number of vector components per block: 16 MB in double precision.
BLOCK_VALUES = 2**21
# Number of (queries, candidates) per tile.
TILE_SHAPE = (256, 8192)

# Allows for single-precision rounding error in the bounds.
_ROUNDING_TOLERANCE = 1e-4
_BLOCK_PAIR_KEY = ["size", "query_block", "candidate_block"]
_MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query_hash": pa.int64(),
        "id": pa.int64(),
        "score": pa.float64(),
    }
)
_RANKED_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "id": pa.int64(),
        "score": pa.float64(),
    }
)

# Min-heap of a query's current top k as (score, ~id). Inverting the id evicts the larger id first on tied scores.
Heap = list[tuple[float, int]]


class Block(NamedTuple):
    """Vectors with their ``norms`` and int8 codes. ``codes * scale`` approximates each unit vector within ``error``."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, vectors: np.ndarray) -> "Block":
        """Quantise each row of ``vectors`` to int8."""
        # Scaling by a power of two preserves cosine similarity and prevents overflow or underflow when squaring.
        vectors = np.ldexp(
            vectors.astype(float),
            -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
        )
        norms = np.sqrt(np.square(vectors).sum(axis=1))
        unit_vectors = vectors / norms[:, None]
        scale = np.abs(unit_vectors).max(axis=1, keepdims=True) / 127
        codes = np.rint(unit_vectors / scale).astype(np.int8)
        error = np.linalg.norm(unit_vectors - codes * scale, axis=1)
        return cls(
            ids,
            vectors,
            norms,
            codes,
            scale[:, 0].astype(np.float32),
            error.astype(np.float32),
        )


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id, rank``, the neighbour id and the cosine ``score`` for each query's ``k`` nearest candidates.

    Ids are integers. Ties go to the smaller id, and candidates with the query's own id are excluded. Rows are ignored
    if the id is null, or the vector is null, empty, all zeros or has a null or non-finite component. Vectors of
    different dimensions never match. Queries are deduplicated, while duplicate candidates count separately.
    Other columns are not read. A query returns fewer than ``k`` rows only if it has fewer than ``k`` candidates.
    """
    queries, candidates = (
        _filter_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    # A heap entry uses about as much memory as 20 vector components.
    n_query_blocks = _count_blocks(queries, col("size") + 20 * k)
    n_candidate_blocks = max(
        _count_blocks(candidates, col("size")),
        math.ceil(choose_task_count(candidates) / n_query_blocks),
    )
    query_blocks = _replicate_across_blocks(
        queries.distinct(),
        "query_block",
        n_query_blocks,
        "candidate_block",
        n_candidate_blocks,
    )
    candidate_counts = candidates.groupBy("id", "vector", "size").agg(
        least(count("*"), lit(k)).alias("copies")
    )
    capped_candidates = candidate_counts.withColumn(
        "copies", explode(sequence(lit(1), "copies"))
    ).drop("copies")
    candidate_blocks = _replicate_across_blocks(
        capped_candidates,
        "candidate_block",
        n_candidate_blocks,
        "query_block",
        n_query_blocks,
    )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_block_pair(query_rows, candidate_rows, k)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_top_k(batches, k)

    block_pairs = query_blocks.groupBy(_BLOCK_PAIR_KEY).cogroup(
        candidate_blocks.groupBy(_BLOCK_PAIR_KEY)
    )
    matches = block_pairs.applyInArrow(
        search, "query_id BIGINT, query_hash BIGINT, id BIGINT, score DOUBLE"
    )
    grouped_matches = matches.groupBy(
        pmod("query_hash", lit(n_query_blocks * n_candidate_blocks))
    )
    ranked = grouped_matches.applyInArrow(
        merge, "query_id BIGINT, rank INT, id BIGINT, score DOUBLE"
    )
    return ranked.withColumnRenamed("id", id_column)


def compute_cosine_bounds(
    queries: Block, candidates: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper cosine similarity bounds for every query-candidate pair, using the quantised vectors."""
    # Integer matrix multiplication is slow in NumPy. These dot products are integers that floats represent exactly.
    dtype = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    dot_products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimate = dot_products * np.outer(queries.scale, candidates.scale)
    error_bound = np.outer(1 + queries.error, 1 + candidates.error) - np.float32(
        1 - _ROUNDING_TOLERANCE
    )
    return estimate - error_bound, estimate + error_bound


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        named(id_column).cast("bigint").alias("id"),
        named(vector_column).alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    is_valid = (
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return df.where(is_valid).withColumn("size", F.size("vector"))


def _count_blocks(df: DataFrame, values: Column) -> int:
    return math.ceil((df.select(F.sum(values)).first()[0] or 1) / BLOCK_VALUES)


def _replicate_across_blocks(
    df: DataFrame, block_column: str, n_blocks: int, other: str, n_other_blocks: int
) -> DataFrame:
    """Hash each row to a block in ``block_column`` and replicate it for every block on the ``other`` side."""
    return (
        df.withColumn("hash", xxhash64("id", "vector"))
        .withColumn(block_column, pmod("hash", lit(n_blocks)).cast("int"))
        .withColumn(other, explode(sequence(lit(0), lit(n_other_blocks - 1))))
    )


def _iter_quantised_blocks(table: pa.Table, size: int) -> Iterator[Block]:
    for batch in table.combine_chunks().to_batches(size):
        yield Block.quantise(
            batch["id"].to_numpy(),
            batch["vector"].flatten().to_numpy().reshape(len(batch), -1),
        )


def _search_block_pair(
    query_rows: pa.Table, candidate_rows: pa.Table, k: int
) -> pa.Table:
    """Find the ``k`` nearest neighbours in a candidate block for each query in a query block."""
    if not (query_rows.num_rows and candidate_rows.num_rows):
        return _MATCH_SCHEMA.empty_table()
    candidate_tiles, heaps = (
        list(_iter_quantised_blocks(candidate_rows, TILE_SHAPE[1])),
        [],
    )
    for queries in _iter_quantised_blocks(query_rows, TILE_SHAPE[0]):
        tile_heaps: list[Heap] = [[] for _ in queries.ids]
        for candidates in candidate_tiles:
            _search_tile(queries, candidates, tile_heaps, k)
        heaps += tile_heaps
    query_keys = query_rows.select(["id", "hash"]).take(
        np.repeat(np.arange(len(heaps)), list(map(len, heaps)))
    )
    entries = [entry for heap in heaps for entry in heap]
    return pa.table(
        [
            *query_keys.columns,
            [~entry[1] for entry in entries],
            [entry[0] for entry in entries],
        ],
        schema=_MATCH_SCHEMA,
    )


def _search_tile(queries: Block, candidates: Block, heaps: list[Heap], k: int) -> None:
    lower, upper = compute_cosine_bounds(queries, candidates)
    is_not_self = queries.ids[:, None] != candidates.ids
    # Prune a pair only if k other candidates, in this tile or in the heap, are guaranteed to score higher.
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if len(candidates.ids) >= k:
        thresholds = np.maximum(
            thresholds,
            np.partition(np.where(is_not_self, lower, -np.inf), -k, axis=1)[:, -k],
        )
    needs_rescoring = is_not_self & (upper >= thresholds[:, None])
    for row in np.flatnonzero(needs_rescoring.any(axis=1)):
        indices = np.flatnonzero(needs_rescoring[row])
        # Score row by row instead of with a matrix product, so identical vectors tie exactly regardless of position.
        dot_products = (candidates.vectors[indices] * queries.vectors[row]).sum(axis=1)
        scores = dot_products / (candidates.norms[indices] * queries.norms[row])
        ids = candidates.ids[indices]
        top_k = np.lexsort((ids, -scores))[:k]
        _push_top_k(
            heaps[row], zip(scores[top_k].tolist(), ids[top_k].tolist(), strict=True), k
        )


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """Merge and rank matches from all candidate blocks, keeping at most ``k`` per query in memory."""
    heaps: dict[tuple[int, int], Heap] = defaultdict(list)
    for batch in batches:
        for query_id, query_hash, candidate_id, score in zip(
            *batch.select(_MATCH_SCHEMA.names).to_pydict().values(), strict=True
        ):
            _push_top_k(heaps[query_id, query_hash], [(score, candidate_id)], k)
    rows = [
        {"query_id": query_id, "rank": rank, "id": ~inverted_id, "score": score}
        for (query_id, _), heap in heaps.items()
        for rank, (score, inverted_id) in enumerate(sorted(heap, reverse=True), 1)
    ]
    return pa.RecordBatch.from_pylist(rows, _RANKED_SCHEMA)


def _push_top_k(heap: Heap, matches: Iterable[tuple[float, int]], k: int) -> None:
    for score, candidate_id in matches:
        (heapq.heappush if len(heap) < k else heapq.heappushpop)(
            heap, (score, ~candidate_id)
        )
