"""Match 64-bit fingerprints by Hamming distance using the pigeonring principle (Qin and Xiao, 2018).

The bits are partitioned into a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, there is
a starting segment from which every chain of ``n`` consecutive segments differs in at most ``n * d / m`` bits.
Some segments of such a chain match exactly and serve as the bucket key. Candidate pairs in a bucket are filtered
by each of the chain's prefix thresholds in turn, and only the remaining pairs get a full distance check.

Oversized buckets are split recursively instead of searched. Their members already agree on some bits, so the
remaining bits form a smaller ring. This bounds the size of the buckets a task searches without missing matches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, collect_set, explode, lit
from pyspark.sql.types import ArrayType, IntegerType, LongType

from tillscope.llm.columns import array_literal
from tillscope.llm.tasks import iter_chunk_bounds
from tillscope.operators.joins import skew_join
from tillscope.operators.ranking import count_rows
from tillscope.workspace import materialize

# Buckets larger than this are split.
BUCKET_SIZE = 512
# Number of bucket members a task searches per chunk.
_SLICE_MEMBERS = 2**17
# A ring has max_distance plus this many segments, so this many segments match exactly in every bucket.
_EQUAL_SEGMENTS = 2
_BUCKET_KEY = ["chain", "key"]


@dataclass(frozen=True, order=True)
class Chain:
    """A ring rotation: ``equal`` is the bucket key bitmask, and ``prefixes`` holds the bitmask of each prefix."""

    equal: int
    prefixes: tuple[int, ...]


def compute_prefix_thresholds(max_distance: int) -> list[int]:
    """Return the maximum Hamming distance for each chain prefix, from one segment up to all but one."""
    n_segments = max_distance + _EQUAL_SEGMENTS
    return [length * max_distance // n_segments for length in range(1, n_segments)]


def build_ring_chains(max_distance: int, equal_mask: int = 0) -> list[Chain]:
    """Build chains over the bits outside ``equal_mask`` so any pair within ``max_distance`` passes at least one."""
    n_segments = max_distance + _EQUAL_SEGMENTS
    free_bits = [1 << bit for bit in range(64) if not equal_mask >> bit & 1]
    segment_masks = [sum(free_bits[offset::n_segments]) for offset in range(n_segments)]
    rotations = [
        [(start + step) % n_segments for step in range(n_segments)]
        for start in range(n_segments)
    ]
    chains = set()
    for diff_segments in combinations_with_replacement(range(n_segments), max_distance):
        for rotation in rotations:
            prefix_distances = accumulate(
                diff_segments.count(segment) for segment in rotation[:-1]
            )
            if all(
                distance <= threshold
                for distance, threshold in zip(
                    prefix_distances,
                    compute_prefix_thresholds(max_distance),
                    strict=True,
                )
            ):
                key_masks = [
                    segment_masks[segment]
                    for segment in rotation
                    if segment not in diff_segments
                ][:_EQUAL_SEGMENTS]
                chains.add(
                    Chain(
                        equal_mask | sum(key_masks),
                        tuple(
                            accumulate(
                                segment_masks[segment] for segment in rotation[:-1]
                            )
                        ),
                    )
                )
                break
    return sorted(chains)


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``left, right`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized and have distinct values in its ``fingerprint`` column. Each bucket
    emits at most one edge per member, regardless of how many of its pairs match.
    """
    chains = build_ring_chains(max_distance)
    entries = _explode_bucket_keys(fingerprints, lit(list(range(len(chains)))), chains)
    edges = []
    while True:
        # Splitting terminates because only a few distinct fingerprints can agree on nearly all bits.
        n_segments = max_distance + _EQUAL_SEGMENTS
        splittable_ids = [
            chain_id
            for chain_id, chain in enumerate(chains)
            if 64 - chain.equal.bit_count() >= n_segments
        ]
        bucket_sizes = count_rows(
            entries.where(col("chain").isin(splittable_ids)), _BUCKET_KEY
        )
        oversized_buckets = materialize(bucket_sizes.where(col("n") > BUCKET_SIZE))
        parent_ids = sorted(oversized_buckets.select(collect_set("chain")).first()[0])
        if not parent_ids:
            return reduce(
                DataFrame.union, edges, _find_edges(entries, chains, max_distance)
            )
        flagged_entries = skew_join(
            entries,
            oversized_buckets.withColumn("crowded", lit(True)),
            _BUCKET_KEY,
            "n",
            "left",
        )
        edges.append(
            _find_edges(flagged_entries.where("crowded IS NULL"), chains, max_distance)
        )
        child_chains, child_ids = [], [[] for _ in chains]
        for parent_id in parent_ids:
            for chain in build_ring_chains(max_distance, chains[parent_id].equal):
                child_ids[parent_id].append(len(child_chains))
                child_chains.append(chain)
        chain_ids = array_literal(child_ids, ArrayType(IntegerType()))[col("chain")]
        chains, entries = child_chains, _explode_bucket_keys(
            materialize(flagged_entries.where("crowded")), chain_ids, child_chains
        )


def _explode_bucket_keys(
    df: DataFrame, chain_ids: Column, chains: Sequence[Chain]
) -> DataFrame:
    """Explode each fingerprint into one row per chain in ``chain_ids``, with its bucket ``key`` for that chain."""
    masks = (
        np.array([chain.equal for chain in chains], np.uint64).view(np.int64).tolist()
    )
    key = col("fingerprint").bitwiseAND(array_literal(masks, LongType())[col("chain")])
    return df.select("fingerprint", explode(chain_ids).alias("chain")).withColumn(
        "key", key
    )


def _find_edges(
    entries: DataFrame, chains: Sequence[Chain], max_distance: int
) -> DataFrame:
    buckets = (
        entries.groupBy(_BUCKET_KEY)
        .agg(collect_list("fingerprint").alias("members"))
        .where("size(members) > 1")
    )
    search = partial(
        _bucket_edges,
        np.array([chain.prefixes for chain in chains], np.uint64),
        max_distance,
    )
    return buckets.select("chain", "members").mapInArrow(
        search, "left BIGINT, right BIGINT"
    )


def _bucket_edges(
    prefixes: np.ndarray, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges linking each fingerprint to the smallest in its connected component, per chunk of buckets."""
    for batch in batches:
        for start, stop in iter_chunk_bounds(
            batch["members"].offsets.to_numpy(), _SLICE_MEMBERS
        ):
            buckets = batch[start:stop]
            nodes, member_to_node = np.unique(
                buckets["members"].flatten().to_numpy(), return_inverse=True
            )
            roots = np.arange(len(nodes))
            for left, right in _find_close_pairs(buckets, prefixes, max_distance):
                _union_sets(roots, member_to_node[left], member_to_node[right])
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"left": nodes[non_roots], "right": nodes[roots[non_roots]]}
            )


def _find_close_pairs(
    buckets: pa.RecordBatch, prefixes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the indices of matching pairs. Each step compares members ``offset`` apart, vectorised across buckets."""
    members = buckets["members"].flatten().to_numpy().view(np.uint64)
    sizes = buckets["members"].value_lengths().to_numpy()
    chain_ids = np.repeat(buckets["chain"].to_numpy(), sizes)
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    active = np.arange(len(members))
    for offset in range(1, sizes.max()):
        left = active = active[active + offset < bucket_end[active]]
        diff_bits = members[left] ^ members[left + offset]
        for prefix_idx, threshold in enumerate(compute_prefix_thresholds(max_distance)):
            within_threshold = (
                np.bitwise_count(diff_bits & prefixes[chain_ids[left], prefix_idx])
                <= threshold
            )
            left = left[within_threshold]
            diff_bits = diff_bits[within_threshold]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        yield left, left + offset


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on the node pairs, updating ``roots`` in place to map each node to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
