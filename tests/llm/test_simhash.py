"""Tests for SimHash fingerprints and near-duplicate groups against brute-force reference implementations."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    assert_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows
from tillscope.llm import pigeonring, queries, tasks
from tillscope.llm.pigeonring import (
    compute_prefix_thresholds,
    find_hamming_edges,
    build_ring_chains,
)
from tillscope.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash


def reference_simhash(text, shingle_words=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = [
        f"{xxh64_intdigest(b' '.join(words[i : i + shingle_words]), 42):064b}"
        for i in starts
    ]
    majority_bits = [
        2 * bits.count("1") > len(hashes) for bits in zip(*hashes, strict=True)
    ]
    return sum(bit << 63 - position for position, bit in enumerate(majority_bits))


def reference_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def all_pairs_labels(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return reference_component_labels(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def brute_force_simhash_dedup(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    labels = all_pairs_labels([fingerprint for _, fingerprint in doc_fingerprints], 2)
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        (row for row in doc_fingerprints if row[0] is not None), reverse=True
    ):
        min_doc_ids[labels[fingerprint]] = doc_id
    return [
        (doc_id, f"{fingerprint:016x}", min_doc_ids.get(labels[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def make_near_duplicates():
    return [
        (100 + i, generate_text(10 + i % 3, 400) + f" ending number {i // 2}")
        for i in range(60)
    ]


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_fingerprints_match_reference_across_passage_boundaries(
    spark, monkeypatch, shingle_words
):
    monkeypatch.setattr(tasks, "PASSAGE_LENGTH", 7)
    docs = make_documents_df(spark, make_edge_case_rows()[:-1])
    for text, fingerprint in docs.select(
        "text", simhash(docs.text, shingle_words)
    ).collect():
        assert fingerprint % 2**64 == reference_simhash(text, shingle_words)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_ring_chains_have_no_false_negatives(max_distance):
    def passes_chain(diff_mask, chain):
        prefix_distances = [
            (diff_mask & prefix).bit_count() for prefix in chain.prefixes
        ]
        return not diff_mask & chain.equal and all(
            map(int.__le__, prefix_distances, compute_prefix_thresholds(max_distance))
        )

    chains = build_ring_chains(max_distance)
    for bits in combinations(range(0, 64, 3 if max_distance > 2 else 1), max_distance):
        assert any(
            passes_chain(sum(1 << bit for bit in bits), chain) for chain in chains
        )


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(2, 512), (2, 8), (3, 40)])
def test_connected_components_match_brute_force_with_skewed_buckets(
    spark, monkeypatch, max_distance, bucket_size
):
    monkeypatch.setattr(pigeonring, "BUCKET_SIZE", bucket_size)
    rng = random.Random(max_distance)
    clusters = [(rng.getrandbits(64), width) for width in (20, 40, 64)]
    fingerprints = {
        centre
        ^ sum(1 << 63 - bit for bit in rng.sample(range(width), rng.randint(2, 6)))
        for centre, width in clusters * 250
    }
    nodes = [fingerprint - 2**63 for fingerprint in fingerprints]
    edges = find_hamming_edges(
        spark.createDataFrame([(node,) for node in nodes], "fingerprint BIGINT"),
        max_distance,
    )
    expected = all_pairs_labels(nodes, max_distance)
    assert 3 < len(set(expected.values())) < 0.9 * len(nodes)
    assert reference_component_labels(nodes, edges.collect()) == expected


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark, at_any_size):
    rows = make_edge_case_rows() + make_near_duplicates()
    assert_same_rows(
        near_duplicate_groups(make_documents_df(spark, rows)),
        brute_force_simhash_dedup(rows),
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    a, b, c = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (2, a),
        (1, a.replace(" ", "\t")),
        (None, a),
        (3, b),
        (3, b),
        (3, "unrelated"),
        (None, c),
        (None, c),
    ]
    result = drop_near_duplicates(make_documents_df(spark, rows))
    assert_same_rows(
        result.select("doc_id", "text"), [rows[1], (3, b), (3, "unrelated"), (None, c)]
    )
    assert_columns_preserved(result)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_corpus):
    rows = (
        queries.DOCUMENTS.read(spark, sample_corpus).select("doc_id", "text").collect()
    )
    assert_same_rows(
        queries.near_duplicates(spark, sample_corpus), brute_force_simhash_dedup(rows)
    )
