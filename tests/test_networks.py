"""Tests for co-occurrence counts, connected components and PageRank against pairwise Python references."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pytest
from pyspark.sql.functions import col, lit, sequence

from tests.support import assert_same_rows
from tillscope.operators import cooccurrence, graph

SCHEMA = "items ARRAY<BIGINT>, weight BIGINT"
ITEMS = [-5, 0, 2**40, *range(1, 150)]


def reference_components(edges):
    """Return the connected components of ``edges`` as sets of nodes."""
    component_by_node = {}
    for src, dst in edges:
        merged = frozenset(
            {src, dst, *component_by_node.get(src, ()), *component_by_node.get(dst, ())}
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


@pytest.fixture(scope="module")
def baskets():
    """Return many small weighted baskets, a third of which share a hot item, plus a few large ones."""
    rng = random.Random(9)
    small_baskets = [
        {*rng.sample(ITEMS, rng.randint(0, 4)), *([7] if i % 3 == 0 else [])}
        for i in range(300)
    ]
    large_baskets = [rng.sample(ITEMS, size) for size in (140, 90, 30)]
    return [
        (list(items), rng.randint(1, 3))
        for items in [*small_baskets, *large_baskets, [1000], [1001, 1002]]
    ]


@pytest.fixture(scope="module")
def partners(baskets):
    cooccurrence_counts = defaultdict(Counter)
    for items, weight in baskets:
        for item, partner in permutations(items, 2):
            cooccurrence_counts[item][partner] += weight
    return cooccurrence_counts


@pytest.fixture
def rows(spark, settings, baskets, at_any_size):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    return spark.createDataFrame(baskets, SCHEMA)


def test_top_partners(rows, partners):
    expected = [
        (item, partner, counts[partner], rank + 1)
        for item, counts in partners.items()
        for rank, (_, partner) in enumerate(
            sorted((-n, partner) for partner, n in counts.items())[:3]
        )
    ]
    assert_same_rows(cooccurrence.top_partners(rows, len(ITEMS), 3), expected)


def test_connectivity_edges_preserve_connected_components(spark, rows, partners):
    min_counts = {item: 9 if item % 3 == 0 else 2 for item in ITEMS}
    reference_edges = [
        (src, dst)
        for src in ITEMS
        for dst, n in partners.get(src, {}).items()
        if n >= max(7, min_counts[src], min_counts[dst])
    ]
    min_counts_df = spark.createDataFrame(
        list(min_counts.items()), "item BIGINT, floor BIGINT"
    )
    edges = cooccurrence.build_connectivity_edges(
        rows, len(ITEMS), 7, min_counts_df
    ).collect()
    assert len(reference_components(reference_edges)) > 1
    assert reference_components(edges) == reference_components(reference_edges)


def test_connectivity_edges_stay_sparse_for_large_repeated_basket(spark):
    large_basket_df = spark.createDataFrame([(list(range(6000)), 3)], SCHEMA)
    edges_df = cooccurrence.build_connectivity_edges(
        large_basket_df,
        6000,
        3,
        spark.createDataFrame([(0, 4)], "item BIGINT, floor BIGINT"),
    )
    assert edges_df.count() < 30 * 6000
    assert_same_rows(
        graph.connected_components(edges_df, "item", "partner"),
        [(item, 1) for item in range(1, 6000)],
    )


def test_partner_counts(rows, partners):
    expected = [(item, len(counts)) for item, counts in partners.items()]
    assert_same_rows(cooccurrence.count_partners(rows, len(ITEMS)), expected)


def test_top_partners_does_not_truncate_large_basket(spark):
    baskets_df = spark.createDataFrame(
        [(list(range(6000)), 1), ([5998, 5999], 1)], SCHEMA
    )
    top_partner_counts_df = (
        cooccurrence.top_partners(baskets_df, 6000, 1)
        .groupBy("partner", "together")
        .count()
    )
    assert_same_rows(
        top_partner_counts_df, [(0, 1, 5997), (1, 1, 1), (5998, 2, 1), (5999, 2, 1)]
    )


def test_block_count_scales_with_pair_count_not_item_count(spark):
    small_baskets_df = spark.range(2000).select(
        sequence(col("id") * 3, col("id") * 3 + 2).alias("items")
    )
    large_basket_df = spark.range(1).select(
        sequence(lit(1), lit(50_000)).alias("items")
    )
    assert (
        cooccurrence._choose_block_count(
            small_baskets_df, None, n_items=10**7, n_tasks=4
        )
        == 4
    )
    assert (
        cooccurrence._choose_block_count(
            large_basket_df, None, n_items=10**7, n_tasks=4
        )
        == 71
    )


def test_basket_pagerank_matches_pairwise_pagerank(rows, partners):
    scores = dict.fromkeys(partners, 1 / len(partners))
    for _ in range(3):
        contributions = {
            item: scores[item] / counts.total() for item, counts in partners.items()
        }
        scores = {
            item: 0.15 / len(partners)
            + 0.85 * sum(contributions[partner] * n for partner, n in counts.items())
            for item, counts in partners.items()
        }
    assert_same_rows(
        graph.basket_pagerank(rows, iterations=3, damping=0.85), scores.items()
    )


def test_connected_components_of_chains_stars_and_cycles(spark, at_any_size):
    shuffled_nodes = random.Random(10).sample(range(100, 160), 60)
    subgraphs = [
        list(pairwise(range(40))),
        list(pairwise(shuffled_nodes)),
        [(299, leaf) for leaf in range(200, 250)],
        [(-1, 301), (301, 302), (302, -1), (301, -1), (302, 302)],
    ]
    edges_df = spark.createDataFrame(
        [edge for subgraph in subgraphs for edge in subgraph], "a BIGINT, b BIGINT"
    )
    components = [
        {node for edge in subgraph for node in edge} for subgraph in subgraphs
    ]
    expected = [
        (node, min(component)) for component in components for node in component
    ]
    assert_same_rows(graph.connected_components(edges_df, "a", "b"), expected)


def test_empty_graph_has_no_components(spark):
    assert (
        graph.connected_components(
            spark.range(0).select("id", col("id").alias("b")), "id", "b"
        ).count()
        == 0
    )
