"""Tests for frequent itemsets and association rules against brute force and MLlib's FP-growth."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.functions import array, array_compact, col, sort_array, when

from tests.support import assert_same_rows, get_executed_plan
from tillscope.operators import itemsets


def make_baskets_df(spark, baskets):
    return spark.createDataFrame(
        [(sorted(basket),) for basket in baskets], "items ARRAY<STRING>"
    )


def make_random_baskets(seed, n):
    rng = random.Random(seed)
    return [
        sorted(set(rng.choices("abcdefg", [9, 7, 5, 3, 2, 1, 1], k=rng.randint(1, 5))))
        for _ in range(n)
    ]


def brute_force_itemsets(baskets, min_support):
    subsets = (
        subset
        for basket in baskets
        for size in range(len(basket))
        for subset in combinations(basket, size + 1)
    )
    return {
        subset: freq
        for subset, freq in Counter(subsets).items()
        if freq / len(baskets) >= min_support
    }


def test_build_baskets_deduplicates_items_and_keeps_null_keys(spark):
    pairs = [(1, "b"), (1, "a"), (1, "b"), (1, None), (2, None), (None, "")]
    df = spark.createDataFrame(pairs, "id INT, item STRING")
    assert_same_rows(
        itemsets.build_baskets(df, ["id"], "item"), [(1, ["a", "b"]), (None, [""])]
    )


@pytest.mark.parametrize("n_items", [130, 300])
def test_pruned_baskets_use_collect_list_only_for_high_cardinality(spark, n_items):
    names = [f"item{number:03}" for number in range(n_items)]
    pairs = [
        (key, name) for key, step in enumerate([1, 3, 7]) for name in 2 * names[::step]
    ]
    baskets = itemsets.build_pruned_baskets(
        spark.createDataFrame(pairs, "id INT, item STRING"), ["id"], "item", 0.5
    )
    assert_same_rows(
        baskets,
        [(0, sorted({*names[::3], *names[::7]})), (1, names[::3]), (2, names[::7])],
    )
    assert ("collect_list" in get_executed_plan(baskets)) == (n_items == 300)


def test_itemsets_containing_excluded_pairs_are_pruned(spark, as_if_huge):
    baskets = make_random_baskets(3, 200)
    excluded_pairs = [("a", "b"), ("d", "c")]
    itemsets_df = itemsets.frequent_itemsets(
        make_baskets_df(spark, baskets),
        0.02,
        apart=spark.createDataFrame(excluded_pairs),
    )
    frequent = brute_force_itemsets(baskets, 0.02).items()
    assert_same_rows(
        itemsets_df,
        [
            (list(s), n, 200)
            for s, n in frequent
            if not any({*pair} <= {*s} for pair in excluded_pairs)
        ],
    )


def test_pruning_drops_infrequent_items_but_preserves_basket_count(spark):
    pairs = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, "b"),
        (4, None),
        *((None, f"junk{number}") for number in range(50)),
    ]
    baskets = itemsets.build_pruned_baskets(
        spark.createDataFrame(pairs, "id INT, item STRING"), ["id"], "item", 0.5
    )
    assert_same_rows(baskets, [(1, ["a"]), (2, ["a"]), (3, []), (None, [])])
    assert_same_rows(itemsets.frequent_itemsets(baskets, 0.5), [(["a"], 2, 4)])


def test_support_is_computed_per_group(spark, at_any_size):
    groups = {
        1: make_random_baskets(1, 100),
        2: make_random_baskets(2, 20),
        None: [["z"]],
    }
    baskets = spark.createDataFrame(
        [(g, b) for g, group_baskets in groups.items() for b in group_baskets],
        "g INT, items ARRAY<STRING>",
    )
    expected = [
        (g, list(items), freq, len(group_baskets))
        for g, group_baskets in groups.items()
        for items, freq in brute_force_itemsets(group_baskets, 0.07).items()
    ]
    assert_same_rows(itemsets.frequent_itemsets(baskets, 0.07, ["g"]), expected)


def test_min_support_is_inclusive(spark, at_any_size):
    itemsets_df = itemsets.frequent_itemsets(
        make_baskets_df(spark, ["a"] * 7 + ["b"] * 6 + ["c"] * 87), 0.07
    )
    assert_same_rows(itemsets_df, [(["a"], 7, 100), (["c"], 87, 100)])


def test_large_basket_does_not_cause_combinatorial_explosion(spark):
    baskets = [["a", "b"]] * 9 + [["a", *(f"rare{number}" for number in range(3000))]]
    itemsets_df = itemsets.frequent_itemsets(make_baskets_df(spark, baskets), 0.5)
    assert_same_rows(
        itemsets_df, [(["a"], 10, 10), (["b"], 9, 10), (["a", "b"], 9, 10)]
    )


def test_rules_match_hand_computed_values(spark):
    itemsets_df = itemsets.frequent_itemsets(
        make_baskets_df(spark, ["AB", "ABC", "AC", "B", "AB"]), 0.4
    )
    rules = itemsets.association_rules(itemsets_df, 0.5)
    rules_with_c = [(["A"], "C", 0.4, 0.5, 1.25), (["C"], "A", 0.4, 1.0, 1.25)]
    assert_same_rows(
        rules,
        [
            (["A"], "B", 0.6, 0.75, 0.9375),
            (["B"], "A", 0.6, 0.75, 0.9375),
            *rules_with_c,
        ],
    )
    assert_same_rows(itemsets.filter_rules_by_item(rules, "C"), rules_with_c)


def test_rules_match_mllib(spark, at_any_size):
    baskets = make_baskets_df(spark, make_random_baskets(3, 128))
    model = FPGrowth(minSupport=1 / 32, minConfidence=0.5).fit(baskets)
    rule_columns = sort_array("antecedent"), col("consequent")[0]
    expected = model.associationRules.select(
        *rule_columns, "support", "confidence", "lift"
    )
    assert_same_rows(
        itemsets.association_rules(itemsets.frequent_itemsets(baskets, 1 / 32), 0.5),
        expected,
    )


def test_maximal_itemsets_have_no_frequent_superset(spark):
    baskets = make_random_baskets(4, 100)
    frequent = brute_force_itemsets(baskets, 0.05)
    expected = [
        (list(a), freq, 100)
        for a, freq in frequent.items()
        if not any(set(a) < set(b) for b in frequent)
    ]
    assert_same_rows(
        itemsets.maximal_itemsets(
            itemsets.frequent_itemsets(make_baskets_df(spark, baskets), 0.05)
        ),
        expected,
    )


def test_sampled_itemsets_estimate_support_deterministically(spark):
    divisors = array_compact(
        array(*(when(col("id") % divisor == 0, divisor) for divisor in (1, 2, 3, 50)))
    )

    def collect_sampled_itemsets(n_partitions):
        baskets = spark.range(60_000, numPartitions=n_partitions).withColumn(
            "items", divisors
        )
        return sorted(
            itemsets.sampled_itemsets(
                baskets, "id", min_support=0.1, error=0.05, seed=1
            ).collect()
        )

    result = collect_sampled_itemsets(3)
    assert result == collect_sampled_itemsets(5)
    assert len(result) == 7
    for items, freq, total in result:
        assert total < 6000
        assert freq / total == pytest.approx(
            (1 / 2 if 2 in items else 1) * (1 / 3 if 3 in items else 1), abs=0.05
        )


@pytest.mark.parametrize("min_support", [0, -0.1, 1.1])
def test_rejects_invalid_min_support(spark, min_support):
    with pytest.raises(ValueError, match="min_support"):
        itemsets.frequent_itemsets(make_baskets_df(spark, ["a"]), min_support)
