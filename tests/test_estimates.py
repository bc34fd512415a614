"""Tests for approximate aggregates, sampled labels and previews against exact results."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, when

from tests.support import assert_same_rows, assert_within_rank_error, run_sql
from tillscope.analyses import estimates
from tillscope.analyses.associations import compute_rule_significance
from tillscope.defaults import RuleThresholds
from tillscope.operators.itemsets import frequent_itemsets
from tillscope.plans import patterns, purchases, sales, users
from tillscope.plans.index import load_expected_sql


@pytest.fixture(params=["sample_shop", "awkward_shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(query_name, data_dir):
    return run_sql(load_expected_sql(query_name), data_dir).df()


def test_approx_segment_is_consistent_with_its_thresholds(spark, data_dir):
    candidates = exact("segment_candidates", data_dir)
    segment = users.high_value_users_approx(spark, data_dir).collect()
    [(min_income, min_credit, max_days)] = {row[-3:] for row in segment}
    for column, threshold, quantile in (
        ("income", min_income, 0.8),
        ("credit_score", min_credit, 0.8),
        ("reg_days", max_days, 0.2),
    ):
        assert_within_rank_error(
            threshold, candidates[column].dropna().tolist(), quantile
        )
    assert (
        len(segment)
        == (
            (candidates.income >= min_income)
            & (candidates.credit_score >= min_credit)
            & (candidates.reg_days <= max_days)
        ).sum()
    )


def test_user_attribute_deciles_are_within_rank_error(spark, data_dir):
    candidates = exact("segment_candidates", data_dir)
    deciles = users.approx_quantile_cuts(spark, data_dir).collect()
    assert len(deciles) == 27
    for column, percentile, n, estimate in deciles:
        assert n == candidates[column].count()
        assert_within_rank_error(
            estimate, candidates[column].dropna().tolist(), percentile / 100
        )


def test_price_percentiles_are_within_rank_error(spark, data_dir):
    prices = (
        exact("purchase_lines", data_dir)
        .dropna(subset=["price"])
        .groupby("main_category")
        .price.agg(list)
    )
    percentiles = sales.approx_price_quantiles(spark, data_dir).collect()
    assert len(percentiles) == 4 * len(prices)
    for category, percentile, n, estimate in percentiles:
        assert n == len(prices[category])
        assert_within_rank_error(estimate, prices[category], percentile / 100)


def test_approx_distinct_buyers_are_within_tolerance(spark, data_dir):
    query = f"""
        SELECT main_category, date_trunc('month', purchase_date)::DATE AS month, count(*), count(DISTINCT id)
        FROM ({load_expected_sql("purchase_lines")}) WHERE id IS NOT NULL AND purchase_date IS NOT NULL
        GROUP BY main_category, ROLLUP (month)"""
    expected = {row[:3]: row[3] for row in run_sql(query, data_dir).fetchall()}
    estimated = {
        row[:3]: row[3]
        for row in sales.approx_distinct_buyers(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(expected, rel=0.05, abs=2)


def test_high_cardinality_buyer_estimate_ignores_duplicates_and_partitioning(spark):
    buyers = spark.range(200_000, numPartitions=1)
    lines = buyers.selectExpr(
        "id", "'a' AS main_category", "DATE'2024-01-01' AS purchase_date"
    )
    baseline_df = estimates.estimate_distinct_buyers(lines).drop("n_lines")
    assert baseline_df.first().buyers == pytest.approx(200_000, rel=0.03)
    assert_same_rows(
        estimates.estimate_distinct_buyers(lines.union(lines).repartition(3)).drop(
            "n_lines"
        ),
        baseline_df,
    )


def test_finds_best_sellers_when_products_exceed_sketch_capacity(spark):
    bucket = col("id") % 1000
    item = (
        when(bucket < 300, -1)
        .when(bucket < 305, -2)
        .when(bucket < 308, -3)
        .otherwise(col("id"))
    )
    purchases_df = spark.range(500_000, numPartitions=6).select(
        array(item, lit(None)).alias("item_ids")
    )
    best_sellers = estimates.estimate_best_sellers(purchases_df).collect()
    assert {row.product_id: row.n_bought for row in best_sellers} == pytest.approx(
        {-1: 150_000, -2: 2500}, abs=500
    )
    assert {row.total_items for row in best_sellers} == {500_000}


def test_approx_itemset_support_is_within_tolerance(spark, awkward_shop):
    baskets = patterns.user_baskets(spark, awkward_shop).withColumnRenamed(
        "categories", "items"
    )
    expected = {
        ",".join(items): freq / total
        for items, freq, total in frequent_itemsets(baskets, 0.015).collect()
    }
    estimated = {
        row.itemset: row.support
        for row in patterns.approx_frequent_itemsets(spark, awkward_shop).collect()
    }
    assert {
        itemset for itemset, support in expected.items() if support >= 0.025
    } <= estimated.keys()
    assert estimated == pytest.approx(
        {itemset: expected[itemset] for itemset in estimated}, abs=0.005
    )


def test_item_in_every_basket_yields_no_significant_rules(spark):
    baskets = spark.createDataFrame(
        [(["a", "b"],)] * 30 + [(["a"],)] * 19, "items ARRAY<STRING>"
    )
    rules = compute_rule_significance(
        baskets, RuleThresholds(support=0.1, confidence=0.1)
    )
    assert_same_rows(rules.select("z_score", "significant"), [(None, False)] * 2)


def test_sampled_labels_replace_originals_with_expected_distribution(
    spark, sample_shop
):
    label_columns = ["payment_method", "purchase_status"]
    sampled_df = purchases.purchase_lines_drawn_labels(spark, sample_shop)
    assert_same_rows(
        sampled_df.drop(*label_columns),
        purchases.purchase_lines(spark, sample_shop).drop(*label_columns),
    )
    items = (
        sampled_df.select("purchase_id", "item_pos", *label_columns)
        .distinct()
        .collect()
    )
    assert len(items) == len({item[:2] for item in items})
    counts = Counter(item[2:] for item in items)
    assert len(counts) == 15
    for (_, status), count in counts.items():
        probability = 0.2 * (0.8 if status == "未退款" else 0.1)
        assert abs(count - len(items) * probability) < 5 * math.sqrt(
            len(items) * probability * (1 - probability)
        )


def test_preview_returns_ten_existing_purchase_lines(spark, awkward_shop):
    preview = Counter(purchases.preview_lines(spark, awkward_shop).collect())
    assert preview.total() == 10 and preview <= Counter(
        purchases.purchase_lines(spark, awkward_shop).collect()
    )
