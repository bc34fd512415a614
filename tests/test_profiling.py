"""Tests for quantiles, histograms, summary statistics and rankings."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, assert_within_rank_error
from tillscope.operators.histograms import compute_bin_edges, histogram, scatter_density
from tillscope.operators.quantiles import exact_quantiles, quantile_cuts
from tillscope.operators.ranking import top_k_groups
from tillscope.operators.statistics import (
    correlations,
    describe_string_columns,
    describe_numeric_columns,
)

NAN = float("nan")


def make_numeric_df(spark, values):
    return spark.createDataFrame(
        [(None if value is None else float(value),) for value in values], "x DOUBLE"
    )


def test_exact_quantiles_match_nearest_rank_method(spark, at_any_size):
    rng = random.Random(5)
    groups = {
        "ties": [rng.choice([1, 1, 1, 2, 9]) for _ in range(90)],
        None: list(range(100)),
        "one": [4],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [("blank", None)]
    probabilities = [0.0, 0.07, 0.2, 0.55, 0.8, 1.0]

    def compute_quantile(values, probability):
        return float(
            sorted(values)[
                max(math.ceil(Fraction(str(probability)) * len(values)), 1) - 1
            ]
        )

    expected = [
        (group, "x", len(values), [compute_quantile(values, p) for p in probabilities])
        for group, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(
            spark.createDataFrame(rows, "g STRING, x INT"), ["x"], probabilities, ["g"]
        ),
        expected,
    )


def test_approximate_quantiles_are_within_rank_error(spark):
    df = spark.range(100_000, numPartitions=7).select(
        (col("id") * col("id") % 10_007).alias("x")
    )
    values = [i * i % 10_007 for i in range(100_000)]
    for (_, probability), quantile in quantile_cuts(
        df, ["x"], [0.2, 0.5, 0.8], exact=False
    ).items():
        assert_within_rank_error(quantile, values, probability, error=0.002)


@pytest.mark.parametrize(
    "values", [range(16), [3, 3], range(700, 851), [-2.5, 0, 0.1, 7, 1e6]]
)
def test_histogram_matches_numpy(spark, values):
    df = make_numeric_df(spark, [*values, None, NAN, math.inf])
    counts, edges = np.histogram(list(values), bins=15)
    expected = [
        ("x", i + 1, float(edges[i]), float(edges[i + 1]), int(n))
        for i, n in enumerate(counts)
    ]
    assert_same_rows(histogram(df, compute_bin_edges(df, ["x"], 15)), expected)


def test_histogram_bins_are_left_inclusive(spark):
    df = make_numeric_df(spark, [0, 0.3, 0.7, 1])
    non_empty_bins_df = histogram(df, compute_bin_edges(df, ["x"], 10)).where("n > 0")
    assert sorted(row.bin for row in non_empty_bins_df.collect()) == [1, 4, 8, 10]


def test_histogram_is_empty_when_all_values_are_missing(spark):
    df = make_numeric_df(spark, [None, NAN])
    assert histogram(df, compute_bin_edges(df, ["x"], 15)).count() == 0


def test_scatter_density_excludes_points_with_null_coordinates(spark):
    points_df = spark.createDataFrame(
        [(0, 0), (1, 0), (10, 4), (10, None), (5, 2)], "x INT, y INT"
    )
    assert_same_rows(
        scatter_density(
            points_df, "x", "y", compute_bin_edges(points_df, ["x", "y"], 2)
        ),
        [(1, 1, 2), (2, 2, 2)],
    )


def test_summary_statistics_ignore_null_and_nan(spark):
    rows = [(1.0, 5, "b"), (3.0, None, ""), (NAN, None, None), (None, None, "b")]
    df = spark.createDataFrame(rows, "x DOUBLE, y INT, z STRING")
    expected = [("x", 2, 2.0, math.sqrt(2), 1.0, 3.0), ("y", 1, 5.0, None, 5.0, 5.0)]
    assert_same_rows(describe_numeric_columns(df, ["x", "y"]), expected)
    assert_same_rows(describe_string_columns(df, ["z"]), [("z", 3, 2, "", "b")])


def test_correlation_is_null_when_undefined(spark):
    df = spark.createDataFrame(
        [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1), (4.0, 7.0), (5.0, NAN)],
        "x DOUBLE, y DOUBLE",
    )
    population_filters = {
        "all": lit(True),
        "flat": col("x") < 4,
        "nobody": col("x") < 0,
    }
    pearson = float(np.corrcoef([1, 2, 3, 4], [0.1, 0.1, 0.1, 7])[0, 1])
    expected = [
        ("all", "x", "y", 4, pearson),
        ("flat", "x", "y", 3, None),
        ("nobody", "x", "y", 0, None),
    ]
    assert_same_rows(correlations(df, ["x", "y"], population_filters), expected)


def test_top_k_groups_breaks_ties_by_key_with_nulls_first(spark):
    df = spark.createDataFrame(
        [("z",), ("z",), ("b",), (None,), ("",), ("a",)], "key STRING"
    )
    assert_same_rows(
        top_k_groups(df, "key", 4), [(1, "z", 2), (2, None, 1), (3, "", 1), (4, "a", 1)]
    )
