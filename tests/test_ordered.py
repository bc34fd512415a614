"""Tests for ordered operators against built-in window functions, on skewed data with many duplicates."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    lag,
    lit,
    row_number,
    spark_partition_id,
)

from tests.support import assert_same_rows
from tillscope.operators.ordered import (
    with_previous,
    with_row_number,
    with_running_total,
)


@pytest.fixture
def rows(spark):
    rng = random.Random(4)
    keys = ["hot"] * 4 + [None, None, *"abcdef"]
    key_pairs = [
        (rng.choice(keys), rng.choice([None, *range(60)])) for _ in range(200)
    ] + [("hot", 7)] * 100
    key_pairs += [("rare", 1), ("rare", 2), ("single", None)]
    records = [
        (key, sort_key, None if sort_key == 9 else (sort_key or 0) % 5)
        for key, sort_key in key_pairs
    ]
    return spark.createDataFrame(records, "key STRING, at INT, value INT")


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals(rows, at_any_size, by):
    amount = coalesce("value", lit(0))
    partition_window = Window.partitionBy(*by)
    cumulative_window = partition_window.orderBy("at", "key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expected_df = rows.select(
        "*", F.sum(amount).over(cumulative_window), F.sum(amount).over(partition_window)
    )
    assert_same_rows(with_running_total(rows, by, ["at", "key"], amount), expected_df)


def test_row_numbers(rows, at_any_size):
    expected_df = rows.select(
        "*", row_number().over(Window.partitionBy("key").orderBy("at"))
    )
    assert_same_rows(with_row_number(rows, ["key"], ["at"], "number"), expected_df)


def test_previous_values(rows, at_any_size):
    expected_df = rows.select(
        "*", lag("value").over(Window.partitionBy("key").orderBy("at"))
    )
    assert_same_rows(
        with_previous(rows, ["key"], ["at"], "value", "previous"), expected_df
    )


def test_hot_key_duplicates_are_distributed_across_partitions(spark, as_if_huge):
    duplicates_df = spark.range(8000).select(
        lit("hot").alias("key"), lit(1).alias("at")
    )
    numbered_df = with_row_number(duplicates_df, ["key"], ["at"], "number")
    partition_counts = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count_distinct("number"))
        .collect()
    )
    assert sum(row[1] for row in partition_counts) == 8000
    assert max(row[1] for row in partition_counts) <= 4000
