"""Tests comparing sequential pattern mining against brute force and MLlib's PrefixSpan."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import product
from unittest import mock

import pytest
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, flatten, spark_partition_id

from tests.support import assert_same_rows, get_executed_plan
from tillscope.operators import sequences
from tillscope.operators.timelines import prune_steps


def make_histories_df(spark, histories):
    """Create a DataFrame of histories with one item per step."""
    return spark.createDataFrame(
        [([[item] for item in items],) for items in histories],
        "steps ARRAY<ARRAY<STRING>>",
    )


def enumerate_subsequences(items, max_items):
    """Return all distinct non-empty subsequences of ``items`` up to length ``max_items``."""

    def is_subsequence(pattern):
        remaining = iter(items)
        return all(item in remaining for item in pattern)

    return {
        p
        for size in range(max_items)
        for p in product(set(items), repeat=size + 1)
        if is_subsequence(p)
    }


def count_frequent_patterns(pattern_sets, min_support):
    """Return ``items, freq, total`` rows for patterns meeting ``min_support``, given one pattern set per history."""
    counts = Counter(pattern for patterns in pattern_sets for pattern in patterns)
    return [
        (list(p), freq, len(pattern_sets))
        for p, freq in counts.items()
        if freq / len(pattern_sets) >= min_support
    ]


@pytest.fixture
def days():
    """Generate daily itemsets for 32 keys; the null key has purchases on most days."""
    rng = random.Random(6)
    return {
        key: {
            rng.randrange(60): set(rng.choices("abcd", [5, 3, 2, 1], k=2))
            for _ in range(rng.randint(1, 6) if key else 90)
        }
        for key in [None, *range(1, 32)]
    }


@pytest.fixture
def events(spark, days):
    start = date(1969, 12, 1)
    rows = [
        (key, start + timedelta(day), item)
        for key in days
        for day in days[key]
        for item in days[key][day]
    ]
    edge_case_rows = [*rows[:20], (99, None, "a"), (98, start, None)]
    return spark.createDataFrame(
        rows + edge_case_rows, "key INT, day DATE, item STRING"
    )


def test_prune_steps_preserves_patterns(spark):
    rng = random.Random(7)
    histories = [
        rng.choices("abcd", [50, 20, 5, 1], k=rng.randint(1, 400)) for _ in range(60)
    ]
    histories += [list("a" * 300 + "b"), list("ab" * 200 + "cab"), []]
    df = make_histories_df(spark, histories)
    for history, pruned in df.select(
        flatten("steps"), flatten(prune_steps(df.steps, 3))
    ).collect():
        assert enumerate_subsequences(pruned, 3) == enumerate_subsequences(history, 3)
        assert len(pruned) < math.comb(4 + 3, 3)


def test_long_histories_are_mined_without_losing_patterns(spark, at_any_size):
    rng = random.Random(8)
    histories = {key: rng.choices("abc", k=rng.randint(1, 7)) for key in range(14)}
    histories |= {None: list("ab" * 4500 + "zca"), 99: list("b" * 70 + "z" + "a" * 70)}
    rows = [
        (key, i + 1, item)
        for key, items in histories.items()
        for i, item in enumerate(items)
    ]
    steps = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key INT, step BIGINT, item STRING"
    )
    sequences_df = sequences.build_sequences(
        steps, "key", ["step"], "item", max_items=3
    ).checkpoint()
    assert sequences_df.select(F.max(F.size("steps"))).first()[0] < 40
    expected = count_frequent_patterns(
        [enumerate_subsequences(items, 3) for items in histories.values()], 1 / 16
    )
    assert_same_rows(sequences.sequential_patterns(sequences_df, 1 / 16, 3), expected)


def test_short_histories_are_shuffled_once(spark):
    steps = spark.range(100).selectExpr("id % 10 AS key", "id AS step", "'a' AS item")
    plan = get_executed_plan(
        sequences.build_sequences(steps, "key", ["step"], "item", max_items=3)
    )
    assert plan.count("- Exchange") == 1 and "Window" not in plan


def test_long_history_of_duplicates_is_split_across_partitions_and_runs(spark):
    duplicates = spark.range(40_000).selectExpr("1 AS key", "1 AS step")
    runs, max_run_id = sequences._assign_run_ids(duplicates, ["key", "step"], 40_000)
    run_sizes = runs.groupBy(spark_partition_id(), "run").count().collect()
    assert len({partition_id for partition_id, _, _ in run_sizes}) == 4
    assert all(
        run_id <= max_run_id and size <= sequences.FAN_IN
        for _, run_id, size in run_sizes
    )


def test_sequential_rules_match_hand_computed_values(spark):
    patterns = sequences.sequential_patterns(
        make_histories_df(spark, ["ABA", "ACB", "BA", "C"]), 0.5, 5
    )
    assert_same_rows(
        patterns.drop("total"),
        [(["A"], 3), (["B"], 3), (["C"], 2), (["A", "B"], 2), (["B", "A"], 2)],
    )
    expected = [(["A"], "B", 2, 2 / 3, 8 / 9), (["B"], "A", 2, 2 / 3, 8 / 9)]
    assert_same_rows(sequences.sequential_rules(patterns, 0.5), expected)


def test_daily_basket_patterns_match_mllib(spark, days, events, at_any_size):
    histories = [
        ([sorted(history[day]) for day in sorted(history)],)
        for history in days.values()
    ]
    miner = PrefixSpan(minSupport=0.125, maxPatternLength=4)
    patterns = miner.findFrequentSequentialPatterns(
        spark.createDataFrame(histories, "sequence ARRAY<ARRAY<STRING>>")
    )
    expected = [
        ([sorted(step) for step in steps], freq, len(days))
        for steps, freq in patterns.collect()
    ]
    assert_same_rows(
        sequences.basket_patterns(events, "key", "day", "item", 0.125, 4), expected
    )


def test_gap_limited_patterns_consider_all_occurrences(days, events, at_any_size):
    def enumerate_patterns(history):
        matches = all_matches = {
            ((item,), day) for day, items in history.items() for item in items
        }
        for _ in range(3):
            candidates = {
                (pattern, day)
                for pattern, end_day in matches
                for day in range(end_day + 1, end_day + 8)
            }
            matches = {
                ((*pattern, item), day)
                for pattern, day in candidates
                for item in history.get(day, ())
            }
            all_matches = all_matches | matches
        return {pattern for pattern, _ in all_matches}

    expected = count_frequent_patterns(
        [enumerate_patterns(history) for history in days.values()], 1 / 16
    )
    assert_same_rows(
        sequences.gap_limited_patterns(events, "key", "day", "item", 7, 1 / 16, 4),
        expected,
    )


def test_timelines_are_built_once_after_repartitioning(spark, monkeypatch):
    plans = []
    original_materialize = sequences.materialize

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(sequences, "materialize", materialize_spy)
    sequences.sequential_patterns(make_histories_df(spark, ["abc", "cab"]), 0.5, 3)
    _, before_repartition = plans[-1].split("RoundRobinPartitioning")
    assert "Filter" not in before_repartition


def test_daily_histories_deduplicate_events_and_drop_null_days_and_items(spark):
    rows = [
        (1, 5, "b"),
        (1, -3, "b"),
        (1, 5, "a"),
        (1, 5, None),
        (1, None, "c"),
        (None, 0, ""),
        (None, 1, ""),
    ]
    rows += [(2, 7, "a"), (3, None, "a"), (4, 7, None)]
    duplicates = spark.createDataFrame(2 * rows, "key INT, day INT, item STRING")
    events = duplicates.withColumn("day", date_from_unix_date("day"))
    expected = [([-3, 5], [["b"], ["a", "b"]]), ([0, 1], [[""], [""]]), ([7], [["a"]])]
    assert_same_rows(
        sequences._build_daily_histories(events, "key", "day", "item"), expected
    )
    assert_same_rows(
        sequences.basket_patterns(
            events.where("key > 2"), "key", "day", "item", 0.5, 3
        ),
        [],
    )


def test_daily_baskets_use_two_shuffles_with_partial_aggregation_and_full_parallelism(
    events, monkeypatch
):
    checkpoints = []
    original_checkpoint = type(events).checkpoint

    def checkpoint_spy(df):
        result = original_checkpoint(df)
        checkpoints.append((get_executed_plan(df), result.rdd.getNumPartitions()))
        return result

    monkeypatch.setattr(type(events), "checkpoint", checkpoint_spy)
    sequences.basket_patterns(events, "key", "day", "item", 0.5, 1)
    (history_plan, _), (timeline_plan, n_partitions), *_ = checkpoints
    assert (
        history_plan.count("- Exchange") == 2
        and "partial_collect_set" in history_plan
        and "partial_count" in history_plan
    )
    assert "Exchange" not in timeline_plan and n_partitions == 4


def test_histories_differing_only_in_isolated_days_are_merged_preserving_item_counts(
    spark, monkeypatch
):
    histories = {
        1: [(0, "a"), (7, "b"), (15, "c")],
        2: [(-50, "c"), (-30, "a"), (3, "a"), (4, "b"), (4, "b"), (90, "c")],
        None: [(0, "b"), (20, "a"), (21, "b"), (28, None), (29, "c"), (None, "d")],
        3: [(0, "d"), (8, "a")],
        4: [(5, "a"), (5, "d")],
        5: [(1, "d"), (2, "d")],
    }
    rows = [(key, day, item) for key in histories for day, item in histories[key]]
    raw_events = spark.createDataFrame(rows, "key INT, day INT, item STRING")
    events = raw_events.withColumn("day", date_from_unix_date("day"))
    materialize_spy = mock.Mock(wraps=sequences.materialize_measured)
    monkeypatch.setattr(sequences, "materialize_measured", materialize_spy)
    expected_counts = {"a": 5, "b": 3, "c": 3, "d": 3, "ab": 3, "dd": 1}
    expected = [(list(pattern), freq, 6) for pattern, freq in expected_counts.items()]
    assert_same_rows(
        sequences.gap_limited_patterns(events, "key", "day", "item", 7, 0.1, 3),
        expected,
    )
    expected_histories = [
        ([["a"], ["b"], ["c"]], 3),
        ([["a", "d"]], 2),
        ([["d"], ["d"], []], 1),
    ]
    assert_same_rows(
        materialize_spy.call_args.args[0].select("steps", "weight"), expected_histories
    )
    assert_same_rows(
        sequences.gap_limited_patterns(
            events.where("key > 5"), "key", "day", "item", 7, 0.1, 3
        ),
        [],
    )
