"""Tests for exact deduplication against brute-force and SQL reference implementations."""

import hashlib
from collections import defaultdict

from pyspark.sql.functions import col, lit

from tests.llm.support import (
    assert_matches_sql,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows
from tillscope.llm import exact_dedup, queries, sql
from tillscope.llm.exact_dedup import find_exact_duplicates
from tillscope.llm.ranges import sample_ranges


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            doc_id,
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(content).hexdigest(),
        )
        for content, group in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(group))
    ]


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    rows = [(1, "ab"), (3, "a b"), (2, "a\tb"), (None, "a\nb"), (4, "A b"), (5, "a b")]
    result = find_exact_duplicates(make_documents_df(spark, rows)).drop("text_sha256")
    duplicate_group = [
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (None, 2, 4, False),
    ]
    assert_same_rows(result, [*duplicate_group, (4, 4, 1, True), (5, 5, 1, True)])


def test_edge_case_rows_match_brute_force(spark):
    long_text = generate_text(4, 40_000)
    rows = [
        *make_edge_case_rows(),
        (8, long_text + "x"),
        (9, long_text.replace(" ", "  ")),
    ]
    assert_same_rows(
        find_exact_duplicates(make_documents_df(spark, rows)),
        brute_force_exact_dedup(rows),
    )


def test_groups_duplicates_across_range_partitions(spark, settings, at_any_size):
    settings({"spark.sql.shuffle.partitions": "16"})
    templates = [
        lambda i: "hot copy" + " " * (i % 7),
        lambda i: "other copy",
        lambda i: f"the same long opening, then {i}",
    ]
    rows = [(i, templates[i % 3](i)) for i in range(900)]
    assert_same_rows(
        find_exact_duplicates(make_documents_df(spark, rows)),
        brute_force_exact_dedup(rows),
    )


def test_range_key_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_KEY_BYTES", 0)
    rows = [(i, f"text {i % 20}") for i in range(200)]
    assert_same_rows(
        find_exact_duplicates(make_documents_df(spark, rows)),
        brute_force_exact_dedup(rows),
    )


def test_hot_key_is_balanced_across_range_partitions(spark):
    docs = spark.range(6000).select(
        col("id").alias("doc_id"), lit("always the same").alias("text")
    )

    def with_key(df):
        return exact_dedup._normalise_documents(df, "doc_id", "text")

    partition_sizes = (
        with_key(docs)
        .groupBy(sample_ranges(docs, with_key, 10).number(col("key")))
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) == 10 and max(size for _, size in partition_sizes) < 1000
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_sql(spark, sample_corpus):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_corpus),
        sql.EXACT_DUPLICATES,
        sample_corpus,
    )
