"""Tests for line-level deduplication against brute-force and SQL reference implementations."""

from collections import defaultdict

from tests.llm.support import (
    assert_columns_preserved,
    assert_matches_sql,
    make_edge_case_rows,
    make_documents_df,
)
from tests.support import assert_same_rows
from tillscope.llm import queries, sql
from tillscope.llm.line_dedup import drop_common_lines

COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def brute_force_line_dedup(rows, min_documents):
    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[line.encode().strip().lower()].add((doc_id, text or ""))
    common_lines = {
        key for key, docs in docs_by_line.items() if key and len(docs) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if line.encode().strip().lower() not in common_lines
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_drops_lines_by_distinct_document_count_and_preserves_order(spark):
    rows = [
        (1, "first\nHome\n\nsecond\n home\t\nÉté\n"),
        (2, "HOME\r"),
        (3, "own\nown\nown\nhome\n\nété\npair"),
        (4, "\nété\npair"),
        (4, "\nété\npair"),
    ]
    expected = [
        (1, "first\n\nsecond\nÉté\n", 7, 2),
        (2, "", 1, 1),
        (3, "own\nown\nown\n\nété\npair", 7, 1),
        *[(4, "\nété\npair", 3, 0)] * 2,
    ]
    assert_same_rows(
        drop_common_lines(make_documents_df(spark, rows), min_documents=3).select(
            COLUMNS
        ),
        expected,
    )


def test_edge_case_rows_and_hot_key_match_brute_force(spark, at_any_size):
    rows = make_edge_case_rows() + [
        (100 + i, f"Menu\nline {i % 150}\nown {i}\nmenu ") for i in range(200)
    ]
    rows.append((99, "menu\nkept\n" * 20_000))
    result = drop_common_lines(make_documents_df(spark, rows), min_documents=2)
    assert_same_rows(result.select(COLUMNS), brute_force_line_dedup(rows, 2))
    assert_columns_preserved(result)


def test_can_keep_short_lines_and_omit_count_columns(spark):
    docs = make_documents_df(spark, [(i, " é \nlong line") for i in range(10)])
    result = drop_common_lines(docs, min_length=2, with_counts=False)
    assert result.columns == docs.columns
    assert {row.text for row in result.collect()} == {" é "}


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_sql(spark, sample_corpus):
    assert_matches_sql(
        queries.deduplicated_lines(spark, sample_corpus),
        sql.DEDUPLICATED_LINES,
        sample_corpus,
    )
