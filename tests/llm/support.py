"""Helpers for the corpus tests. All text is synthetic."""

import os
import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "key",
    "content",
    "position",
    "document",
    "fingerprint",
    "lines",
    "n",
    "size",
    "label",
    "a.b",
)

SYLLABLES = "ba de ki lo mu na pe ri so tu wé zü".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic text from synthetic words, with several sentences per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return (
        "".join(
            word + rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 3, 1])[0]
            for word in words
        ).strip()
        + "."
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` rows with nulls, blanks, duplicates, special characters and one very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (None, generate_text(1, 30)),
        (None, None),
        (4, generate_text(2, 30)),
        (4, generate_text(2, 30)),
        (4, generate_text(3, 30)),
        (-5, "One"),
        (6, "Two  WORDS\n"),
        (7, " ÉTÉ été ▁ ﬁ 🙂 \x00 漢字　it's <|endoftext|> \r\n\n"),
        (2**62, generate_text(4, 40_000)),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame with extra columns whose names collide with the operators' internal ones."""
    docs = spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING")
    return docs.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(result: DataFrame) -> None:
    """Assert that the conflicting columns added by :func:`make_documents_df` are unchanged."""
    assert result.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    ).distinct().collect() == [("mine",) * len(CONFLICTING_COLUMNS)]


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` matches a DuckDB ``query`` over the corpus tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(os.path.join(data_dir, f"{name}.parquet")).create_view(
            name
        )
    expected = connection.sql(query)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
