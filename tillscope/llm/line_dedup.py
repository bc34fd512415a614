"""Remove boilerplate lines shared by many documents, such as menus and notices, using only built-in Spark functions.

Lines are normalised and hashed once, and only their hashes and positions are materialized and counted. The
positions to drop are then joined back to each document, so the text of exploded lines is never shuffled.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from tillscope.functions.columns import named
from tillscope.llm.columns import ASCII_WHITE_SPACE, text_or_empty
from tillscope.operators.joins import skew_join
from tillscope.workspace import materialize_columns

_DOCUMENT_KEY = ["id_hash", "text_hash"]
# Use two hashes: at a trillion lines, a single 64-bit hash would make a few rare lines collide with common ones.
_LINE_KEY = ["line_hash", "second_hash"]


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    with_counts: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove common lines from ``docs``. ``with_counts`` adds ``n_lines`` (the original count) and ``n_dropped``.

    Texts are split on line feeds; a null or empty text counts as one empty line. Lines are normalised by
    trimming ASCII whitespace and lowercasing A to Z. If a normalised line has at least ``min_length`` code
    points and appears in at least ``min_documents`` documents, every occurrence is removed.

    All rows are returned, even if their text ends up empty. Documents are identified by their nullable id and
    their text, so duplicate rows count once. Other columns pass through unless the count columns overwrite them.
    """
    text = text_or_empty(text_column)
    key_columns = [
        xxhash64(named(id_column)).alias("id_hash"),
        xxhash64(text).alias("text_hash"),
    ]
    lines = materialize_columns(
        _hash_lines(docs.select(*key_columns, text.alias("text")), min_length)
    )
    common_lines = (
        lines.groupBy(_LINE_KEY)
        .agg(count_distinct(*_DOCUMENT_KEY).alias("n_documents"), count("*").alias("n"))
        .where(col("n_documents") >= min_documents)
        .drop("n_documents")
    )
    dropped_positions = (
        skew_join(lines, common_lines, _LINE_KEY, "n")
        .groupBy(_DOCUMENT_KEY)
        .agg(collect_set("position").alias("dropped"))
    )
    rows = docs.select(*key_columns, struct("*").alias("row")).join(
        dropped_positions, _DOCUMENT_KEY, "left"
    )
    rows = rows.withColumns(
        {
            "lines": split(coalesce(col("row")[text_column], lit("")), "\n"),
            "dropped": coalesce("dropped", array()),
        }
    )
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    columns = {name: col("row")[name] for name in docs.columns}
    columns[text_column] = array_join(
        transform(retained_positions, lambda position: col("lines")[position]), "\n"
    )
    if with_counts:
        columns |= {
            "n_lines": size("lines").cast("bigint"),
            "n_dropped": size("dropped").cast("bigint"),
        }
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def _hash_lines(df: DataFrame, min_length: int) -> DataFrame:
    """Return the document key, ``position`` and 128-bit hash of each normalised line that meets ``min_length``."""
    return (
        df.select(
            *_DOCUMENT_KEY, posexplode(split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", btrim("line", lit(ASCII_WHITE_SPACE)))
        .where(length("line") >= min_length)
        .withColumn("key", translate("line", ascii_uppercase, ascii_lowercase))
        .withColumns(
            {"line_hash": xxhash64("key"), "second_hash": xxhash64(lit(1), "key")}
        )
        .select(*_DOCUMENT_KEY, "position", *_LINE_KEY)
    )
