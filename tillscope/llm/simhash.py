"""Near-duplicate detection with SimHash (Charikar, 2002), grouping texts by fingerprint Hamming distance.

Texts are read once. Documents with the same fingerprint are collapsed into one node before the search, so
duplicates add no search cost. :mod:`tillscope.llm.pigeonring` finds the edges between the nodes.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lower,
    lpad,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from tillscope.functions.columns import named
from tillscope.llm.columns import id_sort_key, text_or_empty
from tillscope.llm.pigeonring import find_hamming_edges
from tillscope.llm.tasks import split_passages
from tillscope.operators.graph import connected_components
from tillscope.operators.joins import skew_join
from tillscope.workspace import materialize

HASH_SEED = 42


def simhash(text: Column, shingle_size: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text``. A bit is set if it is set in more than half of the shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Each window of ``shingle_size`` words is joined
    with spaces and hashed with XXH64. A shorter text forms a single shingle; null or blank text returns 0.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _compute_fingerprint(text.as_py() or b"", shingle_size)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.frombuffer(fingerprints, ">i8").astype(np.int64))

    return compute_fingerprints(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, hex ``fingerprint`` and ``component_id``, the minimum id in its group.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and groups are the connected components.
    Null and blank texts have fingerprint 0, which is matched like any other. ``component_id`` is null only if all
    ids in the group are null. Duplicate rows are preserved, other columns are not read, and empty input gives an
    empty result.
    """
    return _assign_representatives(
        docs, shingle_size, max_distance, id_column, text_column
    ).select(
        col("document.id").alias(id_column),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row with the minimum id from each of the :func:`near_duplicate_groups`, preserving all columns."""
    assignments = _assign_representatives(
        docs, shingle_size, max_distance, id_column, text_column
    )
    representatives = assignments.where("document = leader").select("document")
    keyed_docs = docs.select(
        _document_key(id_column, text_column), struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    return (
        keyed_docs.join(representatives, "document", "left_semi")
        .withColumn("copy", row_number)
        .where("copy = 1")
        .select("row.*")
    )


def _document_key(id_column: str, text_column: str) -> Column:
    """Build a sort key that includes a text hash to distinguish documents with duplicate or null ids."""
    return struct(
        *id_sort_key(named(id_column)),
        xxhash64(text_or_empty(text_column)).alias("text_hash")
    ).alias("document")


def _assign_representatives(
    docs: DataFrame,
    shingle_size: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``document, fingerprint, leader`` per row, where ``leader`` is the group's minimum document key."""
    fingerprint = simhash(text_or_empty(text_column), shingle_size).alias("fingerprint")
    hashed_docs = materialize(
        docs.select(_document_key(id_column, text_column), fingerprint)
    )
    nodes = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("document").alias("first"), count("*").alias("copies")
        )
    )
    components = connected_components(
        find_hamming_edges(nodes, max_distance), "left", "right"
    )
    # Most documents are singletons, so filter them out before the remaining steps.
    duplicate_nodes = materialize(
        nodes.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .where("component IS NOT NULL OR copies > 1")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = duplicate_nodes.groupBy("component").agg(
        F.min("first").alias("leader"), count("*").alias("n_nodes")
    )
    assignments = skew_join(
        duplicate_nodes, representatives, ["component"], "n_nodes"
    ).select("fingerprint", "leader", "copies")
    hashed_docs = skew_join(hashed_docs, assignments, ["fingerprint"], "copies", "left")
    return hashed_docs.withColumn("leader", coalesce("leader", "document"))


def _compute_fingerprint(text: bytes, shingle_size: int) -> bytes:
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for passage in split_passages(text):
        words += passage.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(shingle_size)), strict=False),
        )
        hashes = np.frombuffer(
            b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED))), np.uint8
        )
        bits = np.unpackbits(hashes).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        n_shingles += len(bits)
        words = words[len(bits) :]
    if n_shingles == 0 and words:
        return xxh64_digest(b" ".join(words), HASH_SEED)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()
