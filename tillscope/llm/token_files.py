"""Compact token id storage: frequency ranks encoded with Stream VByte (Lemire, Kurz and Rupp, 2018).

Each id is replaced by its corpus frequency rank, so the most frequent ids get the smallest values. A rank takes
one to four little-endian ``data`` bytes. Its length minus one takes two bits of the separate ``control`` bytes,
four ranks per byte starting at the low bits. Decoding is branchless, using a lookup table on the control bytes.

A token directory contains two Parquet tables, so that Spark can commit them safely on any file system:

- ``ranks``: ``rank, token_id, n`` for every id in the corpus.
- ``shards``: ``doc_id, start, n_tokens, control, data`` for every document, sorted by ascending id within
  and across files. ``start`` is the total token count of all preceding documents.
"""

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, length, xxhash64
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from tillscope.functions.columns import named
from tillscope.llm.columns import array_literal, text_or_empty
from tillscope.llm.ranges import sample_ranges
from tillscope.llm.tasks import (
    TOKEN_DTYPE,
    binary,
    flat,
    lengths_to_offsets,
    iter_chunk_bounds,
)
from tillscope.llm.tokenizing import make_encoder_loader
from tillscope.operators.joins import choose_task_count
from tillscope.workspace import staged

RANKS_SCHEMA = "rank BIGINT, token_id BIGINT, n BIGINT"
SHARDS_SCHEMA = (
    "doc_id BIGINT, start BIGINT, n_tokens BIGINT, control BINARY, data BINARY"
)

# Number of tokens encoded or decoded per chunk.
CHUNK_TOKENS = 2**18
# Mask of which of a rank's four bytes are stored, indexed by control byte and the rank's position in it.
_STORED_BYTE_MASKS = np.arange(4) <= (
    np.arange(256)[:, None, None] >> 2 * np.arange(4)[:, None] & 3
)


def write_token_files(
    docs: DataFrame,
    token_dir: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize ``docs``, append ``end_id`` to each, and write to ``token_dir``, which must not contain token files.

    Document ids must be integers. Null or empty text produces only ``end_id``. All rows are written: null ids sort
    first, and duplicate ids are ordered by text hash. Ties in token frequency are broken by token id.
    Other columns are not read, and empty input produces empty tables.
    """
    spark = docs.sparkSession
    text = text_or_empty(text_column)
    vocab_size = (
        max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1
    )
    dtype = np.min_scalar_type(vocab_size - 1)
    tokenized = docs.select(
        array(named(id_column).cast("bigint"), xxhash64(text)).alias("key"),
        _tokenize(spark, text, tokenizer_path, end_id, dtype).alias("ids"),
    ).withColumn("n_tokens", (length("ids") / dtype.itemsize).cast("bigint"))
    # Stage the tokens: ranking needs a full pass over the corpus, and tokenizing is too expensive to repeat.
    with staged(tokenized) as staged_docs:
        counts = _count_token_ids(staged_docs, vocab_size, dtype)
        rank_to_id = np.argsort(-counts, kind="stable")
        observed_ids = rank_to_id[: np.count_nonzero(counts)]
        ranks = pa.table(
            {
                "rank": np.arange(len(observed_ids)),
                "token_id": observed_ids,
                "n": counts[observed_ids],
            }
        )
        spark.createDataFrame(ranks, RANKS_SCHEMA).coalesce(1).write.parquet(
            posixpath.join(token_dir, "ranks")
        )
        shards = _build_shards(
            staged_docs,
            np.argsort(rank_to_id).astype(TOKEN_DTYPE),
            dtype,
            choose_task_count(docs),
        )
        shards.write.parquet(posixpath.join(token_dir, "shards"), compression="zstd")


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read ``doc_id, start, tokens`` for each document in ``token_dir``. Tokens are little-endian uint32 ids."""
    ranks = (
        spark.read.schema(RANKS_SCHEMA)
        .parquet(posixpath.join(token_dir, "ranks"))
        .toArrow()
    )
    rank_to_id = ranks.sort_by("rank")["token_id"].to_numpy().astype(TOKEN_DTYPE)

    @arrow_udf("binary")
    def decode_tokens(
        n_tokens: pa.Array, control: pa.Array, data: pa.Array
    ) -> pa.Array:
        lengths, chunks = n_tokens.to_numpy(), []
        for start, stop in iter_chunk_bounds(lengths_to_offsets(lengths), CHUNK_TOKENS):
            values = decode_values(
                flat(control[start:stop])[0],
                flat(data[start:stop])[0],
                lengths[start:stop],
            )
            chunks.append(
                binary(rank_to_id[values], lengths_to_offsets(lengths[start:stop]))
            )
        return pa.concat_arrays(chunks)

    shards = spark.read.schema(SHARDS_SCHEMA).parquet(
        posixpath.join(token_dir, "shards")
    )
    return shards.select(
        "doc_id", "start", decode_tokens("n_tokens", "control", "data").alias("tokens")
    )


def encode_values(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Split ``values`` at ``offsets`` and encode each segment as control and data bytes. No segment may be empty."""
    length_codes = (
        (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    )
    byte_mask = _STORED_BYTE_MASKS.view(np.uint32)[:, 0, 0][length_codes].view(bool)
    lengths = np.diff(offsets)
    data_lengths = lengths + np.add.reduceat(length_codes, offsets[:-1], dtype=np.int64)
    code_groups = np.insert(
        length_codes, np.repeat(offsets[1:], -lengths % 4), 0
    ).reshape(-1, 4)
    control = (
        code_groups[:, 0]
        | code_groups[:, 1] << 2
        | code_groups[:, 2] << 4
        | code_groups[:, 3] << 6
    )
    data = values.view(np.uint8).compress(byte_mask)
    return binary(control, lengths_to_offsets((lengths + 3) // 4)), binary(
        data, lengths_to_offsets(data_lengths)
    )


def decode_values(
    control: np.ndarray, data: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode consecutive segments of the given ``lengths`` from their concatenated control and data bytes."""
    # A segment's last control byte may describe fewer than four values.
    padding_offsets = np.repeat(np.cumsum(lengths), -lengths % 4)
    byte_masks = np.delete(
        _STORED_BYTE_MASKS.take(control, axis=0).view(np.uint32),
        padding_offsets + np.arange(len(padding_offsets)),
    )
    values = np.zeros(len(byte_masks), TOKEN_DTYPE)
    values.view(np.uint8)[np.flatnonzero(byte_masks.view(bool))] = data
    return values


def _tokenize(
    spark: SparkSession, text: Column, tokenizer_path: str, end_id: int, dtype: np.dtype
) -> Column:
    get_encoder = make_encoder_loader(spark, tokenizer_path)

    @arrow_udf("binary")
    def tokenize_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                binary(ids.astype(dtype), offsets)
                for ids, offsets in get_encoder().encode(texts, end_id)
            ]
        )

    return tokenize_batch(text)


def _count_token_ids(docs: DataFrame, vocab_size: int, dtype: np.dtype) -> np.ndarray:
    """Count the occurrences of each vocabulary id across all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids, _ = flat(batch["ids"], dtype)
            for start in range(0, len(ids), CHUNK_TOKENS):
                counts += np.bincount(
                    ids[start : start + CHUNK_TOKENS], minlength=vocab_size
                )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = docs.select("ids").mapInArrow(
        count_partition, "id BIGINT, n BIGINT"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _build_shards(
    docs: DataFrame, id_to_rank: np.ndarray, dtype: np.dtype, n_shards: int
) -> DataFrame:
    """Build the ``shards`` table with one sorted partition per file. Token ids are encoded before the shuffle."""

    @arrow_udf("control BINARY, data BINARY")
    def encode_tokens(doc_tokens: pa.Array) -> pa.Array:
        chunks = []
        for start, stop in iter_chunk_bounds(flat(doc_tokens, dtype)[1], CHUNK_TOKENS):
            ids, offsets = flat(doc_tokens[start:stop], dtype)
            chunks.append(
                pa.StructArray.from_arrays(
                    encode_values(id_to_rank[ids], offsets), ["control", "data"]
                )
            )
        return pa.concat_arrays(chunks)

    ranges = sample_ranges(docs.select("key"), lambda sample: sample, n_shards)
    docs = docs.withColumn("shard", ranges.number(col("key")))
    shard_sizes = dict(docs.groupBy("shard").agg(F.sum("n_tokens")).collect())
    shard_starts = array_literal(
        lengths_to_offsets(
            [shard_sizes.get(shard, 0) for shard in range(ranges.count)]
        ).tolist(),
        LongType(),
    )
    cumulative_window = (
        Window.partitionBy("shard")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = (
        shard_starts[col("shard")]
        + F.sum("n_tokens").over(cumulative_window)
        - col("n_tokens")
    )
    return (
        docs.select("shard", "key", "n_tokens", encode_tokens("ids").alias("coded"))
        .repartitionById(ranges.count, "shard")
        .select(
            col("key")[0].alias("doc_id"), start.alias("start"), "n_tokens", "coded.*"
        )
    )
