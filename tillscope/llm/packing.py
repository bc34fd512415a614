"""Pack documents into training sequences using sum-of-squares online bin packing (Csirik et al., 2006).

A histogram counts the open windows (bins) at each fill level. Each document is assigned to the level, or a new
window, that minimises the sum of squared counts. This keeps a few windows open at many levels, so the next
document nearly always has an exact fit. Each task packs its own partition in one pass, without a shuffle.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, spark_partition_id, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscope.functions.columns import named
from tillscope.llm.columns import text_or_empty
from tillscope.llm.tasks import TOKEN_DTYPE
from tillscope.llm.tokenizing import TextEncoder, make_encoder_loader

# Token limits for each output batch and for a task's open windows, respectively.
_BATCH_TOKENS = 2**20
OPEN_TOKENS = 2**23


class Piece(NamedTuple):
    """A slice of a document's token ``ids`` beginning at ``start``. ``doc_tokens`` is the full document length."""

    doc_id: object
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SequencePacker:
    """Bin packer that tracks one task's open windows. Each window is a list of pieces."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.n_open = capacity, 0
        self.levels = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def best_level(self, length: int) -> int:
        """Return the fill level at which adding ``length`` tokens minimises the sum of squares.

        Level 0 means a new window. Ties go to the highest level.
        """
        source_counts = self.levels[: self.capacity - length + 1]
        target_counts = self.levels[length:]
        cost_delta = np.where(
            source_counts > 0, 2 * (target_counts - source_counts) + 2, np.inf
        )
        # Empty and full windows are excluded from the sum.
        cost_delta[0] = 2 * target_counts[0] + 1
        cost_delta[-1] -= 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a document and yield any windows it fills. The document is split only if it exceeds the capacity."""
        while len(piece.ids) > self.capacity:
            head, piece = piece.cut(self.capacity)
            yield [head]
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        # Copy the slice so a buffered piece does not keep the entire batch's token array in memory.
        window.append(piece._replace(ids=piece.ids.copy()))
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self._windows[level].append(window)
            self.levels[level] += 1
            self.n_open += 1

    def close(self, max_gap: int) -> Iterator[list[Piece]]:
        """Flush all open windows, filling gaps larger than ``max_gap`` with tokens from the emptiest windows."""
        windows = [
            (level, self._take(level))
            for level in np.repeat(np.arange(len(self.levels)), self.levels).tolist()
        ]
        while windows:
            level, window = windows.pop()
            gap = self.capacity - level
            while gap > max_gap and windows:
                source_window = windows[0][1]
                head, remainder = source_window.pop().cut(gap)
                window.append(head)
                gap -= len(head.ids)
                if len(remainder.ids):
                    source_window.append(remainder)
                if not source_window:
                    del windows[0]
            yield window

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        self.n_open -= 1
        return self._windows[level].pop()


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_gap: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one ``sequence_id, n_tokens, tokens, pieces`` row per training sequence of up to ``capacity`` tokens.

    Each document is tokenized and terminated with ``end_id``; a null or empty text encodes to just ``end_id``.
    ``tokens`` holds little-endian uint32 ids, padded with ``end_id`` to ``capacity`` unless ``n_tokens`` is a
    power of two. Each entry in ``pieces`` gives the ``doc_id``, the document length ``doc_tokens``, and the piece's
    ``length``, ``start`` in the document and ``offset`` in the sequence. Sequence ids are unique but not consecutive.

    A document that fits in a window is split only when a task flushes its open windows, either at the end of the
    partition or when their total capacity reaches ``OPEN_TOKENS``. Set ``max_gap`` to ``capacity`` to disable this
    splitting. All rows are packed, including duplicates and rows with null ids. Other columns are not read, and
    empty input produces empty output.
    """
    rows = docs.select(
        named(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    id_type = rows.schema["id"].dataType.simpleString()
    piece_type = f"STRUCT<doc_id: {id_type}, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT>"
    schema = StructType.fromDDL(
        f"sequence_id BIGINT, n_tokens BIGINT, tokens BINARY, pieces ARRAY<{piece_type}>"
    )
    load_encoder = make_encoder_loader(docs.sparkSession, tokenizer_path)
    pack = partial(
        _pack_partition,
        load_encoder,
        capacity,
        end_id,
        max_gap,
        to_arrow_schema(schema),
    )
    # Sort within partitions so packing is deterministic across task retries.
    sorted_rows = rows.sortWithinPartitions("id", "text")
    return sorted_rows.withColumn("partition", spark_partition_id()).mapInArrow(
        pack, schema
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, with ``tokens`` sliced to that piece."""
    pieces = sequences.select(inline("pieces"), "sequence_id", "tokens")
    byte_offset, byte_length = (
        (col(name) * TOKEN_DTYPE.itemsize).cast("int") for name in ("offset", "length")
    )
    return pieces.withColumn(
        "tokens", substring("tokens", byte_offset + 1, byte_length)
    )


def _pack_partition(
    encoder: Callable[[], TextEncoder],
    capacity: int,
    end_id: int,
    max_gap: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    windows = _windows(
        _encode_documents(encoder(), end_id, chain([first_batch], batches)),
        capacity,
        max_gap,
    )
    sequences = map(
        partial(_build_sequence_row, capacity, end_id),
        count(first_batch["partition"][0].as_py() << 32),
        windows,
    )
    while batch_rows := list(islice(sequences, max(_BATCH_TOKENS // capacity, 1))):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _encode_documents(
    encoder: TextEncoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Piece]:
    for batch in batches:
        doc_ids = iter(batch["id"].to_pylist())
        for ids, offsets in encoder.encode(batch["text"], end_id):
            for start, stop in pairwise(offsets.tolist()):
                yield Piece(next(doc_ids), 0, stop - start, ids[start:stop])


def _windows(
    documents: Iterator[Piece], capacity: int, max_gap: int
) -> Iterator[list[Piece]]:
    packer = SequencePacker(capacity)
    for document in documents:
        yield from packer.add(document)
        if packer.n_open * capacity >= OPEN_TOKENS:
            yield from packer.close(max_gap)
    yield from packer.close(max_gap)


def _build_sequence_row(
    capacity: int, pad_id: int, sequence_id: int, window: list[Piece]
) -> dict:
    pieces, n_tokens = [], 0
    for piece in window:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        n_tokens += len(piece.ids)
    padding = np.full(
        0 if n_tokens.bit_count() == 1 else capacity - n_tokens, pad_id, TOKEN_DTYPE
    )
    tokens = b"".join([*(piece.ids for piece in window), padding])
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "tokens": tokens,
        "pieces": pieces,
    }
