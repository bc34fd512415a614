"""SentencePiece encoding with sampled segmentations for subword regularisation, and lossless decoding.

The ``sentencepiece`` library is used only to read the model file. Its sampler has one random state per process,
so results would vary with partitioning and task retries; :mod:`tillscope.llm.piece_lattice` is seeded per row.

Text is not normalised, and out-of-vocabulary characters are encoded as byte pieces, so the model must support
byte fallback. This also applies to a literal "▁", which represents a space inside a piece.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    lit,
    make_valid_utf8,
    regexp_replace,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from tillscope.functions.columns import named
from tillscope.llm.columns import text_or_empty
from tillscope.llm.piece_lattice import SLICE_BYTES, PieceLattice
from tillscope.llm.tasks import (
    binary,
    flat,
    lengths_to_offsets,
    cache_per_worker,
    iter_chunk_bounds,
)


class PieceModel:
    """A SentencePiece vocabulary with piece bytes (``spellings``) and ``log_probabilities`` indexed by id."""

    def __init__(self, file: bytes) -> None:
        model = SentencePieceProcessor(model_proto=file)
        ids = range(model.get_piece_size())
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, self._byte_ids)):
            raise ValueError(
                "Lossless encoding needs a SentencePiece model with byte fallback"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        self.pieces = {
            model.id_to_piece(i).replace("▁", " ").encode(): i for i in normal_ids
        }
        id_to_bytes = {i: piece for piece, i in self.pieces.items()}
        id_to_bytes |= {i: bytes([byte]) for byte, i in enumerate(self._byte_ids)}
        self.spellings = pa.array([id_to_bytes.get(i, b"") for i in ids], pa.binary())
        self.log_probabilities = np.array([model.get_score(i) for i in ids])
        if np.all(self.log_probabilities % 1 == 0):
            # BPE scores are merge ranks. Ids are ordered by frequency, so approximate probabilities with Zipf's law.
            self.log_probabilities = -np.log(
                np.arange(1, len(ids) + 1) * np.log(len(ids))
            )

    @cached_property
    def lattice(self) -> PieceLattice:
        """The sampling trie, built lazily because decoding does not need it."""
        return PieceLattice(self.pieces, self.log_probabilities, self._byte_ids)

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. Null lists, null ids and unknown ids decode to empty bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
        id_to_bytes = pa.concat_arrays([self.spellings, pa.array([b""])])
        data, piece_offsets = flat(
            id_to_bytes.take(np.minimum(ids, len(self.spellings)))
        )
        return binary(
            data,
            piece_offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )


def sample_pieces(
    docs: DataFrame,
    model_path: str,
    alpha: float = 0.2,
    epoch: int = 0,
    key_column: str = "doc_id",
    text_column: str = "text",
    ids_column: str = "piece_ids",
    lossless_column: str | None = None,
) -> DataFrame:
    """Sample a segmentation of each full text into ``ids_column``, overwriting the column if it exists.

    An ``alpha`` of 0 samples segmentations uniformly, while a large value almost always picks the most likely one.
    The result depends only on the text, its nullable key and ``epoch``, so duplicate rows get the same ids.
    A space is prepended to the text, following SentencePiece convention. A null or empty text produces no pieces.

    If set, ``lossless_column`` adds a flag for whether the ids decode back to the text. Running this round-trip
    check in the same task avoids the second Python worker that :func:`decode_pieces` would need.
    """
    get_model = cache_per_worker(docs.sparkSession, PieceModel, model_path)

    @arrow_udf("ids ARRAY<INT>, lossless BOOLEAN")
    def sample_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        chunk_results = []
        for start, stop in iter_chunk_bounds(flat(texts)[1], SLICE_BYTES):
            chunk = texts[start:stop].cast(pa.binary())
            ids, offsets = get_model().lattice.sample(
                *flat(chunk), seeds[start:stop].to_numpy(), alpha
            )
            id_lists = pa.ListArray.from_arrays(offsets, ids)
            is_lossless = (
                pc.equal(get_model().spell(id_lists), chunk)
                if lossless_column
                else pa.nulls(len(chunk), pa.bool_())
            )
            chunk_results.append(
                pa.StructArray.from_arrays([id_lists, is_lossless], ["ids", "lossless"])
            )
        return pa.concat_arrays(chunk_results)

    text = text_or_empty(text_column)
    prefixed_text = when(text == "", text).otherwise(concat(lit(" "), text))
    result = sample_batch(
        prefixed_text, xxhash64(lit(epoch), named(key_column).cast("string"))
    )
    validation_columns = (
        {lossless_column: result["lossless"]} if lossless_column else {}
    )
    return docs.withColumns({ids_column: result["ids"], **validation_columns})


def decode_pieces(
    df: DataFrame,
    model_path: str,
    ids_column: str = "piece_ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Decode ``ids_column`` into ``text_column``, overwriting the column if it exists.

    This exactly reverses :func:`sample_pieces`. A null list decodes to an empty string. Control pieces, null ids
    and out-of-vocabulary ids are skipped, and invalid UTF-8 byte sequences are replaced with U+FFFD.
    """
    get_model = cache_per_worker(df.sparkSession, PieceModel, model_path)

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunk_bounds = iter_chunk_bounds(id_lists.offsets.to_numpy(), SLICE_BYTES)
        return pa.concat_arrays(
            [get_model().spell(id_lists[start:stop]) for start, stop in chunk_bounds]
        )

    text = make_valid_utf8(
        decode_batch(named(ids_column).cast("array<int>")).cast("string")
    )
    return df.withColumn(text_column, regexp_replace(text, r"\A ", ""))
