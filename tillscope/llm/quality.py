"""Document quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Feature interactions capture patterns that a linear model cannot, e.g. a low distinct-word ratio is normal
in a long text but indicates spam in a short one. Executors extract features from a bounded sample of labelled
documents, the small model is fitted on the driver, and all documents are then scored without a shuffle.
"""

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, asinh, concat_ws, lit, rint, struct
from pyspark.sql.types import NumericType
from xxhash import xxh3_64_intdigest

from tillscope.functions.columns import named
from tillscope.llm.columns import text_or_empty
from tillscope.llm.factorisation import (
    FactorisationMachine,
    SparseRow,
    TrainingConfig,
    fit_factorisation_machine,
)
from tillscope.llm.learning import sample_labelled_examples, sigmoid
from tillscope.llm.tasks import flat, split_passages, iter_chunk_bounds

# Byte classes whose relative frequencies are features: uppercase, digits, prose punctuation, symbols, non-ASCII.
BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
# Feature index layout: text statistics, then hashed metadata, then hashed words.
N_STATISTICS = 8 + len(BYTE_CLASSES)
METADATA_BUCKETS = 2**10
WORD_BUCKETS = 2**14
# Word features are numerous and sparse, so they are regularised more strongly.
STATISTIC_PENALTY, HASHED_PENALTY = 1e-4, 2e-3

_BYTE_CLASS_TABLE = np.array(
    [np.isin(np.arange(256), list(byte_class)) for byte_class in BYTE_CLASSES], float
)
_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine, per-statistic scaling (``centre``, ``spread``) and its ``metadata`` columns."""

    machine: FactorisationMachine
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    training: TrainingConfig | None = None,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a model on up to ``max_examples`` of the ``docs`` that ``labels`` marks as good (1) or poor (0).

    An example takes about 2 kB, and at most 100 kB regardless of text length. Numeric ``metadata`` columns are
    bucketed by order of magnitude; others are categorical, with null as its own category. Without usable labels,
    the model scores every text 0.5. See :func:`sample_labelled_examples` for null, duplicate and conflicting rows.
    """

    @arrow_udf("features BINARY, values BINARY")
    def serialise_features(texts: pa.Array, tags: pa.Array) -> pa.Array:
        rows = [
            (indices.tobytes(), values.tobytes())
            for indices, values in _extract_sparse_features(texts, tags)
        ]
        return pa.array(
            rows, pa.struct({"features": pa.binary(), "values": pa.binary()})
        )

    content = struct(
        text_or_empty(text_column).alias("text"),
        _metadata_tags(docs, metadata).alias("tags"),
    )
    sample = sample_labelled_examples(
        docs, labels, content, label_column, id_column, max_examples
    )
    examples = sorted(
        sample.select(
            serialise_features("content.text", "content.tags"), "label"
        ).collect()
    )
    rows = [
        (np.frombuffer(row[0], np.uint16), np.frombuffer(row[1], np.float32))
        for row, _ in examples
    ]
    statistics = np.array(
        [values[:N_STATISTICS] for _, values in rows] or np.zeros((1, N_STATISTICS))
    )
    mean = statistics.mean(axis=0)
    std = statistics.std(axis=0) + 0.01
    penalties = np.repeat(
        [STATISTIC_PENALTY, HASHED_PENALTY],
        [N_STATISTICS, METADATA_BUCKETS + WORD_BUCKETS],
    )
    scaled_rows = [_scale_features(row, mean, std) for row in rows]
    targets = np.array([label for _, label in examples])
    return QualityModel(
        fit_factorisation_machine(
            scaled_rows, targets, penalties, training or TrainingConfig()
        ),
        mean,
        std,
        tuple(metadata),
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add the probability that each document is good as ``score_column``, replacing any column of that name.

    Texts are not truncated, and null or blank texts score 0. All rows are returned, including duplicates.
    """
    return docs.withColumn(
        score_column, _quality_score_column(docs, model, text_column)
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose :func:`score_quality` score is at least ``threshold``, with the schema unchanged."""
    return docs.where(_quality_score_column(docs, model, text_column) >= threshold)


def _quality_score_column(
    docs: DataFrame, model: QualityModel, text_column: str
) -> Column:
    @arrow_udf("double")
    def predict_quality(texts: pa.Array, tags: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for start, stop in iter_chunk_bounds(flat(texts)[1], _CHUNK_BYTES):
            rows = list(_extract_sparse_features(texts[start:stop], tags[start:stop]))
            logits = model.machine.logits(
                [_scale_features(row, model.centre, model.spread) for row in rows]
            )
            scores[start:stop] = sigmoid(logits.astype(float)) * [
                values[0] > 0 for _, values in rows
            ]
        return pa.array(scores)

    return predict_quality(
        text_or_empty(text_column), _metadata_tags(docs, model.metadata)
    )


def _metadata_tags(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Encode a row's metadata as an array of ``name=value`` strings."""

    def format_tag(name: str) -> Column:
        value = named(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = rint(asinh(value))
        return concat_ws("=", lit(name), value.cast("string"))

    return array(*map(format_tag, metadata)).cast("array<string>")


def _extract_sparse_features(texts: pa.Array, tags: pa.Array) -> Iterator[SparseRow]:
    """Yield each document's sparse features. Word buckets hold sqrt(relative frequency), giving unit L2 norm."""
    for scalar, doc_tags in zip(
        texts.cast(pa.large_binary()), tags.to_pylist(), strict=True
    ):
        text, word_counts = scalar.as_py(), Counter()
        for passage in split_passages(text):
            word_counts.update(passage.lower().split())
        counts = np.fromiter(word_counts.values(), float, len(word_counts))
        hashes = np.fromiter(
            map(xxh3_64_intdigest, word_counts), np.uint64, len(word_counts)
        )
        frequencies = np.bincount(
            (hashes % WORD_BUCKETS).astype(np.intp), counts / max(counts.sum(), 1)
        )
        buckets = np.flatnonzero(frequencies > 0)
        tag_indices = [
            N_STATISTICS + xxh3_64_intdigest(tag.encode()) % METADATA_BUCKETS
            for tag in doc_tags
        ]
        indices = np.concatenate(
            [
                [*range(N_STATISTICS), *tag_indices],
                N_STATISTICS + METADATA_BUCKETS + buckets,
            ]
        )
        values = np.concatenate(
            [
                _compute_text_statistics(text, word_counts, counts),
                np.ones(len(tag_indices)),
                np.sqrt(frequencies[buckets]),
            ]
        )
        yield indices.astype(np.uint16), values.astype(np.float32)


def _compute_text_statistics(
    text: bytes, word_counts: Counter, counts: np.ndarray
) -> list[float]:
    """Compute word, line and byte-class statistics. The first is positive if the text has any words."""
    if not word_counts:
        return [0.0] * N_STATISTICS
    n_words = counts.sum()
    word_lengths = np.fromiter(map(len, word_counts), float, len(word_counts))
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    histogram = sum(
        np.bincount(np.frombuffer(passage, np.uint8), minlength=256)
        for passage in split_passages(text)
    )
    return [
        np.log1p(n_words),
        np.log(n_words / len(lines)),
        np.log(word_lengths @ counts / n_words),
        (word_lengths <= 3) @ counts / n_words,
        len(word_counts) / n_words,
        counts.max() / n_words,
        len(set(lines)) / len(lines),
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / len(lines),
        *(_BYTE_CLASS_TABLE @ histogram / len(text)),
    ]


def _scale_features(row: SparseRow, mean: np.ndarray, std: np.ndarray) -> SparseRow:
    """Standardise the statistics in ``row``, then apply arcsinh so that outliers cannot dominate."""
    indices, values = row
    return indices, np.concatenate(
        [np.arcsinh((values[:N_STATISTICS] - mean) / std), values[N_STATISTICS:]]
    )
