"""Toxicity scoring based on the clauses matched by :mod:`tillscope.llm.abuse_grammar`.

A clause's score is the sum over its matches of the term weight times the context weight from the grammar.
A document's log odds are the bias plus its clause scores, minus a length penalty.

Training on labelled data learns additional insults and fits all weights. Spark counts terms by label in a
bounded sample and runs the grammar with the discriminative terms. Logistic regression then fits their weights
jointly, so words that only co-occur with an insult in many duplicates of one text get zero weight.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    log,
    xxhash64,
    zeroifnull,
)

from tillscope.llm.abuse_grammar import build_abuse_grammar
from tillscope.llm.abuse_words import (
    CUES,
    INSULTS,
    THREAT_TERM,
    WORD,
    ClauseMatcher,
    normalise_text,
    get_matching_terms,
)
from tillscope.llm.columns import text_or_empty
from tillscope.llm.learning import minimise_with_adam, sample_labelled_examples, sigmoid
from tillscope.llm.tasks import flat, split_passages, iter_chunk_bounds
from tillscope.workspace import staged

# A candidate term needs at least this fraction of toxic documents, with a probability below e^-8 of arising by chance.
MIN_PRECISION = 0.5
MIN_EVIDENCE = 8.0
# L2 regularisation towards the built-in weights, and the L1 penalty on learned terms.
PRIOR_STRENGTH = 0.02
TERM_PENALTY = 0.02

_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class ToxicityModel:
    """Term ``weights`` and the parameters that convert clause scores to log odds. The defaults need no training."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys([*INSULTS, THREAT_TERM], 1.5)
    )
    bias: float = -4.0
    length_allowance: float = 0.2


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` of the ``docs`` that ``labels`` marks as toxic (1) or clean (0).

    The candidates are the built-in terms plus every discriminative term in the sample, so only the sample bounds
    the model size. Returns the built-in model unless both classes are present. See
    :func:`sample_labelled_examples` for how null, duplicate and conflicting rows are handled.
    """
    prior = ToxicityModel()
    with staged(
        sample_labelled_examples(
            docs,
            labels,
            text_or_empty(text_column),
            label_column,
            id_column,
            max_examples,
        )
    ) as sample:
        if sample.select(count_distinct("label")).first()[0] < 2:
            return prior
        terms = list(dict.fromkeys([*prior.weights, *_select_toxic_terms(sample)]))
        return _fit_weights(_extract_term_features(sample, terms), terms, prior)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (toxicity probability), ``n_clauses`` (matched clause count) and ``worst_clause`` to ``docs``.

    Existing columns with these names are overwritten. Text is not truncated. A text with no matches, including
    null or empty text, has a null ``worst_clause`` and is scored from the bias and its length. All rows are
    returned, including duplicates.
    """
    toxicity = _toxicity_column(model, text_column)
    return docs.withColumns(
        {name: toxicity[name] for name in ("score", "n_clauses", "worst_clause")}
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Filter ``docs`` to rows with a :func:`score_toxicity` score below ``threshold``, preserving the schema."""
    return docs.where(_toxicity_column(model, text_column)["score"] < threshold)


def _toxicity_column(model: ToxicityModel, text_column: str) -> Column:
    grammar = build_abuse_grammar()
    result_type = pa.struct(
        {"score": pa.float64(), "n_clauses": pa.int64(), "worst_clause": pa.string()}
    )

    def score_text(matcher: ClauseMatcher, text: str) -> tuple[float, int, str | None]:
        clauses = [
            (
                sum(model.weights.get(term, 0.0) * weight for term, weight in matches),
                clause,
            )
            for clause, matches in matcher.matches(text)
        ]
        logit = (
            model.bias
            + sum(score for score, _ in clauses)
            - model.length_allowance * _log_length(len(text))
        )
        return sigmoid(logit), len(clauses), max(clauses)[1] if clauses else None

    @arrow_udf("score DOUBLE, n_clauses BIGINT, worst_clause STRING")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        matcher = ClauseMatcher(grammar, model.weights)
        return pa.array(
            [score_text(matcher, text.as_py()) for text in texts], result_type
        )

    return toxicity_udf(text_or_empty(text_column))


def _log_length(n_chars: np.ndarray | int) -> np.ndarray:
    return np.log1p(n_chars / 1000)


def _select_toxic_terms(sample: DataFrame) -> list[str]:
    """Select terms significantly associated with toxic documents, by log-likelihood ratio against the base rate."""
    partial_counts = sample.mapInArrow(_count_terms, "term STRING, label INT, n BIGINT")
    totals = [F.sum(col("n") * col("label")).alias("toxic"), F.sum("n").alias("n")]
    # Weight the base rate by document length, because longer documents contain more terms.
    length = F.length("content") + 1
    base_rate = sample.select(F.sum(length * col("label")) / F.sum(length)).first()[0]
    rate = col("toxic") / col("n")
    divergence = rate * log(rate / base_rate) + zeroifnull(
        (1 - rate) * log((1 - rate) / (1 - base_rate))
    )
    toxic_terms = (
        partial_counts.groupBy("term")
        .agg(*totals)
        .withColumn("evidence", col("n") * divergence)
        .where(
            (rate >= max(MIN_PRECISION, base_rate)) & (col("evidence") >= MIN_EVIDENCE)
        )
    )
    return sorted(row.term for row in toxic_terms.select("term").collect())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per term and label, excluding cue words reserved by the grammar.

    A stem counts once per distinct form in a document, so related rare insults can be detected from few labels.
    """
    reserved = {term for word in CUES for term in get_matching_terms(word)}
    for batch in batches:
        for start, stop in iter_chunk_bounds(flat(batch["content"])[1], _CHUNK_BYTES):
            counts = (Counter(), Counter())
            for row in batch[start:stop].to_pylist():
                words = {
                    word
                    for passage in split_passages(normalise_text(row["content"]))
                    for word in WORD.findall(passage)
                }
                counts[row["label"]].update(
                    term
                    for word in words
                    for term in get_matching_terms(word)
                    if term not in reserved
                )
            for label, counter in enumerate(counts):
                terms = pa.array(counter.keys(), pa.string())
                freqs = pa.array(counter.values(), pa.int64())
                yield pa.record_batch(
                    {
                        "term": terms,
                        "label": np.full(len(counter), label, np.int32),
                        "n": freqs,
                    }
                )


def _extract_term_features(sample: DataFrame, terms: Sequence[str]) -> pa.Table:
    """Collect each example's ``label, n_chars`` and summed grammar weight per term, in deterministic order."""
    grammar = build_abuse_grammar()
    term_ids = {term: index for index, term in enumerate(terms)}

    @arrow_udf("ARRAY<STRUCT<term: INT, weight: FLOAT>>")
    def features_udf(texts: pa.Array) -> pa.Array:
        matcher = ClauseMatcher(grammar, term_ids)
        rows = []
        for text in texts:
            weight_sums = Counter()
            for _, matches in matcher.matches(text.as_py()):
                for term, weight in matches:
                    weight_sums[term_ids[term]] += weight
            rows.append(list(weight_sums.items()))
        return pa.array(
            rows, pa.list_(pa.struct({"term": pa.int32(), "weight": pa.float32()}))
        )

    columns = {
        "order": xxhash64("content"),
        "n_chars": F.length("content"),
        "evidence": features_udf("content"),
    }
    return sample.withColumns(columns).drop("content").toArrow().sort_by("order")


def _fit_weights(
    examples: pa.Table, terms: Sequence[str], prior: ToxicityModel
) -> ToxicityModel:
    """Fit a logistic regression with term weights constrained to be non-negative."""
    features = examples["evidence"].combine_chunks()
    row_ids = features.value_parent_indices().to_numpy()
    term_ids, values = (column.to_numpy() for column in features.flatten().flatten())
    labels = examples["label"].to_numpy()
    lengths = _log_length(examples["n_chars"].to_numpy())
    initial = np.array(
        [
            prior.bias,
            prior.length_allowance,
            *(prior.weights.get(term, 0.0) for term in terms),
        ]
    )

    def gradient(params: np.ndarray) -> np.ndarray:
        logits = (
            params[0]
            - params[1] * lengths
            + np.bincount(row_ids, params[2:][term_ids] * values, len(labels))
        )
        errors = sigmoid(logits) - labels
        grad = np.r_[
            errors.sum(),
            -(errors * lengths).sum(),
            np.bincount(term_ids, errors[row_ids] * values, len(terms)),
        ]
        return (
            grad + PRIOR_STRENGTH * (params - initial) + TERM_PENALTY * (initial == 0)
        )

    floor = np.r_[-np.inf, np.zeros(len(initial) - 1)]
    bias, length_allowance, *weights = minimise_with_adam(
        initial, gradient, steps=600, rate=0.3, floor=floor
    ).tolist()
    positive_weights = {
        term: weight for term, weight in zip(terms, weights, strict=True) if weight > 0
    }
    return ToxicityModel(positive_weights, bias, length_allowance)
