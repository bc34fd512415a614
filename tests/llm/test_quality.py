"""Tests for factorisation machine scoring and quality classification on held-out documents."""

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    assert_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows
from tillscope.llm import queries
from tillscope.llm.factorisation import (
    FactorisationMachine,
    TrainingConfig,
    fit_factorisation_machine,
)
from tillscope.llm.learning import sample_labelled_examples
from tillscope.llm.quality import fit_quality, filter_by_quality, score_quality

FAST_TRAINING_CONFIG = TrainingConfig(steps=150)


def generate_low_quality_text(seed, n_words=80):
    """Generate synthetic text with one of three corruptions, selected by the seed."""
    words = generate_text(seed, n_words).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * (n_words // 2)),
    ][seed % 3]


def make_labelled_docs(spark, seeds):
    docs = make_documents_df(
        spark,
        [
            (
                seed,
                (
                    generate_text(seed, 40 + seed % 90)
                    if seed % 2
                    else generate_low_quality_text(seed)
                ),
            )
            for seed in seeds
        ],
    )
    return docs, docs.select("doc_id", (col("doc_id") % 2).alias("quality"))


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality(
        *make_labelled_docs(spark, range(120)), training=FAST_TRAINING_CONFIG
    )


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(0)
    machine = FactorisationMachine(0.3, rng.normal(size=20), rng.normal(size=(4, 20)))
    rows = [
        (rng.choice(20, size, replace=False), rng.normal(size=size))
        for size in (1, 2, 9)
    ]
    for (features, values), logit in zip(rows, machine.logits(rows), strict=True):
        pairs = combinations(zip(features, values, strict=True), 2)
        interactions = sum(
            machine.factors[:, i] @ machine.factors[:, j] * x * y
            for (i, x), (j, y) in pairs
        )
        assert logit == pytest.approx(
            0.3 + machine.weights[features] @ values + interactions
        )


def test_factorisation_machine_learns_xor():
    rows = [(np.array([a, 2 + b]), np.ones(2)) for a in (0, 1) for b in (0, 1)]
    machine = fit_factorisation_machine(
        rows, np.array([0, 1, 1, 0]), np.full(4, 1e-4), FAST_TRAINING_CONFIG
    )
    assert (machine.logits(rows) * [-1, 1, 1, -1] > 2).all()


def test_classifies_unseen_documents(spark, model):
    docs, _ = make_labelled_docs(spark, range(1000, 1100))
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(1001, 1100, 2)
    )


def test_uses_specified_metadata_columns_as_features(spark):
    docs = make_documents_df(spark, [(i, generate_text(i // 2, 30)) for i in range(80)])
    docs = docs.withColumns(
        {"good": col("doc_id") % 2, "host": when(col("doc_id") % 2 == 1, "trusted")}
    )
    model = fit_quality(
        docs,
        docs.where("doc_id < 60"),
        ["host"],
        training=FAST_TRAINING_CONFIG,
        label_column="good",
    )
    assert score_quality(docs, model).where("int(score >= 0.5) <> good").isEmpty()


def test_scores_edge_cases_and_does_not_truncate_text(spark, model):
    rows = [
        *make_edge_case_rows(),
        (8, generate_text(5, 300)),
        (9, generate_text(5, 300) + generate_low_quality_text(1, 3000)),
    ]
    result = score_quality(make_documents_df(spark, rows), model)
    scored = result.collect()
    assert len(scored) == len(rows)
    assert all(
        0 < row.score <= 1 if (row.text or "").strip() else row.score == 0
        for row in scored
    )
    assert scored[-1].score < 0.5 < scored[-2].score
    assert_columns_preserved(result)


def test_fit_is_independent_of_partitioning(spark, model):
    docs, labels = make_labelled_docs(spark, range(120))
    refitted_model = fit_quality(
        docs.repartition(7), labels.repartition(3), training=FAST_TRAINING_CONFIG
    )
    assert np.array_equal(refitted_model.machine.factors, model.machine.factors)


def test_sampling_limits_size_and_resolves_duplicates_and_label_conflicts(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d"), (4, "a"), (5, "e")]
    )
    label_rows = [(1, 1), (2, 0), (2, 0), (2, 1), (3, None), (None, 1), (4, 0), (9, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id BIGINT, quality INT")
    assert_same_rows(
        sample_labelled_examples(docs, labels, col("text"), "quality", "doc_id", 10),
        [("a", 1), ("b", 0)],
    )
    assert (
        sample_labelled_examples(
            *make_labelled_docs(spark, range(50)), col("text"), "quality", "doc_id", 7
        ).count()
        == 7
    )


def test_score_defaults_to_half_without_labels(spark):
    docs, labels = make_labelled_docs(spark, [])
    untrained = fit_quality(docs, labels)
    assert score_quality(docs, untrained).collect() == []
    assert (
        score_quality(make_documents_df(spark, [(1, "text")]), untrained).first().score
        == 0.5
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_corpus):
    scored = queries.quality_scores(spark, sample_corpus).join(
        queries.LABELS.read(spark, sample_corpus), "doc_id"
    )
    rows = scored.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            > 0.9
        )
