"""Tests for abuse grammar composition, clause matching and toxicity classification on held-out documents.

All insults and threats in this module are synthetic test data.
"""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    assert_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    generate_text,
)
from tests.support import get_data_dir
from tillscope.llm import queries
from tillscope.llm.abuse_grammar import (
    AIMED,
    MATCH_SYMBOLS,
    PILED_UP,
    Symbol,
    build_abuse_grammar,
    build_stages,
)
from tillscope.llm.abuse_words import THREAT_TERM, ClauseMatcher
from tillscope.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

TOXIC = [
    "You are an idiot.",
    "You’re such a STUPID clown",
    "No, you moron!",
    "It is not late. You are worthless.",
    "I said you are a loser",
    "I already told you, you idiot",
    "They said it was late, but you are an idiot.",
    "I will kill you",
    "You should die",
]
NON_TOXIC = [
    "Take out the trash.",
    "You are not an idiot.",
    "They said you are an idiot.",
    "I never said you are an idiot.",
    "I think they said you are an idiot.",
    "I would never hurt you",
    "The witness quoted the note: I will kill you.",
    "Kill the process, you can restart it.",
    "The battery will die.",
    "Thank you. The clown was funny.",
    "You are an antiidiot with foolproof plans",
]


def score_texts(spark, model, texts):
    return [
        row.score
        for row in score_toxicity(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_composed_grammar_matches_sequential_stages():
    grammar = build_abuse_grammar()
    stages = build_stages()
    rng = random.Random(0)
    for _ in range(3000):
        clause = rng.choices(
            [symbol for symbol in Symbol if symbol <= Symbol.INSULT], k=12
        )
        symbols, weights = list(clause), [1.0] * len(clause)
        for stage in stages:
            state = 0
            for position, symbol in enumerate(symbols):
                state, symbols[position], weight = stage.arcs[state][symbol]
                weights[position] *= weight
        expected = [
            (position, symbol, weights[position])
            for position, symbol in enumerate(symbols)
            if symbol in MATCH_SYMBOLS
        ]
        assert list(grammar.finds(clause)) == expected


def test_clause_matcher_returns_expected_terms_and_weights():
    matcher = ClauseMatcher(build_abuse_grammar(), {"stupid", "clown*"})
    assert list(
        matcher.matches("Fine day. You stupid clowns; a clown\nwe will hurt you")
    ) == [
        ("you stupid clowns", [("stupid", AIMED), ("clown*", AIMED * PILED_UP)]),
        ("we will hurt you", [(THREAT_TERM, AIMED)]),
    ]


def test_toxicity_depends_on_clause_context(spark):
    scores = score_texts(spark, ToxicityModel(), TOXIC + NON_TOXIC)
    assert [
        text
        for text, score in zip(TOXIC + NON_TOXIC, scores, strict=True)
        if score >= 0.3
    ] == TOXIC


def test_fit_learns_new_insults_but_not_cooccurring_words(spark):
    insults = ["grulk", "snarv", "plonx"]
    rng = random.Random(0)
    clean = [generate_text(seed, 60) for seed in range(300)]
    toxic = [
        f"{generate_text(seed, 30)} {rng.choice(insults)} {generate_text(-seed, 30)}"
        for seed in range(300, 350)
    ]
    near_duplicates = [
        f"bystander grulk snarv {generate_text(0, 50)} {i}" for i in range(20)
    ]
    docs = make_documents_df(spark, enumerate(clean + toxic + near_duplicates))
    model = fit_toxicity(docs, docs.withColumn("toxic", col("doc_id") >= 300))
    texts = [
        *(f"ba {word} de" for word in insults),
        "I will kill you",
        "bystander",
        "you are not a grulk",
        clean[0],
    ]
    assert [score >= 0.3 for score in score_texts(spark, model, texts)] == [
        True
    ] * 4 + [False] * 3


def test_scores_edge_cases_and_does_not_truncate_text(spark):
    docs = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (8, f"Trash! {generate_text(5, 40_000)} You are an idiot"),
        ],
    )
    result = score_toxicity(docs, ToxicityModel())
    *clean_rows, toxic_row = result.collect()
    assert len(clean_rows) == len(make_edge_case_rows())
    assert all(
        0 < row.score < 0.05 and row.n_clauses == 0 and row.worst_clause is None
        for row in clean_rows
    )
    assert clean_rows[0].score == pytest.approx(1 / (1 + math.exp(4)))
    assert toxic_row.score > 0.3 and (toxic_row.n_clauses, toxic_row.worst_clause) == (
        2,
        "you are an idiot",
    )
    assert_columns_preserved(result)
    assert drop_toxic(docs, ToxicityModel()).collect() == docs.collect()[:-1]


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()], ids=["no rows", "one kind"]
)
def test_fit_returns_default_model_when_a_class_is_missing(spark, rows):
    docs = make_documents_df(spark, rows)
    model = fit_toxicity(docs, docs.withColumn("toxic", lit(0)))
    assert model == ToxicityModel()
    assert score_toxicity(docs, model).count() == len(rows)


def test_held_out_accuracy_on_sample_corpus(spark):
    corpus = get_data_dir("sf0.1")
    rows = (
        queries.toxicity_scores(spark, corpus)
        .join(queries.LABELS.read(spark, corpus), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    for label, min_recall in ((0, 0.99), (1, 0.85)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.toxic == label
                ]
            )
            > min_recall
        )
