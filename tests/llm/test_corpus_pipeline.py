"""End-to-end pipeline tests on a synthetic corpus with injected defects and on empty input."""

import zlib

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import length, lit, raise_error

import corpus_pipeline
from tests.llm.support import make_edge_case_rows, make_documents_df, generate_text
from tillscope.llm import queries
from tillscope.llm.tasks import TOKEN_DTYPE

BOILERPLATE = "Subscribe to our letter."
CLEAN = {100 + i: generate_text(100 + i, 150) for i in range(60)}
WITH_BOILERPLATE = {
    200 + i: f"{generate_text(200 + i, 150)}\n{BOILERPLATE}" for i in range(12)
}
TOXIC = {300 + i: f"{generate_text(300 + i, 150)} You stupid idiot." for i in range(12)}
LOW_QUALITY = {
    400 + i: "$$$ ".join(generate_text(400 + i, 150).upper().split()) for i in range(20)
}
# An exact duplicate, a near-duplicate pair, and a document that becomes a duplicate after boilerplate removal.
DUPLICATES = {
    500: CLEAN[100],
    501: generate_text(0, 3000),
    502: generate_text(0, 3000) + " ba.",
    503: f"{BOILERPLATE}\n{CLEAN[101]}",
}


def write_corpus(spark, data_dir, rows, should_flip=lambda doc_id: False):
    docs = make_documents_df(spark, rows).withColumns(
        {"lang": lit("xx"), "source": lit(None).cast("string")}
    )
    docs.withColumn("n_chars", length("text").cast("bigint")).write.parquet(
        queries.DOCUMENTS.path(str(data_dir))
    )
    labelled_ids = [
        doc_id
        for doc_id, _ in rows
        if doc_id in {*CLEAN, *TOXIC, *LOW_QUALITY, *DUPLICATES}
    ]
    labels = [
        (
            i,
            int((i not in LOW_QUALITY) != should_flip(i)),
            int((i in TOXIC) != should_flip(i)),
        )
        for i in labelled_ids
    ]
    spark.createDataFrame(labels, queries.LABELS.schema).write.parquet(
        queries.LABELS.path(str(data_dir))
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the pipeline once and return its data and output directories."""
    rows = [
        *(CLEAN | WITH_BOILERPLATE | TOXIC | LOW_QUALITY | DUPLICATES).items(),
        *make_edge_case_rows(),
    ]
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    output_dir = tmp_path_factory.mktemp("out")
    corpus_pipeline.run(spark, data_dir, str(output_dir))
    return data_dir, output_dir


def test_each_stage_removes_only_its_target_defects(spark, finished):
    data_dir, output_dir = finished
    without_boilerplate = {
        doc_id: text.replace(BOILERPLATE, "").strip()
        for doc_id, text in (CLEAN | WITH_BOILERPLATE | DUPLICATES).items()
    }
    expected_by_stage = {
        "toxicity": CLEAN | WITH_BOILERPLATE | LOW_QUALITY | DUPLICATES,
        "quality": CLEAN | WITH_BOILERPLATE | DUPLICATES,
        "line_dedup": without_boilerplate,
        "near_dedup": {
            doc_id: text
            for doc_id, text in without_boilerplate.items()
            if doc_id not in (500, 502, 503)
        },
    }
    for stage, expected in expected_by_stage.items():
        stage_df = spark.read.parquet(str(output_dir / stage / "*"))
        assert (
            stage_df.dtypes
            == spark.read.parquet(queries.DOCUMENTS.path(data_dir)).dtypes
        )
        assert {
            row.doc_id: row.text
            for row in stage_df.where("doc_id BETWEEN 100 AND 999").collect()
        } == expected
        assert stage_df.where("n_chars <> length(text)").isEmpty()


def test_final_stage_packs_all_retained_documents(spark, finished, plain_ids):
    docs, pieces = (
        spark.read.parquet(str(finished[1] / stage / "*")).collect()
        for stage in ("near_dedup", "packing")
    )
    packed_tokens = np.frombuffer(
        b"".join(piece.tokens for piece in pieces), TOKEN_DTYPE
    )
    assert {piece.doc_id for piece in pieces} == {doc.doc_id for doc in docs}
    assert sorted(packed_tokens.tolist()) == sorted(
        token for doc in docs for token in [*plain_ids(doc.text), 0]
    )


def test_interrupted_run_resumes_from_failed_stage(
    spark, finished, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.where(raise_error("power cut").isNull())

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", lambda _, docs, __: docs.limit(3)), ("second", failing_stage)],
    )
    with pytest.raises(PySparkException, match="power cut"):
        corpus_pipeline.run(spark, finished[0], str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", lambda _, docs, __: docs)],
    )
    assert corpus_pipeline.run(spark, finished[0], str(tmp_path)).count() == 3


def test_stage_rerun_invalidates_downstream_outputs(
    spark, finished, tmp_path, monkeypatch
):
    last_stage = ("last", lambda _, docs, __: docs)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("lenient", lambda _, docs, __: docs.limit(3)), last_stage],
    )
    assert corpus_pipeline.run(spark, finished[0], str(tmp_path)).count() == 3
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("strict", lambda _, docs, __: docs.limit(2)), last_stage],
    )
    assert corpus_pipeline.run(spark, finished[0], str(tmp_path)).count() == 2


@pytest.mark.parametrize(
    "query, n_folds, fold",
    [(queries.quality_scores, 3, 1), (queries.toxicity_scores, 4, 2)],
)
def test_held_out_labels_do_not_affect_scores(spark, tmp_path, query, n_folds, fold):
    rows = list((CLEAN | TOXIC | LOW_QUALITY).items())
    baseline_dir = write_corpus(spark, tmp_path / "plain", rows)
    flipped_dir = write_corpus(
        spark,
        tmp_path / "flipped",
        rows,
        lambda i: zlib.crc32(str(i).encode()) % n_folds == fold,
    )
    assert sorted(query(spark, baseline_dir).collect()) == sorted(
        query(spark, flipped_dir).collect()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
