"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory, whose labelled documents
are used to train the toxicity and quality classifiers. Every stage except the last preserves its input columns.

Usage: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``, or pass the same arguments to ``spark-submit``.
"""

import argparse
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillscope.functions.columns import named
from tillscope.llm import line_dedup, quality, queries, simhash, toxicity
from tillscope.session import build_session
from tillscope.sources.filesystem import list_completed_folders
from tillscope.workspace import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic."""
    return toxicity.drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality, including those with no words."""
    return quality.filter_by_quality(
        docs, queries.quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``."""
    cleaned_df = line_dedup.drop_common_lines(docs, with_counts=False)
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint")).select(
        *map(named, docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact or near duplicates."""
    return simhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its tokens and its position in a 1,024-token sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage writes Parquet to a new directory under ``<output_dir>/<stage>``, which the next stage reads.
    ``output_dir`` defaults to a path in the shared checkpoint directory. Nothing is overwritten. Stages with
    completed output are skipped, so an interrupted run can be resumed. Each directory name records the id of
    its upstream output, so rerunning a stage also reruns all downstream stages.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(queries.DOCUMENTS.path(sf_dir))
    upstream_id = "documents"
    for stage_name, stage in STAGES:
        completed_dirs = list_completed_folders(
            spark, posixpath.join(output_dir, stage_name)
        )
        reusable_dirs = [
            dir_name
            for dir_name in completed_dirs
            if dir_name.startswith(f"{upstream_id}-")
        ]
        path = posixpath.join(
            output_dir,
            stage_name,
            min(reusable_dirs, default=f"{upstream_id}-{uuid.uuid4().hex}"),
        )
        if not reusable_dirs:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs, upstream_id = spark.read.parquet(path), path.rpartition("-")[2]
    return docs


def main() -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="folder that gets one folder per stage")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
