"""Named corpus queries. Each takes a Spark session and a data directory, and applies one operator to a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from tillscope.llm import (
    exact_dedup,
    line_dedup,
    neighbours,
    packing,
    piece_sampling,
    quality,
    simhash,
    toxicity,
)
from tillscope.llm.html_extraction import extract_main_text
from tillscope.llm.learning import in_fold
from tillscope.llm.tasks import TOKEN_DTYPE
from tillscope.llm.token_files import read_token_files, write_token_files
from tillscope.llm.tokenizing import resolve_vocabulary_path
from tillscope.sources.tables import RawTable
from tillscope.workspace import new_scratch_path

DOCUMENTS = RawTable(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
LABELS = RawTable("labels", "doc_id BIGINT, quality INT, toxic INT")
PAGES = RawTable("pages", "page_id BIGINT, url STRING, html STRING")
EMBEDDINGS = RawTable("embeddings", "vec_id BIGINT, embedding ARRAY<FLOAT>")

BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# Minimum scores for classifying a document as good or toxic, respectively.
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts, comments and markup."""
    pages = extract_main_text(PAGES.read(spark, data_dir))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = quality.score_quality(
        DOCUMENTS.read(spark, data_dir), quality_model(spark, data_dir)
    )
    return scored.select(*_prediction_columns(_is_quality_holdout(), QUALITY_THRESHOLD))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, holdout flag and most toxic clause."""
    scored = toxicity.score_toxicity(
        DOCUMENTS.read(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        *_prediction_columns(_is_toxicity_holdout(), TOXICITY_THRESHOLD),
        "n_clauses",
        "worst_clause"
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and flag whether it decodes losslessly."""
    model_path = resolve_vocabulary_path(PIECE_FILE, tokenizer_dir)
    encoded = piece_sampling.sample_pieces(
        DOCUMENTS.read(spark, data_dir), model_path, lossless_column="lossless"
    )
    return encoded.select(
        "doc_id",
        "piece_ids",
        size("piece_ids").cast("bigint").alias("n_pieces"),
        "lossless",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = spark.read.parquet(EMBEDDINGS.path(data_dir))
    return neighbours.find_nearest_neighbours(
        embeddings.where(col("vec_id") % 50 == 0), embeddings, k=5
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 1,024-token training sequences, with a checksum of its ids."""
    return pack_documents(DOCUMENTS.read(spark, data_dir), tokenizer_dir).drop("tokens")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the representative of its exact-duplicate group, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(DOCUMENTS.read(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(DOCUMENTS.read(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return per-document line counts and a hash of the remaining text."""
    cleaned = line_dedup.drop_common_lines(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's offset, length and checksum."""
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        DOCUMENTS.read(spark, data_dir),
        token_dir,
        resolve_vocabulary_path(BPE_FILE, tokenizer_dir),
        end_id=2,
    )
    n_tokens = (
        (length("tokens") / TOKEN_DTYPE.itemsize).cast("bigint").alias("n_tokens")
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", n_tokens, crc32("tokens").alias("ids_crc32")
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier, holding out a third of the labels."""
    train_labels = LABELS.read(spark, data_dir).where(~_is_quality_holdout())
    return quality.fit_quality(
        DOCUMENTS.read(spark, data_dir), train_labels, metadata=["n_chars"]
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model, holding out a quarter of the labels."""
    train_labels = LABELS.read(spark, data_dir).where(~_is_toxicity_holdout())
    return toxicity.fit_toxicity(DOCUMENTS.read(spark, data_dir), train_labels)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 1,024-token sequences, returning one row per piece with its ``tokens`` and checksum."""
    sequences = packing.pack_sequences(
        docs, resolve_vocabulary_path(BPE_FILE, tokenizer_dir), capacity=1024, end_id=0
    )
    checksum = crc32("tokens").alias("ids_crc32")
    pieces = packing.explode_sequence_pieces(sequences)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "tokens",
    )


def _is_quality_holdout() -> Column:
    return in_fold(col("doc_id"), n_folds=3, fold=1)


def _is_toxicity_holdout() -> Column:
    return in_fold(col("doc_id"), n_folds=4, fold=2)


def _prediction_columns(is_holdout: Column, threshold: float) -> list[Column | str]:
    return [
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    ]
