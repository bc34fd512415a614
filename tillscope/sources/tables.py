"""Parquet I/O and definitions of the shop's four raw tables."""

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct, xxhash64

from tillscope import defaults
from tillscope.sources.filesystem import check_replaceable, replacing


@dataclass(frozen=True)
class RawTable:
    """A table stored in a data directory as ``<name>.parquet``, either a single file or a directory of files."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return posixpath.join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema, avoiding a schema inference job over the file footers."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


USER_RECORDS = RawTable(
    "user_records",
    "id BIGINT, event_time STRING, age INT, income DOUBLE, credit_score INT, is_active STRING, "
    "registration_date STRING, chinese_address STRING, purchase_history STRING",
)
PURCHASE_RECORDS = RawTable(
    "purchase_records",
    "purchase_id BIGINT, id BIGINT, event_time STRING, purchase_history STRING, "
    "payment_method STRING, purchase_status STRING, received_at TIMESTAMP_NTZ",
)
CATALOG_DOCUMENTS = RawTable("catalog_documents", "doc_id BIGINT, body STRING")
CATEGORY_TAXONOMY = RawTable("category_taxonomy", "leaf STRING, main_category STRING")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, directory or glob, inferring the schema."""
    return spark.read.parquet(path)


def scan_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Read purchase records from Parquet, including exports with a simpler schema than ``PURCHASE_RECORDS``.

    If ``event_time`` is missing, ``timestamp`` is renamed to it. If ``purchase_id`` is missing, a hash of the record
    serves as a surrogate key, keeping same-day purchase order and synthetic labels deterministic across runs.
    """
    records = scan_parquet(spark, path)
    if "event_time" not in records.columns:
        records = records.withColumnRenamed("timestamp", "event_time")
    if "purchase_id" not in records.columns:
        records = records.withColumn(
            "purchase_id", xxhash64("id", "event_time", "purchase_history")
        )
    return records


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan to the default parallelism if it has fewer than half that many partitions.

    Parsing a record costs far more than shuffling it. Large inputs already have enough splits and are unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < parallelism / 2
        else df
    )


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to the directory ``path``, replacing only previous Spark output, and read them back."""
    check_replaceable(rows.sparkSession, path, "parquet")
    with replacing(rows.sparkSession, path) as write_path:
        rows.write.parquet(write_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def build_taxonomy_table(
    spark: SparkSession, taxonomy: Mapping[str, Sequence[str]] = defaults.TAXONOMY
) -> DataFrame:
    """Build a ``leaf, main_category`` lookup table from a mapping of main categories to leaf categories."""
    rows = [
        struct(lit(leaf).alias("leaf"), lit(main_category).alias("main_category"))
        for main_category, leaves in taxonomy.items()
        for leaf in leaves
    ]
    return spark.tvf.inline(array(*rows))
