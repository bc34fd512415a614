"""Scratch storage that survives executor loss.

Intermediate results and outputs with no explicit path go to the shared directory set by ``spark.checkpoint.dir``.
"""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillscope.sources.filesystem import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared checkpoint directory.

    Local sessions fall back to a temporary directory if none is configured. Clusters must configure one,
    because a directory local to one node is not accessible from the others.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_root = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_root and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_root or tempfile.mkdtemp(prefix="tillscope-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return posixpath.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_measured(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """:func:`materialize` ``rows`` and compute global ``aggregates`` in the same pass to avoid a second scan.

    The metrics are collected by the tasks that write the checkpoint, so retried tasks are not double-counted.
    """
    observation = Observation()
    named_aggs = {f"measure_{i}": agg for i, agg in enumerate(aggregates)}
    checkpointed_df = materialize(
        rows.observe(
            observation, *(agg.alias(name) for name, agg in named_aggs.items())
        )
    )
    metrics = observation.get
    return checkpointed_df, [metrics[name] for name in named_aggs]


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """:func:`materialize` ``rows`` and count them in the same pass."""
    checkpointed_df, (row_count,) = materialize_measured(rows, count("*"))
    return checkpointed_df, row_count


def materialize_columns(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` as Parquet, for large datasets whose readers benefit from column or partition pruning."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a large DataFrame as compressed Parquet in a new directory, deleted when the ``with`` block exits."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "staged")
    try:
        rows.write.parquet(path, compression="zstd")
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
