"""Crash-safe Parquet tables written incrementally in batches.

Each batch is written to its own directory and is committed only once Spark writes the ``_SUCCESS`` marker.
A partially written batch is invisible to readers and is replaced on retry.
"""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StringType, StructField, StructType

from tillscope.sources.filesystem import list_completed_folders, replacing

BATCH = "batch"
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class BatchTable:
    """A table of named batches under ``path``, each partitioned by the ``partition_by`` columns."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def batches(self) -> list[str]:
        """Return the sorted names of the committed batches."""
        dir_names = list_completed_folders(self.spark, self.path)
        return sorted(
            name.removeprefix(f"{BATCH}=")
            for name in dir_names
            if name.startswith(f"{BATCH}=")
        )

    def write(self, batch: str, df: DataFrame) -> None:
        """Write ``df`` as the named batch."""
        with replacing(self.spark, self.folder(batch)) as write_path:
            df.write.options(**_WRITE_OPTIONS).partitionBy(*self.partition_by).parquet(
                write_path
            )

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches (default: all committed batches), with the batch name in the ``BATCH`` column."""
        batch_dirs = [
            self.folder(batch)
            for batch in (self.batches() if batches is None else batches)
        ]
        schema = StructType([*self.schema.fields, StructField(BATCH, StringType())])
        reader = self.spark.read.schema(schema)
        return (
            (reader.option("basePath", self.path) if batch_dirs else reader)
            .parquet(*batch_dirs)
            .select(*schema.names)
        )

    def folder(self, batch: str) -> str:
        """Return the directory path of the named batch."""
        return posixpath.join(self.path, f"{BATCH}={batch}")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``, upserted in batches numbered from 0.

    Each batch stores only inserted or updated rows, so write cost scales with the changes rather than
    the table size. Every ``snapshot_every``-th batch writes a full snapshot instead, which bounds the
    number of batches a reader must merge.
    """

    store: BatchTable
    key: Sequence[str]
    snapshot_every: int = 32

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert ``changes``, which must contain one row per key.

        Replaying the latest batch leaves the table unchanged. An earlier ``batch_id`` raises ``RuntimeError``:
        streams never replay older batches, so the writer must have lost its checkpoint and restarted from 0.
        """
        live_batches = self._live_batches()
        batch_prefix = f"{batch_id:012d}"
        latest_batch_id = (
            int(live_batches[-1].partition("-")[0]) if live_batches else -1
        )
        if batch_id < latest_batch_id:
            raise RuntimeError(
                f"{self.store.path} is at batch {latest_batch_id} but was given batch {batch_id}; "
                "restore the stream's progress folder or start it in a new folder"
            )
        if batch_id == latest_batch_id:
            # Force evaluation: a stream commits the state of a replayed batch only if the batch is computed.
            changes.write.format("noop").mode("append").save()
        elif not live_batches:
            self.store.write(f"{batch_prefix}-snapshot", changes)
        elif len(live_batches) < self.snapshot_every:
            self.store.write(f"{batch_prefix}-changes", changes)
        else:
            versions = self.store.read(live_batches).unionByName(
                changes.withColumn(BATCH, lit(batch_prefix))
            )
            self.store.write(f"{batch_prefix}-snapshot", self._latest(versions))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        live_batches = self._live_batches()
        versions = self.store.read(live_batches)
        return self._latest(versions) if len(live_batches) > 1 else versions.drop(BATCH)

    def superseded_folders(self) -> list[str]:
        """List the batch directories superseded by a later snapshot. Cleanup is left to the table owner."""
        batches = self.store.batches()
        return [
            self.store.folder(batch)
            for batch in batches[: _last_snapshot_index(batches)]
        ]

    def _live_batches(self) -> list[str]:
        batches = self.store.batches()
        return batches[_last_snapshot_index(batches) :]

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self.store.schema.names), BATCH)
        return versions.groupBy(*self.key).agg(latest_row.alias("row")).select("row.*")


def _last_snapshot_index(batches: Sequence[str]) -> int:
    return max(
        (index for index, batch in enumerate(batches) if batch.endswith("-snapshot")),
        default=0,
    )
