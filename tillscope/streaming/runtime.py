"""Streaming file sources and exactly-once sinks."""

import posixpath
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillscope.sources.batches import BatchTable, KeyedTable
from tillscope.sources.filesystem import is_file
from tillscope.sources.tables import RawTable

# Bounds the micro-batch size, and therefore the work lost on failure, regardless of backlog size.
FILES_PER_BATCH = 1000

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    table: RawTable,
    data_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a raw table's files as a stream using its declared schema."""
    path = table.path(data_dir)
    if is_file(spark, path):
        # The streaming file source rejects a single file path but accepts a glob that matches it.
        path = posixpath.join(
            posixpath.dirname(path), f"{{{posixpath.basename(path)}}}"
        )
    # By default, Spark ignores incoming files whose modification time is over a week older than the newest file's.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(table.schema).options(**options).parquet(path)


@dataclass(frozen=True)
class StoredStream:
    """A streaming DataFrame and the directory containing its output table and checkpoint.

    None of these streams use a watermark, so late data is never dropped.

    Attributes:
        rows: The streaming DataFrame to write.
        folder: The output directory. Restarting with the same directory resumes from its checkpoint.
        key: The key columns to upsert on. If empty, rows are appended.
        large_state: Whether state grows with the number of users or purchases. If so, it is stored in RocksDB
            instead of on the heap, unless the session already configures a state store provider.
    """

    rows: DataFrame
    folder: str
    key: Sequence[str] = ()
    large_state: bool = False

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval``, e.g. ``"1 minute"``; if omitted, process available data and stop."""
        writer = self.rows.writeStream.option(
            "checkpointLocation", posixpath.join(self.folder, "progress")
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        if self.key:
            writer = writer.outputMode("update").foreachBatch(
                self._keyed_table().upsert
            )
        else:
            writer = writer.format("parquet").option("path", self._table_path())
        with _session_defaults(
            self.rows.sparkSession, _ROCKSDB_STATE_SETTINGS if self.large_state else {}
        ):
            return writer.start()

    def read(self) -> DataFrame:
        """Read the output table as of the last committed batch."""
        if self.key:
            return self._keyed_table().read()
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(
            self._table_path()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the output table."""
        self.start().awaitTermination()
        return self.read()

    def superseded_folders(self) -> list[str]:
        """List the output table's directories that are no longer read and can be cleaned up."""
        return self._keyed_table().superseded_folders() if self.key else []

    def _table_path(self) -> str:
        return posixpath.join(self.folder, "table")

    def _keyed_table(self) -> KeyedTable:
        return KeyedTable(
            BatchTable(self.rows.sparkSession, self._table_path(), self.rows.schema),
            self.key,
        )


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not set on the session. A streaming query copies them at startup."""
    added_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in added_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)
