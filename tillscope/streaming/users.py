"""Streaming queries over incoming user records."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillscope.analyses import quality, segments, users
from tillscope.sources.batches import BATCH, BatchTable
from tillscope.streaming.runtime import StoredStream


def quality_report(records: DataFrame, output_dir: str) -> StoredStream:
    """Build a stream of cumulative data quality counts over all records received."""
    return StoredStream(
        quality.quality_report(records), output_dir, key=["check_name", "metric"]
    )


def current_users(records: DataFrame, output_dir: str, as_of: date) -> StoredStream:
    """Build a stream of the latest record per user. Late-arriving records never overwrite newer ones."""
    return StoredStream(
        users.current_users(records, as_of), output_dir, key=["id"], large_state=True
    )


def high_value_users(
    records: DataFrame, history: DataFrame, output_dir: str, as_of: date
) -> StoredStream:
    """Filter incoming records by the exact high-value thresholds computed from the raw records in ``history``.

    The first run persists the thresholds and ``as_of``, the reference date for the underlying account ages.
    Later runs reuse the stored values, even if ``history`` has grown.
    """
    thresholds, as_of = _load_or_compute_cuts(
        history, posixpath.join(output_dir, "cuts"), as_of
    )
    return StoredStream(
        segments.high_value_users(users.clean_users(records, as_of), thresholds),
        output_dir,
    )


def _load_or_compute_cuts(
    history: DataFrame, path: str, as_of: date
) -> tuple[segments.SegmentThresholds, date]:
    spark = history.sparkSession
    table = BatchTable(
        spark, path, StructType.fromDDL(f"cuts {segments.THRESHOLDS_TYPE}, as_of DATE")
    )
    if table.batches():
        stored_row = table.read().drop(BATCH).first()
        return segments.SegmentThresholds(*stored_row.cuts), stored_row.as_of
    thresholds = segments.compute_thresholds(users.clean_users(history, as_of))
    df = spark.range(0, 1, numPartitions=1).select(
        thresholds.column().alias("cuts"), lit(as_of).alias("as_of")
    )
    table.write("fixed", df)
    return thresholds, as_of
