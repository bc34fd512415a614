"""Join and partitioning helpers."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct

from tillscope.functions.columns import named
from tillscope.functions.numbers import sum_or_zero
from tillscope.workspace import materialize_measured

# Broadcast row limit. With a few numeric columns, this is tens of megabytes.
BROADCAST_ROWS = 500_000
# Broadcast size limit for rows of any width, measured on their values cast to strings.
BROADCAST_BYTES = 32 * 2**20
# A join key is hot if it accounts for more than 1 / HOT_KEYS of the rows, which also bounds the number of hot keys.
HOT_KEYS = 100_000
# Beyond this many shuffle partitions, the overhead of tiny blocks outweighs the reduction in spills.
MAX_SPLITS = 50_000
# A task can group and sort this many narrow rows in a few hundred megabytes.
TASK_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow ``df`` if ``n_rows`` is within the limit; otherwise the join shuffles."""
    return broadcast(df) if n_rows <= BROADCAST_ROWS else df


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for repeated joins, and broadcast it if it is within both the row and byte limits."""
    row_bytes = octet_length(struct(*map(named, df.columns)).cast("string"))
    materialized, (n_rows, n_bytes) = materialize_measured(
        df, F.count("*"), F.sum(row_bytes)
    )
    return (
        broadcast_if_small(materialized, n_rows)
        if (n_bytes or 0) <= BROADCAST_BYTES
        else materialized
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether Spark would auto-broadcast ``df`` based on its file sizes. Does not trigger a job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``df`` to a narrow ``lookup`` table without shuffling a hot key to a single task.

    ``lookup`` has one row per key, and the column named by ``count`` holds that key's row count in ``df``. A
    small lookup is broadcast in full. For a large one, only the hot keys are broadcast and the rest use a
    shuffle join; ``df`` is then scanned twice, so it should be materialized.
    """
    keys = list(keys)
    lookup, (n_keys, n_rows) = materialize_measured(
        lookup, F.count("*"), sum_or_zero(count)
    )
    if n_keys <= BROADCAST_ROWS:
        return df.join(broadcast(lookup.drop(count)), keys, how)
    hot_keys = broadcast(lookup.where(col(count) > n_rows / HOT_KEYS).drop(count))
    return df.join(hot_keys, keys).unionByName(
        df.join(hot_keys, keys, "left_anti").join(lookup.drop(count), keys, how)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys``, treating nulls as equal like ``groupBy`` does. Key columns appear once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    # A null-safe comparison doubles the width of a join key, so use it only for nullable keys.
    conditions = [
        (
            col(key).eqNullSafe(col(right_key))
            if right.schema[key].nullable
            else col(key) == col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def choose_task_count(df: DataFrame) -> int:
    """Choose the task count for a stage over ``df`` that adaptive query execution cannot size.

    Returns the maximum of the core count, the shuffle partition count and the largest scanned table's split count.
    """
    spark = df.sparkSession
    # Query the JVM because PySpark exposes neither a plan's input sizes nor config values parsed as bytes.
    sql_conf = spark._jsparkSession.sessionState().conf()
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    sizes = [int(scan.stats().sizeInBytes()) for scan in scans]
    max_scan_bytes = max(
        (size for size in sizes if size < sql_conf.defaultSizeInBytes()), default=0
    )
    n_splits = min(max_scan_bytes // sql_conf.filesMaxPartitionBytes(), MAX_SPLITS)
    return max(
        spark.sparkContext.defaultParallelism, sql_conf.numShufflePartitions(), n_splits
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition ``df`` by ``keys`` into enough partitions for downstream steps to fit ``n_rows`` rows in memory.

    Adaptive query execution sizes partitions by compressed bytes, a poor proxy for memory use. Aggregations
    and windows whose keys include ``keys`` need no further shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(n_cores, min(math.ceil(n_rows / TASK_ROWS), MAX_SPLITS)), *keys
    )
