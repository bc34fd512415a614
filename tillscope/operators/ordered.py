"""Skew-tolerant row numbers, running totals and lag values within groups of any size.

A plain window sends each group to one task. Here the largest groups are first range-partitioned into even
slices by sort order, so they span many tasks. The window is computed per slice and then corrected with
carry-over values from the group's other slices. Only groups that cross a slice boundary need a correction,
so there are at most two per slice, and they are safe to broadcast.

Rows are always sorted in ascending order, nulls first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillscope.operators.joins import null_safe_join, choose_task_count
from tillscope.operators.ranking import count_rows
from tillscope.workspace import materialize_columns, materialize_and_count

# A group of up to this many rows is not worth splitting.
SMALL_GROUP_ROWS = 200_000

_SLICE_COLUMN = "_slice"


def with_running_total(
    df: DataFrame, by: Sequence[str], order: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``running``, the group's cumulative sum of ``amount`` through the current row, and the group ``total``."""
    all_rows, sliced_rows = _slice_large_groups(df, by, order)
    group_window = Window.partitionBy(*by)
    preceding_slices = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sliced_rows.groupBy(*by, _SLICE_COLUMN)
        .agg(F.sum(amount).alias("_amount"))
        .withColumns(
            {
                "_earlier": F.sum("_amount").over(preceding_slices),
                "_total": F.sum("_amount").over(group_window),
                "_slices": count("*").over(group_window),
            }
        )
        .where(col("_slices") > 1)
    )
    slice_window = Window.partitionBy(*by, _SLICE_COLUMN).orderBy(*order)
    running_sum = F.sum(amount).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    slice_total = F.sum(amount).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return null_safe_join(
        all_rows, broadcast(offsets), [*by, _SLICE_COLUMN], "left"
    ).select(
        *df.columns,
        (zeroifnull("_earlier") + running_sum).alias("running"),
        coalesce("_total", slice_total).alias("total"),
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number the rows of each group from 1, in a 64-bit column called ``name``."""
    return with_running_total(df, by, order, lit(1)).select(
        *df.columns, col("running").alias(name)
    )


def with_previous(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add column ``name`` with the previous row's ``value_col`` in each group, or null for the first row."""
    all_rows, sliced_rows = _slice_large_groups(df, by, order)
    last_row = F.max(struct(*order, col(value_col).alias("_value")))
    boundary_values = (
        sliced_rows.groupBy(*by, _SLICE_COLUMN)
        .agg(last_row["_value"].alias("_last"))
        .select(
            *by,
            _SLICE_COLUMN,
            lag("_last")
            .over(Window.partitionBy(*by).orderBy(_SLICE_COLUMN))
            .alias("_earlier"),
        )
        .where(col("_earlier").isNotNull())
    )
    slice_window = Window.partitionBy(*by, _SLICE_COLUMN).orderBy(*order)
    previous = when(row_number().over(slice_window) == 1, col("_earlier")).otherwise(
        lag(value_col).over(slice_window)
    )
    joined = null_safe_join(
        all_rows, broadcast(boundary_values), [*by, _SLICE_COLUMN], "left"
    )
    return joined.select(*df.columns, previous.alias(name))


def _slice_large_groups(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign a slice ID to every row. Return a tuple of all rows and only the rows of sliced groups.

    Within a sliced group the ID increases with ``order``; every other group has a single ID. Up to as many
    groups are sliced as there are tasks, so no large unsliced group exceeds the average row count per task.
    """
    n_tasks = choose_task_count(df)
    df = materialize_columns(
        df.withColumn(_SLICE_COLUMN, pmod(F.hash(lit(0), *by), lit(n_tasks)))
    )
    keys = [*by, _SLICE_COLUMN]
    group_sizes = count_rows(df, keys, "_rows").where(col("_rows") > SMALL_GROUP_ROWS)
    large_groups, n_large_groups = materialize_and_count(
        group_sizes.orderBy(desc("_rows")).limit(n_tasks)
    )
    if not n_large_groups:
        return df, df.limit(0)
    unsliced, skewed = (
        null_safe_join(df, broadcast(large_groups), keys, how)
        for how in ("left_anti", "left_semi")
    )
    # Salt the sort key so that even identical rows can be split across slices. Range boundaries are
    # sampled, so materialize the result to keep them consistent for all downstream reads.
    salted = skewed.withColumn(_SLICE_COLUMN, F.hash(monotonically_increasing_id()))
    partitioned = salted.repartitionByRange(n_tasks, *by, *order, _SLICE_COLUMN)
    sliced = materialize_columns(
        partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())
    )
    return unsliced.unionByName(sliced).repartitionById(n_tasks, _SLICE_COLUMN), sliced
