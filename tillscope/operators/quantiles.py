"""Exact and approximate quantiles of several columns in one pass.

The cut point for a probability ``p`` is always an observed value: the smallest with at least that fraction
of the non-null values at or below it. The ``shares`` arguments list these probabilities.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from tillscope.operators.ordered import with_running_total
from tillscope.operators.ranking import count_rows

RANK_ERROR = 0.001


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    shares: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``*by, column_name, n, cuts`` per group and column with values, with ``cuts`` in ``shares`` order.

    Spark's built-in exact percentile holds all distinct values of a group in one task's memory. This
    instead counts each distinct value and computes a distributed running total of the counts.
    """
    group_cols = [*by, "column_name"]
    value_counts = count_rows(
        _unpivot_values(rows, columns, by), [*group_cols, "value"]
    )
    cumulative_counts = with_running_total(
        value_counts, group_cols, ["value"], col("n")
    )
    cdf = col("running") / col("total")
    cuts = [F.min(when(cdf >= probability, col("value"))) for probability in shares]
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n"), array(*cuts).alias("cuts")
    )


def approximate_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    shares: Sequence[float],
    by: Sequence[str] = (),
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Approximate :func:`exact_quantiles` to within a relative ``rank_error``. Only sketches are shuffled."""
    cuts = percentile_approx(
        "value",
        [float(probability) for probability in shares],
        math.ceil(1 / rank_error),
    )
    values = _unpivot_values(rows, columns, by)
    return values.groupBy(*by, "column_name").agg(
        count("*").alias("n"), cuts.alias("cuts")
    )


def quantile_cuts(
    rows: DataFrame, columns: Sequence[str], shares: Sequence[float], exact: bool = True
) -> dict[tuple[str, float], float]:
    """Collect cut points to the driver, keyed by column and probability. Columns without values are omitted.

    Used as literals in a later filter, they avoid a join and allow predicate pushdown.
    """
    quantiles = (exact_quantiles if exact else approximate_quantiles)(
        rows, columns, shares
    )
    return {
        (row.column_name, probability): cut
        for row in quantiles.collect()
        for probability, cut in zip(shares, row.cuts, strict=True)
    }


def count_cuts_exceeded(
    column: str, cuts: Mapping[tuple[str, float], float], shares: Sequence[float]
) -> Column:
    """Count the :func:`quantile_cuts` that the value of ``column`` strictly exceeds. Null values yield null."""
    return sum(
        (col(column) > cuts.get((column, probability))).cast("int")
        for probability in shares
    )


def percentile_table(
    rows: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return approximate percentiles in long format: ``*by, column_name, percentile, n, cut``."""
    quantiles = approximate_quantiles(
        rows, columns, [percentile / 100 for percentile in percentiles], by
    )
    cuts_by_percentile = map_from_arrays(lit(list(percentiles)), "cuts")
    cuts = quantiles.select(
        *by, "column_name", "n", explode(cuts_by_percentile).alias("percentile", "cut")
    )
    return cuts.select(*by, "column_name", "percentile", "n", "cut")


def _unpivot_values(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    numeric_df = rows.select(*by, *(col(column).cast("double") for column in columns))
    return numeric_df.unpivot(list(by), list(columns), "column_name", "value").where(
        col("value").isNotNull()
    )
