"""Equal-width histograms and density grids for charting datasets of any size.

Each scans its input twice, for the range and for the counts, so materialize inputs that are expensive to compute.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    lit,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from tillscope.functions.numbers import finite, is_finite
from tillscope.operators.ranking import count_rows

BinEdges = Mapping[str, Sequence[float]]


def compute_bin_edges(df: DataFrame, columns: Sequence[str], bins: int) -> BinEdges:
    """Compute ``bins + 1`` evenly spaced edges over each column's finite range.

    A constant column's range is first widened by 0.5 on each side. A column with no finite values gets no edges.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    values = [finite(col(column)) for column in columns]
    ranges = df.select(*(array(F.min(value), F.max(value)) for value in values)).first()
    return {
        column: [] if low is None else _equal_width_edges(low, high, bins)
        for column, (low, high) in zip(columns, ranges, strict=True)
    }


def histogram(df: DataFrame, edges: BinEdges) -> DataFrame:
    """Return one ``column_name, bin, lo, hi, n`` row per bin for each column in ``edges``, including empty bins.

    Bins are numbered from 1 and cover ``[lo, hi)``, except the last, which also includes ``hi``.
    """
    binned = df.select(
        *(_bin_number(column, edges[column]).alias(column) for column in edges)
    )
    counts = count_rows(
        binned.unpivot([], list(edges), "column_name", "bin"), ["column_name", "bin"]
    )
    ranges = [
        struct(
            lit(column).alias("column_name"),
            _double_array(edges[column]).alias("edges"),
        )
        for column in edges
    ]
    bins = (
        df.sparkSession.tvf.inline(array(*ranges))
        .select("*", posexplode("edges").alias("bin", "hi"))
        .where(col("bin") > 0)
    )
    return bins.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        element_at("edges", col("bin")).alias("lo"),
        "hi",
        zeroifnull("n").alias("n"),
    )


def scatter_density(df: DataFrame, x: str, y: str, edges: BinEdges) -> DataFrame:
    """Return one ``x_bin, y_bin, n`` row per non-empty grid cell."""
    cells = df.select(
        _bin_number(x, edges[x]).alias("x_bin"), _bin_number(y, edges[y]).alias("y_bin")
    )
    return count_rows(cells.dropna(), ["x_bin", "y_bin"])


def _equal_width_edges(low: float, high: float, bins: int) -> list[float]:
    # Use exact decimal arithmetic so floating-point error cannot put a boundary value in the wrong bin.
    start, end = Fraction(repr(low)), Fraction(repr(high))
    if start == end:
        start, end = start - Fraction(1, 2), end + Fraction(1, 2)
    return [float(start + (end - start) * step / bins) for step in range(bins + 1)]


def _bin_number(column: str, edges: Sequence[float]) -> Column:
    value = col(column)
    lower_edges = F.filter(_double_array(edges[1:-1]), lambda edge: edge <= value)
    return when(is_finite(value), size(lower_edges) + 1)


def _double_array(values: Sequence[float]) -> Column:
    return lit(list(values)).cast("array<double>")
