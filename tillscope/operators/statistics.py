"""Single-pass descriptive statistics."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    explode,
    inline,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tillscope.functions.numbers import finite
from tillscope.operators.ranking import count_rows


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one ``column_name, n, mean, stddev, min_value, max_value`` row per column, using only finite values."""
    finite_df = df.select(*(finite(col(column)).alias(column) for column in columns))
    summaries = [
        struct(
            lit(column).alias("column_name"),
            count(column).alias("n"),
            avg(column).alias("mean"),
            stddev_samp(column).alias("stddev"),
            F.min(column).alias("min_value"),
            F.max(column).alias("max_value"),
        )
        for column in columns
    ]
    return finite_df.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def describe_string_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one ``column_name, n, n_distinct, min_value, max_value`` row per string column, ignoring nulls."""
    counts = _append_null_row(count_rows(df, columns))
    unpivoted = counts.unpivot(["n"], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name").agg(
        F.sum(when(col("value").isNotNull(), col("n")).otherwise(0)).alias("n"),
        count_distinct("value").alias("n_distinct"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def correlations(
    df: DataFrame, columns: Sequence[str], populations: Mapping[str, Column]
) -> DataFrame:
    """Compute pairwise Pearson correlations as ``population, column_a, column_b, n, correlation``.

    ``populations`` maps names to filter conditions, which may overlap. Each pair uses the ``n`` rows where
    both values are finite. The correlation is null if either column is constant over those rows.
    """
    memberships = array(
        *(when(condition, name) for name, condition in populations.items())
    )
    finite_df = df.select(
        memberships.alias("_populations"),
        *(finite(col(name)).alias(name) for name in columns)
    )
    pairs = [
        struct(
            lit(a).alias("column_a"),
            lit(b).alias("column_b"),
            col(a).alias("a"),
            col(b).alias("b"),
        )
        for a, b in combinations(columns, 2)
    ]
    both_not_null = col("a").isNotNull() & col("b").isNotNull()
    observations = (
        _append_null_row(finite_df)
        .select(
            explode(coalesce("_populations", lit(list(populations)))).alias(
                "population"
            ),
            *columns
        )
        .where(col("population").isNotNull())
        .select("population", inline(array(*pairs)))
        .withColumns(
            {"a": when(both_not_null, col("a")), "b": when(both_not_null, col("b"))}
        )
    )
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return observations.groupBy("population", "column_a", "column_b").agg(
        count("a").alias("n"), when(has_variance, pearson).alias("correlation")
    )


def _append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that empty groups appear in the output without affecting any statistic."""
    return df.unionByName(
        df.sparkSession.range(0, 1, numPartitions=1).select(), allowMissingColumns=True
    )
