"""Top-k rankings and share-of-total calculations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    posexplode,
    row_number,
    sort_array,
    struct,
)


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order``, with their 1-based rank in ``place``.

    Spark applies the limit within each task before the shuffle, so no task receives all rows of a large group.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).where(col("place") <= k)


def top_k_groups(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent ``key`` values as ``place, key, n``. Ties sort ascending, nulls first."""
    top_counts = count_rows(df, [key]).orderBy(desc("n"), key).limit(k)
    ranking = top_counts.agg(
        sort_array(collect_list(struct(-col("n"), key, "n"))).alias("ranking")
    )
    ranked = ranking.select(posexplode("ranking").alias("index", "group"))
    return ranked.select(
        (col("index") + 1).alias("place"), col("group")[key].alias(key), "group.n"
    )


def count_rows(df: DataFrame, by: Sequence[Column | str], name: str = "n") -> DataFrame:
    """Count the rows in each group, including null keys. If ``by`` is empty, return one row with the total."""
    return df.groupBy(*by).agg(count("*").alias(name))


def share_of_group(amount_col: str, by: Sequence[str]) -> Column:
    """Return ``amount_col`` as a fraction of its group total. Intended for pre-aggregated rows."""
    return col(amount_col) / F.sum(amount_col).over(Window.partitionBy(*by))
