"""Level-wise pattern growth, shared by the itemset and sequence miners.

Each pass scans the records, matches them to the frequent patterns they contain, and counts the one-item
extensions. Only partial counts are shuffled, not the records (count distribution, Agrawal and Shafer
1996). Unlike FP-growth and PrefixSpan, no task ever holds all the records that share an item.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_position,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    transform,
)
from pyspark.sql.types import ArrayType

from tillscope.operators.joins import broadcast_if_small, null_safe_join
from tillscope.workspace import materialize_and_count

logger = logging.getLogger(__name__)

ExtendFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ItemVocabulary:
    """Items that can appear in a frequent pattern, encoded as zero-based integers in sorted order.

    Counting patterns of integer codes is about twice as fast as counting strings. ``total`` is the total
    weight of the source records.
    """

    items: Column
    size: int
    total: int

    def within(self, items: Column) -> Column:
        """Return the distinct ``items`` that are in the vocabulary, preserving input order."""
        return array_intersect(items, self.items)

    def code(self, item: Column) -> Column:
        """Encode a vocabulary item as its integer code."""
        return array_position(self.items, item).cast("int") - 1

    def decode(self, codes: Column) -> Column:
        """Decode an array of integer codes into items."""
        return transform(codes, lambda code: self.items[code])


def build_item_vocabulary(
    records: DataFrame,
    total_weight: int,
    items: Column,
    min_support: float,
    by: Sequence[str] = (),
) -> ItemVocabulary:
    """Build a vocabulary of the ``items`` that meet ``min_support`` in any group of ``records``.

    Each group contributes at most ``mean items per record / min_support`` items, regardless of its record count.
    """
    validate_min_support(min_support)
    exploded = records.select(
        *by, "weight", explode(array_distinct(items)).alias("item")
    )
    counts = exploded.groupBy(*by, "item").agg(F.sum("weight").alias("freq"))
    frequent = with_total(counts, records, total_weight, by).where(
        (support() >= min_support) & col("item").isNotNull()
    )
    values = sorted({row.item for row in frequent.select("item").collect()})
    return ItemVocabulary(
        lit(values).cast(ArrayType(exploded.schema["item"].dataType)),
        len(values),
        total_weight,
    )


def grow_patterns(
    records: DataFrame,
    total_weight: int,
    extend: ExtendFn,
    min_support: float,
    max_items: int | None = None,
    by: Sequence[str] = (),
    finish: ExtendFn | None = None,
    prune: ExtendFn | None = None,
) -> DataFrame:
    """Mine the encoded patterns that meet ``min_support`` in each group, returning ``*by, items, freq, total``.

    Args:
        records: Materialized rows with a ``weight`` (the number of records each row represents) and any
            state ``extend`` needs for the empty pattern.
        total_weight: Sum of all record weights.
        extend: Takes one row per record and matched pattern. Returns one row for each encoded ``item``
            that extends the pattern in that record, with the state updated and other columns preserved.
        min_support: Minimum fraction of the group's records, by weight, that must contain a pattern.
        max_items: Maximum pattern length. Unlimited by default.
        by: Grouping columns. Groups are mined independently within the same passes.
        finish: A cheaper ``extend`` for level ``max_items``, after which no state is needed. Returns
            ``node, item, weight`` rows, which may be pre-aggregated by pattern.
        prune: Takes the counted patterns of one level, with their ``items`` and last ``item``, and returns those
            to keep and extend.
    """
    validate_min_support(min_support)
    if max_items is not None and max_items < 1:
        raise ValueError("max_items must be at least 1")
    levels, matches, parents = [], records, None
    # Assign each frequent pattern an ID, ``node``, so later passes aggregate and join on compact keys.
    keys = list(by)
    while True:
        candidates = (
            finish(matches)
            if finish and levels and len(levels) + 1 == max_items
            else extend(matches)
        )
        counts = candidates.groupBy(*keys, "item").agg(F.sum("weight").alias("freq"))
        if parents is None:
            patterns = with_total(counts, records, total_weight, by).withColumn(
                "items", array("item")
            )
        else:
            patterns = counts.join(parents, "node").withColumn(
                "items", array_append("items", col("item"))
            )
        pruned = prune(patterns) if prune else patterns
        with_ids = pruned.where(support() >= min_support).withColumn(
            "child", monotonically_increasing_id()
        )
        level, n_frequent = materialize_and_count(with_ids)
        levels.append(level.select(*by, "items", "freq", "total"))
        if len(levels) == max_items or n_frequent == 0:
            return reduce(DataFrame.unionByName, levels)
        logger.info(
            "Extending %d frequent patterns of length %d", n_frequent, len(levels)
        )
        frequent = broadcast_if_small(level.select(*keys, "item", "child"), n_frequent)
        frequent_matches = null_safe_join(candidates, frequent, [*keys, "item"])
        matches = frequent_matches.drop(*keys, "item").withColumnRenamed(
            "child", "node"
        )
        parents = broadcast_if_small(
            level.select(*by, "items", "total", col("child").alias("node")), n_frequent
        )
        keys = ["node"]


def with_total(
    counts: DataFrame, records: DataFrame, total_weight: int, by: Sequence[str]
) -> DataFrame:
    """Add a ``total`` column to ``counts``: the group's weight in ``records``, or ``total_weight`` if ungrouped."""
    if by:
        return null_safe_join(
            counts, records.groupBy(*by).agg(F.sum("weight").alias("total")), by
        )
    return counts.withColumn("total", lit(total_weight).cast("bigint"))


def support() -> Column:
    """Return the fraction of records that contain a pattern."""
    return col("freq") / col("total")


def validate_min_support(min_support: float) -> None:
    """Raise ``ValueError`` for a threshold outside (0, 1], which would match every possible pattern or none."""
    if not 0 < min_support <= 1:
        raise ValueError("min_support must be above 0 and at most 1")
