"""Baskets, frequent itemsets and association rules.

A basket is a row whose ``items`` column is a sorted array of distinct, non-null values. Itemsets and
antecedents are also sorted arrays.
"""

import math
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    bit_or,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    explode_outer,
    expr,
    getbit,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillscope.functions.numbers import sum_or_zero
from tillscope.operators.growth import (
    ItemVocabulary,
    validate_min_support,
    build_item_vocabulary,
    grow_patterns,
    support,
    with_total,
)
from tillscope.operators.joins import (
    null_safe_join,
    prepare_lookup_table,
    choose_task_count,
)
from tillscope.operators.ranking import count_rows
from tillscope.workspace import (
    materialize,
    materialize_columns,
    materialize_and_count,
    materialize_measured,
)

# Up to this many subsets across all distinct baskets, single-pass enumeration is faster than level-wise growth.
MAX_LISTED_SUBSETS = 1_000_000
# Up to this many distinct items, baskets are aggregated as bitmasks with one bit per item.
MAX_MASKED_ITEMS = 256


def build_baskets(df: DataFrame, keys: Sequence[str], item: str) -> DataFrame:
    """Build one basket of distinct non-null ``item`` values per key, dropping empty baskets.

    Sets are aggregated map-side first, so the cost of a key is bounded by its number of distinct items.
    """
    baskets = df.groupBy(*keys).agg(sort_array(collect_set(item)).alias("items"))
    return baskets.where(size("items") > 0)


def build_pruned_baskets(
    df: DataFrame, keys: Sequence[str], item: str, min_support: float
) -> DataFrame:
    """Build baskets like :func:`build_baskets`, dropping items below ``min_support``.

    Intended for free-text items, whose cardinality per key is unbounded. Baskets left empty by pruning
    are retained so that support values do not change.
    """
    item_rows = materialize_columns(df.select(*keys, item)).where(col(item).isNotNull())
    values = [
        row[item]
        for row in item_rows.select(item)
        .distinct()
        .orderBy(item)
        .take(MAX_MASKED_ITEMS + 1)
    ]
    if 0 < len(values) <= MAX_MASKED_ITEMS:
        return _build_bitmask_baskets(item_rows, keys, item, values, min_support)
    deduped = materialize_columns(item_rows.distinct())
    n_baskets = max(deduped.select(*keys).distinct().count(), 1)
    frequent = prepare_lookup_table(
        count_rows(deduped, [item], "_holders").where(
            col("_holders") / n_baskets >= min_support
        )
    )
    frequent_item = when(col("_holders").isNotNull(), col(item))
    return (
        deduped.join(frequent, item, "left")
        .groupBy(*keys)
        .agg(sort_array(collect_list(frequent_item)).alias("items"))
    )


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float,
    by: Sequence[str] = (),
    apart: DataFrame | None = None,
) -> DataFrame:
    """Mine itemsets of any size that meet ``min_support``, returning ``*by, items, freq, total``.

    ``total`` is the number of baskets in the group. Identical baskets are deduplicated and weighted, so
    for low-cardinality items the mining cost is independent of the number of baskets.

    ``apart`` is a two-column DataFrame of item pairs to ignore. Itemsets containing such a pair may be
    pruned to avoid the cost of extending them.
    """
    validate_min_support(min_support)
    weighted_baskets, (total, n_subsets) = materialize_measured(
        count_rows(baskets, [*by, "items"], "weight"),
        sum_or_zero("weight"),
        sum_or_zero(2 ** size("items")),
    )
    if n_subsets <= MAX_LISTED_SUBSETS:
        return materialize(_count_all_subsets(weighted_baskets, total, min_support, by))
    vocabulary = build_item_vocabulary(
        weighted_baskets, total, col("items"), min_support, by
    )
    codes = transform(vocabulary.within(col("items")), vocabulary.code)
    records = weighted_baskets.repartition(choose_task_count(baskets)).withColumns(
        {"items": codes, "last": lit(-1)}
    )
    prune = None if apart is None else partial(_drop_excluded_pairs, apart, vocabulary)
    encoded_itemsets = grow_patterns(
        materialize(records), total, _extend_itemset, min_support, by=by, prune=prune
    )
    return encoded_itemsets.withColumn("items", vocabulary.decode(col("items")))


def sampled_itemsets(
    baskets: DataFrame, key: str, min_support: float, error: float, seed: int
) -> DataFrame:
    """Mine frequent itemsets from a deterministic sample of the baskets, selected by hashing ``key``.

    The sample is sized using Hoeffding's bound so that an itemset's estimated support is off by more than
    ``error`` with probability at most 1e-9. Inputs smaller than the sample size are mined in full.
    """
    sample_size = math.log(2 / 1e-9) / (2 * error**2)
    baskets, n_baskets = materialize_and_count(baskets)
    sample_fraction = sample_size / max(n_baskets, 1)
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2**53
    return frequent_itemsets(baskets.where(uniform_hash < sample_fraction), min_support)


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the frequent ``itemsets`` with no frequent superset. Checking immediate supersets is sufficient."""
    subsets = _explode_consequents(itemsets).select(col("antecedent").alias("items"))
    return itemsets.join(subsets.distinct(), "items", "left_anti")


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the frequent ``itemsets`` that have no superset with the same support."""
    subsets = _explode_consequents(itemsets).select(
        col("antecedent").alias("items"), "freq"
    )
    return itemsets.join(subsets.distinct(), ["items", "freq"], "left_anti")


def association_rules(
    itemsets: DataFrame, min_confidence: float, by: Sequence[str] = ()
) -> DataFrame:
    """Generate single-consequent rules as ``*by, antecedent, consequent, support, confidence, lift``."""
    antecedents = itemsets.select(
        *by, col("items").alias("antecedent"), col("freq").alias("antecedent_freq")
    )
    consequents = itemsets.where(size("items") == 1).select(
        *by, col("items")[0].alias("consequent"), col("freq").alias("consequent_freq")
    )
    confidence = col("freq") / col("antecedent_freq")
    rules = null_safe_join(
        _explode_consequents(itemsets), antecedents, [*by, "antecedent"]
    )
    return null_safe_join(
        rules.where(confidence >= min_confidence), consequents, [*by, "consequent"]
    ).select(
        *by,
        "antecedent",
        "consequent",
        support().alias("support"),
        confidence.alias("confidence"),
        (confidence / (col("consequent_freq") / col("total"))).alias("lift"),
    )


def filter_rules_by_item(rules: DataFrame, item: str) -> DataFrame:
    """Return the rules with ``item`` in the antecedent or as the consequent."""
    return rules.where(array_contains("antecedent", item) | (col("consequent") == item))


def _build_bitmask_baskets(
    df: DataFrame, keys: Sequence[str], item: str, values: list, min_support: float
) -> DataFrame:
    """Implement :func:`build_pruned_baskets` for low-cardinality items, given their sorted distinct ``values``.

    Bitmasks aggregate in place, needing one shuffle of a few 64-bit words per basket. Arrays would need a sort by key.
    """
    array_type = ArrayType(df.schema[item].dataType)
    word_cols = [f"_word_{index}" for index in range(math.ceil(len(values) / 64))]

    def decode_items(allowed: Collection) -> Column:
        """Decode a basket's bitmask into its ``allowed`` items, using one lookup table per four bits."""
        parts = [array().cast(ArrayType(array_type.elementType, containsNull=False))]
        for start in range(0, len(values), 4):
            nibble = {
                bit: lit(value)
                for bit, value in enumerate(values[start : start + 4])
                if value in allowed
            }
            if nibble:
                subsets = array(
                    *(
                        array(*(nibble[bit] for bit in nibble if mask >> bit & 1))
                        for mask in range(16)
                    )
                )
                parts.append(
                    subsets[
                        shiftright(word_cols[start // 64], start % 64).bitwiseAND(15)
                    ]
                )
        return concat(*parts).cast(array_type)

    code = array_position(lit(values).cast(array_type), col(item)).cast("int") - 1
    bits = (
        expr(f"if(_code DIV 64 = {index}, shiftleft(1L, _code % 64), 0L)")
        for index in range(len(word_cols))
    )
    mask_aggs = (
        bit_or(bit).alias(word_col)
        for word_col, bit in zip(word_cols, bits, strict=True)
    )
    masks = materialize_columns(
        df.withColumn("_code", code).groupBy(*keys).agg(*mask_aggs)
    )
    exploded = count_rows(masks, word_cols).select(
        explode_outer(decode_items(values)).alias("item"), "n"
    )
    n_baskets = masks.count()
    counts = exploded.groupBy("item").agg(F.sum("n")).collect()
    return masks.select(
        *keys,
        decode_items(
            {value for value, n in counts if n / n_baskets >= min_support}
        ).alias("items"),
    )


def _drop_excluded_pairs(
    pairs: DataFrame, alphabet: ItemVocabulary, patterns: DataFrame
) -> DataFrame:
    """Drop encoded ``patterns`` whose last ``item`` forms one of the ``pairs`` with another of their ``items``."""
    symmetric_pairs = pairs.toDF("_one", "_other").unionByName(
        pairs.toDF("_other", "_one")
    )
    has_other = array_contains(alphabet.decode(col("items")), col("_other"))
    return patterns.join(
        symmetric_pairs,
        (alphabet.items[col("item")] == col("_one")) & has_other,
        "left_anti",
    )


def _extend_itemset(matches: DataFrame) -> DataFrame:
    """Extend each match with every basket item after position ``last``, so each itemset is generated only once."""
    exploded = matches.select("*", posexplode("items").alias("position", "item"))
    return (
        exploded.where("position > last")
        .drop("last")
        .withColumnRenamed("position", "last")
    )


def _count_all_subsets(
    weighted_baskets: DataFrame, total: int, min_support: float, by: Sequence[str]
) -> DataFrame:
    masks = weighted_baskets.select(
        "*", explode(expr("sequence(0, shiftleft(1, size(items)) - 1)")).alias("mask")
    )
    subset = F.filter("items", lambda _, position: getbit("mask", position) == 1)
    counts = masks.groupBy(*by, subset.alias("items")).agg(
        F.sum("weight").alias("freq")
    )
    return with_total(counts, weighted_baskets, total, by).where(
        (size("items") > 0) & (support() >= min_support)
    )


def _explode_consequents(itemsets: DataFrame) -> DataFrame:
    exploded = itemsets.where(size("items") > 1).withColumn(
        "consequent", explode("items")
    )
    return exploded.withColumn("antecedent", array_remove("items", col("consequent")))
