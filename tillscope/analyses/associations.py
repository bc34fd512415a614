"""Association rule mining over categories, payment methods and refunds.

Rules are ``antecedent, consequent, support, confidence, lift`` rows whose antecedent is a sorted array.
For per-user baskets, all lines with a null id are treated as a single user.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    quarter,
    size,
    sort_array,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tillscope import defaults
from tillscope.defaults import RuleThresholds
from tillscope.functions.labels import is_refund
from tillscope.operators.itemsets import (
    association_rules,
    build_baskets,
    build_pruned_baskets,
    frequent_itemsets,
    filter_rules_by_item,
)
from tillscope.operators.joins import broadcast_if_small, prepare_lookup_table
from tillscope.operators.ranking import count_rows
from tillscope.workspace import materialize

REFUND_ITEM = "refund"
# Maps item prefix to column name for each level of the category hierarchy, from the top down.
CATEGORY_LEVELS = {"main": "main_category", "leaf": "category"}


def mine_rules(
    baskets: DataFrame, thresholds: RuleThresholds, by: Sequence[str] = ()
) -> DataFrame:
    """Mine association rules that meet ``thresholds`` from ``baskets``, separately for each ``by`` group."""
    return association_rules(
        frequent_itemsets(baskets, thresholds.support, by), thresholds.confidence, by
    )


def build_user_baskets(lines: DataFrame, category_col: str) -> DataFrame:
    """Collect each user's distinct values of ``category_col`` (``category`` or ``main_category``)."""
    return build_baskets(lines, ["id"], category_col)


def mine_category_rules(
    purchases: DataFrame,
    target_item: str = defaults.ELECTRONICS,
    thresholds: RuleThresholds = defaults.CATEGORY_RULES,
    key: str = "id",
    item: str = "stated_category",
) -> DataFrame:
    """Mine rules involving ``target_item`` from the ``item`` values of non-empty purchases, grouped by ``key``."""
    categorized = purchases.withColumn("stated", when(size("item_ids") > 0, col(item)))
    baskets = build_pruned_baskets(categorized, [key], "stated", thresholds.support)
    return filter_rules_by_item(mine_rules(baskets, thresholds), target_item)


def mine_cross_level_rules(
    lines: DataFrame,
    key: str = "id",
    levels: Mapping[str, str] = CATEGORY_LEVELS,
    target_item: str = f"main={defaults.ELECTRONICS}",
    thresholds: RuleThresholds = defaults.CATEGORY_RULES,
) -> DataFrame:
    """Mine rules involving ``target_item`` or its descendants from ``label=value`` items across all ``levels``.

    There is one basket per ``key``. Rules containing both an item and its ancestor are redundant and are
    excluded (Srikant and Agrawal, 1995). ``lines`` is scanned twice, so it should be materialized.
    """
    path = array(
        *(concat(lit(f"{label}="), column) for label, column in levels.items())
    )
    items = lines.select(key, explode(path).alias("item"))
    baskets = build_pruned_baskets(items, [key], "item", thresholds.support)
    paths = (
        lines.select(*levels.values())
        .distinct()
        .select(array_compact(path).alias("path"))
    )
    nodes = paths.select("path", posexplode("path").alias("depth", "item"))
    ancestors = prepare_lookup_table(
        nodes.select(
            "item", explode(F.slice("path", 1, col("depth"))).alias("above")
        ).distinct()
    )
    itemsets = frequent_itemsets(baskets, thresholds.support, apart=ancestors)
    itemset_stats = (
        itemsets.withColumn("item", explode("items"))
        .join(ancestors, "item", "left")
        .groupBy(itemsets.columns)
        .agg(
            count_if(array_contains("items", col("above"))).alias("n_implied"),
            count_if(lit(target_item).isin(col("item"), col("above"))).alias("n_focal"),
        )
    )
    pruned = materialize(itemset_stats.where("n_implied = 0"))
    rule_items = sort_array(array_append("antecedent", col("consequent")))
    targets = pruned.where("n_focal > 0").select(col("items").alias("focal"))
    return association_rules(pruned, thresholds.confidence).join(
        targets, rule_items == col("focal"), "left_semi"
    )


def build_payment_baskets(lines: DataFrame) -> DataFrame:
    """Build one basket of main categories per non-null payment method."""
    return build_baskets(
        _filter_known_payment_method(lines), ["payment_method"], "main_category"
    )


def payment_basket_rules(
    lines: DataFrame, thresholds: RuleThresholds = defaults.PAYMENT_RULES
) -> DataFrame:
    """Mine rules between main categories, using one basket per payment method.

    There are few such baskets, and on large datasets each contains every category. To analyze how payment
    methods relate to categories, use :func:`mine_payment_category_rules`.
    """
    return mine_rules(build_payment_baskets(lines), thresholds)


def mine_payment_category_rules(
    lines: DataFrame, thresholds: RuleThresholds = defaults.PAYMENT_RULES
) -> DataFrame:
    """Mine rules from ``pay=`` methods to ``cat=`` main categories and vice versa; each line is a two-item basket."""
    return mine_rules(
        _filter_known_payment_method(lines).select(
            array(_category_item(), _payment_item()).alias("items")
        ),
        thresholds,
    )


def build_refund_baskets(lines: DataFrame) -> DataFrame:
    """Build per-user baskets of fully or partially refunded main categories. Also supports streaming input."""
    return build_user_baskets(
        lines.where(is_refund(col("purchase_status"))), "main_category"
    )


def refund_rules(
    lines: DataFrame, thresholds: RuleThresholds = defaults.REFUND_RULES
) -> DataFrame:
    """Mine rules between each user's refunded main categories. Support is relative to users with a refund."""
    return mine_rules(build_refund_baskets(lines), thresholds)


def mine_refund_driver_rules(
    lines: DataFrame, thresholds: RuleThresholds = defaults.REFUND_RULES
) -> DataFrame:
    """Mine rules that predict a refund from a purchase's main categories and payment method, over all purchases."""
    items = array(
        _category_item(),
        _payment_item(),
        when(is_refund(col("purchase_status")), REFUND_ITEM),
    )
    baskets = build_baskets(
        lines.select("purchase_id", explode(items).alias("trait")),
        ["purchase_id"],
        "trait",
    )
    return mine_rules(baskets, thresholds).where(col("consequent") == REFUND_ITEM)


def mine_leaf_category_rules(
    lines: DataFrame, thresholds: RuleThresholds = defaults.SAME_PURCHASE_RULES
) -> DataFrame:
    """Mine rules between leaf categories that occur in the same purchase."""
    return mine_rules(build_baskets(lines, ["purchase_id"], "category"), thresholds)


def mine_quarterly_category_rules(
    lines: DataFrame, thresholds: RuleThresholds = defaults.CATEGORY_RULES
) -> DataFrame:
    """Mine rules between users' main categories for each calendar ``quarter``, pooled across years."""
    dated_lines = lines.withColumn("quarter", quarter("purchase_date")).where(
        col("quarter").isNotNull()
    )
    return mine_rules(
        build_baskets(dated_lines, ["quarter", "id"], "main_category"),
        thresholds,
        ["quarter"],
    )


def recommend_categories(
    lines: DataFrame, thresholds: RuleThresholds = defaults.CATEGORY_RULES
) -> DataFrame:
    """Recommend main categories each user has not purchased, as ``id, suggested, n_rules, confidence`` rows.

    Association rules are matched once per distinct basket, and the results are joined back to users.
    """
    baskets = materialize(build_user_baskets(lines, "main_category"))
    recommendations = prepare_lookup_table(
        _join_matching_rules(
            baskets.select("items").distinct(),
            materialize(mine_rules(baskets, thresholds)),
        )
        .where(~array_contains("items", col("consequent")))
        .groupBy("items", col("consequent").alias("suggested"))
        .agg(count("*").alias("n_rules"), F.max("confidence").alias("confidence"))
    )
    return (
        baskets.where(col("id").isNotNull())
        .join(recommendations, "items")
        .drop("items")
    )


def evaluate_rules_on_holdout(
    lines: DataFrame,
    split_date: date,
    thresholds: RuleThresholds = defaults.CATEGORY_RULES,
) -> DataFrame:
    """Mine rules between users' main categories before ``split_date`` and evaluate them on a holdout set.

    Holdout support and confidence are computed from purchases on or after ``split_date``.
    """
    split_lines = lines.withColumn("later", col("purchase_date") >= split_date).where(
        col("later").isNotNull()
    )
    baskets = materialize(
        build_baskets(split_lines, ["later", "id"], "main_category").drop("id")
    )
    rules = materialize(
        mine_rules(baskets.where(~col("later")), thresholds).drop("lift")
    )
    holdout = baskets.where("later")
    rule_keys = ["antecedent", "consequent"]
    matches = _join_matching_rules(
        count_rows(holdout, ["items"]), rules.select(*rule_keys)
    )
    holdout_counts = matches.groupBy(*rule_keys).agg(
        F.sum("n").alias("applied"),
        F.sum(when(array_contains("items", col("consequent")), col("n"))).alias("held"),
    )
    return rules.join(holdout_counts, rule_keys, "left").select(
        *rules.columns,
        try_divide(zeroifnull("held"), lit(holdout.count())).alias("later_support"),
        (zeroifnull("held") / col("applied")).alias("later_confidence"),
    )


def compute_rule_significance(
    baskets: DataFrame, thresholds: RuleThresholds, alpha: float = 0.05
) -> DataFrame:
    """Mine rules from ``baskets`` and test each for statistical significance.

    ``z_score`` is the number of standard errors by which support exceeds its expected value under independence.
    A rule is ``significant`` if it passes a one-sided test at level ``alpha``. The Bonferroni correction covers all
    candidate rules from the frequent itemsets, because the confidence filter selects among them using the same data.
    An antecedent or consequent present in every basket has zero variance and yields a null score.
    """
    itemsets = frequent_itemsets(baskets, thresholds.support)
    rules = association_rules(itemsets, thresholds.confidence)
    candidates_per_itemset = when(size("items") > 1, size("items"))
    n_baskets, n_candidates = itemsets.select(
        zeroifnull(F.max("total")), F.sum(candidates_per_itemset)
    ).first()
    critical_z = NormalDist().inv_cdf(1 - alpha / (n_candidates or 1))
    # Round to recover exact counts, so an antecedent or consequent present in every basket has a support of exactly 1.
    p_lhs, p_rhs = (
        F.round(col(numerator) / col(denominator) * n_baskets) / n_baskets
        for numerator, denominator in (
            ("support", "confidence"),
            ("confidence", "lift"),
        )
    )
    variance = p_lhs * (1 - p_lhs) * p_rhs * (1 - p_rhs) / n_baskets
    scored = rules.withColumn(
        "z_score", try_divide(col("support") - p_lhs * p_rhs, sqrt(variance))
    )
    return scored.withColumn(
        "significant", coalesce(col("z_score") > critical_z, lit(False))
    )


def _join_matching_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to the rules whose antecedent it contains.

    The first antecedent item is the join key. ``rules`` should be materialized.
    """
    keyed_rules = broadcast_if_small(
        rules.withColumn("first_item", col("antecedent")[0]), rules.count()
    )
    joined = baskets.withColumn("first_item", explode("items")).join(
        keyed_rules, "first_item"
    )
    return joined.where(size(array_except("antecedent", "items")) == 0)


def _filter_known_payment_method(lines: DataFrame) -> DataFrame:
    return lines.where(col("payment_method").isNotNull())


def _category_item() -> Column:
    return concat(lit("cat="), "main_category")


def _payment_item() -> Column:
    return concat(lit("pay="), "payment_method")
