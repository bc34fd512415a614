"""Named queries that mine itemsets, rules, sequences and the co-purchase graph. Patterns are comma-separated."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size

from tillscope.analyses import associations, journeys, products
from tillscope.defaults import ITEMSET_SUPPORT, PAYMENT_RULES, REFUND_RULES, SEED
from tillscope.operators import itemsets
from tillscope.operators.growth import support
from tillscope.plans.inputs import ShopTables, write_and_read_json
from tillscope.sources.json_files import stringify_arrays
from tillscope.workspace import materialize_columns

HOLDOUT_SPLIT = date(2024, 1, 1)
SUPPORT_ERROR = 0.005


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct leaf categories purchased by each user."""
    baskets = _leaf_baskets(spark, data_dir)
    return baskets.select(
        "id", col("items").alias("categories"), size("items").alias("n_categories")
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets of main categories with at least 2% support across user baskets."""
    baskets = associations.build_user_baskets(
        ShopTables(spark, data_dir).lines(), "main_category"
    )
    frequent = itemsets.frequent_itemsets(baskets, ITEMSET_SUPPORT)
    return _format_itemsets(frequent, "freq", support().alias("support"))


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of leaf categories that have no frequent superset."""
    frequent = itemsets.frequent_itemsets(
        _leaf_baskets(spark, data_dir), ITEMSET_SUPPORT
    )
    return _format_itemsets(itemsets.maximal_itemsets(frequent), "freq")


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of leaf categories, estimating support from a deterministic sample of users."""
    frequent = itemsets.sampled_itemsets(
        _leaf_baskets(spark, data_dir), "id", ITEMSET_SUPPORT, SUPPORT_ERROR, SEED
    )
    return _format_itemsets(frequent, support().alias("support"))


def category_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mine rules between electronics and the other categories recorded on purchases, and write them as JSON Lines."""
    return write_and_read_json(
        associations.mine_category_rules(
            ShopTables(spark, data_dir).stated_purchases()
        ),
        output_dir,
    )


def cross_level_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine electronics rules across main and leaf categories, for both per-user and per-purchase baskets."""
    keys = ("id", "purchase_id")
    lines = materialize_columns(
        ShopTables(spark, data_dir)
        .lines()
        .select(*keys, *associations.CATEGORY_LEVELS.values())
    )
    by_user, by_purchase = (
        associations.mine_cross_level_rules(lines, key).select(
            lit(key).alias("basket_key"), "*"
        )
        for key in keys
    )
    return stringify_arrays(by_user.unionByName(by_purchase))


def payment_basket_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mine rules among main categories with one basket per payment method, and write them as JSON Lines."""
    return write_and_read_json(
        associations.payment_basket_rules(ShopTables(spark, data_dir).lines()),
        output_dir,
    )


def closed_payment_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine closed itemsets of main categories, a compact set from which all payment basket rules can be derived."""
    baskets = associations.build_payment_baskets(ShopTables(spark, data_dir).lines())
    closed = itemsets.closed_itemsets(
        itemsets.frequent_itemsets(baskets, PAYMENT_RULES.support)
    )
    return _format_itemsets(closed, "freq")


def payment_category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules between payment methods and main categories, in both directions."""
    return stringify_arrays(
        associations.mine_payment_category_rules(ShopTables(spark, data_dir).lines())
    )


def refund_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mine rules among each user's refunded main categories, and write them as JSON Lines."""
    return write_and_read_json(
        associations.refund_rules(ShopTables(spark, data_dir).lines()), output_dir
    )


def refund_rule_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refund rules with a statistical significance test for each."""
    baskets = associations.build_refund_baskets(ShopTables(spark, data_dir).lines())
    return stringify_arrays(
        associations.compute_rule_significance(baskets, REFUND_RULES)
    )


def refund_driver_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of main categories and payment method that are frequently refunded."""
    return stringify_arrays(
        associations.mine_refund_driver_rules(ShopTables(spark, data_dir).lines())
    )


def leaf_category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules among leaf categories within a single purchase."""
    return stringify_arrays(
        associations.mine_leaf_category_rules(
            ShopTables(spark, data_dir).catalog_lines()
        )
    )


def quarterly_category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules among main categories per calendar quarter to show seasonality."""
    return stringify_arrays(
        associations.mine_quarterly_category_rules(ShopTables(spark, data_dir).lines())
    )


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use association rules to recommend main categories that each user has not yet purchased."""
    return associations.recommend_categories(ShopTables(spark, data_dir).lines())


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules from purchases before 2024 and evaluate them on a holdout set of later purchases."""
    return stringify_arrays(
        associations.evaluate_rules_on_holdout(
            ShopTables(spark, data_dir).lines(), HOLDOUT_SPLIT
        )
    )


def user_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's full sequence of purchased items as numbered steps."""
    return journeys.build_user_sequences(ShopTables(spark, data_dir).lines())


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive main categories in users' purchase sequences."""
    return journeys.compute_category_transitions(ShopTables(spark, data_dir).lines())


def purchase_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mine frequent sequences of up to five main categories, and write them as JSON Lines."""
    return write_and_read_json(
        journeys.purchase_sequences(_materialize_steps(spark, data_dir)), output_dir
    )


def sequential_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules predicting the main category that most users purchase after each frequent sequence."""
    return stringify_arrays(
        journeys.mine_sequential_rules(_materialize_steps(spark, data_dir))
    )


def daily_basket_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences in which each step is a daily basket."""
    return stringify_arrays(
        journeys.mine_daily_basket_sequences(ShopTables(spark, data_dir).lines())
    )


def gap_limited_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences whose consecutive steps are at most 30 days apart."""
    return stringify_arrays(
        journeys.mine_gap_constrained_sequences(ShopTables(spark, data_dir).lines())
    )


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product."""
    return products.find_co_purchased_products(ShopTables(spark, data_dir).purchases())


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of frequently co-purchased products."""
    return products.find_product_bundles(ShopTables(spark, data_dir).purchases())


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return products.compute_product_centrality(ShopTables(spark, data_dir).purchases())


def _materialize_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_columns(
        ShopTables(spark, data_dir).lines().select("id", *journeys.STEP_ORDER)
    )


def _leaf_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return associations.build_user_baskets(
        ShopTables(spark, data_dir).catalog_lines(), "category"
    )


def _format_itemsets(itemsets_df: DataFrame, *metrics: Column | str) -> DataFrame:
    return itemsets_df.select(
        array_join("items", ",").alias("itemset"),
        size("items").alias("n_items"),
        *metrics
    )
