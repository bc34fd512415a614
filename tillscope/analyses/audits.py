"""Data quality checks for the purchase records, the catalog and the fact table built from them."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    size,
    when,
    zeroifnull,
)

from tillscope.analyses.purchases import explode_items
from tillscope.functions.numbers import sum_or_zero
from tillscope.operators.ranking import count_rows


def find_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any of ``columns``, unchanged."""
    return df.where(reduce(or_, (col(column).isNull() for column in columns)))


def empty_baskets(outer_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one ``purchase_id, id, n_items, reason`` row per purchase that has no category to mine.

    The reason is ``unreadable`` or ``no_items``, both of which also exclude the purchase from the fact table, or
    ``no_category`` if none of its items has a category in the catalog. ``outer_lines`` is the output of
    :func:`~tillscope.analyses.purchases.build_purchase_lines_outer`; only its few uncategorized rows are shuffled.
    """
    categorized_items = catalog.where(col("category").isNotNull()).select(
        col("product_id").alias("item_id")
    )
    reason = (
        when(col("n_items") > 0, "no_category")
        .when(col("n_items") == 0, "no_items")
        .otherwise("unreadable")
    )
    return (
        outer_lines.where(col("category").isNull())
        # A product with duplicate catalog entries may have a category in another entry.
        .join(categorized_items, "item_id", "left_anti")
        .groupBy("purchase_id", "id", "n_items")
        .agg(count_distinct("item_pos").alias("n_undescribed"))
        .where(col("n_undescribed") == zeroifnull("n_items"))
        .select(
            "purchase_id",
            "id",
            zeroifnull("n_items").alias("n_items"),
            reason.alias("reason"),
        )
    )


def build_purchase_quality_report(
    purchases: DataFrame, user_records: DataFrame, late_after_days: int = 1
) -> DataFrame:
    """Count total, duplicate, invalid and late-arriving purchase records, as ``metric, n`` rows."""
    checks = {
        "null_user": col("id").isNull(),
        "invalid_date": col("purchase_date").isNull(),
        "no_items": zeroifnull(array_size("item_ids")) == 0,
        "missing_payment": coalesce("payment_method", lit("")) == "",
        "late": datediff(col("received_at").cast("date"), "purchase_date")
        > late_after_days,
    }
    # Pre-aggregate by purchase, then by buyer, so high-volume accounts do not skew the join with users.
    per_purchase = purchases.groupBy("purchase_id", "id").agg(
        count("*").alias("rows"),
        (count("*") - 1).alias("repeated_rows"),
        *(count_if(condition).alias(name) for name, condition in checks.items()),
    )
    metric_cols = ["rows", "repeated_rows", *checks]
    per_buyer = per_purchase.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    known_users = user_records.select("id").distinct().withColumn("known", lit(True))
    unknown_user_rows = when(col("id").isNotNull() & col("known").isNull(), col("rows"))
    totals = per_buyer.join(known_users, "id", "left").agg(
        *(sum_or_zero(name).alias(name) for name in metric_cols),
        sum_or_zero(unknown_user_rows).alias("unknown_user"),
    )
    return totals.unpivot([], totals.columns, "metric", "n")


def audit_catalog(
    purchases: DataFrame, catalog: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Return one ``product_id, problem, n_entries, n_bought`` row per product and catalog quality issue."""
    entry_counts = (
        catalog.where(col("product_id").isNotNull())
        .join(taxonomy, col("category") == col("leaf"), "left")
        .groupBy("product_id")
        .agg(
            count("*").alias("n_entries"),
            count("price").alias("n_priced"),
            count("leaf").alias("n_mapped"),
        )
    )
    items = explode_items(purchases).select(col("item_id").alias("product_id")).dropna()
    products = entry_counts.join(
        count_rows(items, ["product_id"], "n_bought"), "product_id", "full"
    ).fillna(0)
    n_entries = col("n_entries")
    problems = array(
        when(n_entries == 0, "not_listed"),
        when(n_entries > 1, "listed_twice"),
        when(col("n_priced") < n_entries, "no_price"),
        when(col("n_mapped") < n_entries, "unmapped_category"),
    )
    return products.select(
        "product_id",
        explode(array_compact(problems)).alias("problem"),
        "n_entries",
        "n_bought",
    )


def find_price_mismatches(
    purchases: DataFrame, catalog: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return purchases whose reported average price differs from the catalog's by more than the relative ``tolerance``.

    A purchase is checked only if each of its items has exactly one catalog entry and that entry has a price.
    """
    reported = purchases.select("purchase_id", "average_price", "item_ids").distinct()
    reported = reported.withColumn("n_items", size("item_ids"))
    lines = explode_items(reported).join(
        catalog, col("item_id") == col("product_id"), "left"
    )
    is_comparable = (count("*") == col("n_items")) & (count("price") == col("n_items"))
    averages = lines.groupBy("purchase_id", "n_items", "average_price").agg(
        when(is_comparable, avg("price")).alias("catalog_average")
    )
    difference = F.abs(col("average_price") - col("catalog_average"))
    return averages.where(difference > tolerance * F.abs("catalog_average"))
