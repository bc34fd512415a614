"""A deduplicated sales ledger and its reconciliation with the raw lines.

Duplicate purchase records and duplicate catalog entries both multiply lines in the fact table. Each ledger row
stores both counts instead, so the raw totals can be recomputed from the ledger alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from tillscope import defaults
from tillscope.analyses.purchases import LINE_COLUMNS, build_purchase_lines_outer
from tillscope.functions.dates import month_start
from tillscope.functions.numbers import sum_or_zero
from tillscope.operators.joins import prepare_lookup_table
from tillscope.operators.ranking import count_rows


def build_sales_ledger(
    purchases: DataFrame, products: DataFrame, draw_labels: bool = False
) -> DataFrame:
    """Build one line per purchase and item position, with ``copies`` counting the occurrences of its record.

    ``n_entries`` and ``entries_price`` hold the count and total price of the product's catalog entries. The line
    uses the entry with the lowest price, breaking ties by category, with nulls last.
    """
    sort_key = struct(
        isnull("price"), "price", isnull("category"), "category", "main_category"
    )
    entry_stats = products.groupBy("product_id").agg(
        F.min(sort_key).alias("best"),
        count("*").alias("n_entries"),
        F.sum("price").alias("entries_price"),
    )
    deduped_products = entry_stats.select(
        "*", "best.category", "best.price", "best.main_category"
    ).drop("best")
    dedup_cols = [
        column for column in purchases.columns if column in (*LINE_COLUMNS, "item_ids")
    ]
    deduped_purchases = count_rows(purchases, dedup_cols, "copies")
    outer_lines = build_purchase_lines_outer(
        deduped_purchases,
        prepare_lookup_table(deduped_products),
        draw_labels,
        keep=["copies", "n_entries", "entries_price"],
    )
    return (
        outer_lines.where(col("item_pos").isNotNull())
        .drop("n_items")
        .fillna(0, ["n_entries"])
    )


def reconcile_monthly_sales(ledger: DataFrame) -> DataFrame:
    """Reconcile each month's raw spend to its net spend after deduplication and full refunds.

    ``distinct_spend`` excludes duplicate records, and ``gross_spend`` also excludes duplicate catalog entries.
    Partially refunded purchases stay in ``net_spend``, since the records do not say which items were refunded.
    """
    status = col("purchase_status")

    def sum_spend_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("price")))

    return ledger.groupBy(month_start("purchase_date").alias("purchase_month")).agg(
        F.sum(col("copies") * greatest("n_entries", lit(1))).alias("raw_lines"),
        sum_or_zero(col("copies") * col("entries_price")).alias("raw_spend"),
        sum_or_zero("entries_price").alias("distinct_spend"),
        count("*").alias("ledger_lines"),
        count_if(isnull("price")).alias("unpriced_lines"),
        sum_or_zero("price").alias("gross_spend"),
        sum_spend_if(status == defaults.REFUNDED).alias("refunded_spend"),
        sum_spend_if(~status.eqNullSafe(defaults.REFUNDED)).alias("net_spend"),
        sum_spend_if(status == defaults.PARTLY_REFUNDED).alias("partly_refunded_spend"),
    )
