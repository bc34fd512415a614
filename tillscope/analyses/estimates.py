"""Approximate aggregations using mergeable sketches, to avoid shuffling every buyer or product."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
)

from tillscope.analyses.purchases import explode_items
from tillscope.functions.dates import month_start


def estimate_distinct_buyers(lines: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct buyers per main category and month. Rows with a null month cover all months.

    The monthly HyperLogLog sketches of ``2 ** precision`` registers are merged for the overall estimate.
    The standard error at the default precision is 0.8%.
    """
    valid_lines = lines.where(col("id").isNotNull() & col("purchase_date").isNotNull())
    monthly_sketches = valid_lines.groupBy(
        "main_category", month_start("purchase_date").alias("purchase_month")
    ).agg(count("*").alias("n_lines"), hll_sketch_agg("id", precision).alias("sketch"))
    group_cols = ["main_category", "purchase_month"]
    merged_sketches = monthly_sketches.groupingSets(
        [group_cols, ["main_category"]], *group_cols
    ).agg(F.sum("n_lines").alias("n_lines"), hll_union_agg("sketch").alias("sketch"))
    # Union each sketch with itself: its estimate depends on row order until it is merged with another full sketch.
    buyer_count = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return merged_sketches.select(*group_cols, "n_lines", buyer_count.alias("buyers"))


def estimate_best_sellers(
    purchases: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Estimate the products with at least ``min_share`` of all items sold, as ``product_id, n_bought, total_items``.

    Counts are accurate to within ``error`` times the total. Every product that reaches ``min_share`` is
    reported, and no product below ``min_share - error`` is.
    """
    if not 0 < error < min_share:
        raise ValueError("error must be above 0 and below min_share")
    # A frequent-items sketch with m counters is off by at most 3.5 / m of the total; size it for half the error.
    n_counters = math.ceil(7 / error)
    max_results = math.ceil(1 / (min_share - error))
    items = explode_items(purchases).where(col("item_id").isNotNull())
    sketch = items.agg(
        expr(
            f"approx_top_k(item_id, {max_results}, {max(n_counters, max_results)})"
        ).alias("top"),
        count("*").alias("total_items"),
    )
    estimates = sketch.select(
        inline("top").alias("product_id", "n_bought"), "total_items"
    )
    return estimates.where(
        col("n_bought") >= (min_share - error / 2) * col("total_items")
    )
