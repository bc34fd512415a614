"""Sales, payment and refund reports over the fact table.

Spend is the sum of the non-null prices; refunds are not deducted.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    greatest,
    grouping_id,
    lag,
    least,
    lit,
    map_from_arrays,
    month,
    spark_partition_id,
    unix_date,
    when,
    year,
)

from tillscope import defaults
from tillscope.analyses.purchases import explode_items, join_products
from tillscope.functions.dates import calendar_period, month_start
from tillscope.functions.labels import is_refund
from tillscope.functions.numbers import to_cents, sum_or_zero
from tillscope.operators.joins import repartition_by_row_count
from tillscope.operators.ordered import with_running_total
from tillscope.operators.ranking import count_rows, share_of_group, top_per_group
from tillscope.workspace import materialize_columns


def high_value_payments(
    lines: DataFrame, min_price: float = defaults.HIGH_VALUE_PRICE_THRESHOLD
) -> DataFrame:
    """Count lines priced strictly above ``min_price`` per non-null payment method. Supports streaming input."""
    high_value_lines = lines.where(
        (col("price") > min_price) & col("payment_method").isNotNull()
    )
    return count_rows(high_value_lines, ["payment_method"])


def compute_payment_mix_by_price_band(
    lines: DataFrame, band_width: float = 1000, n_bands: int = 6
) -> DataFrame:
    """Compute payment method shares per price band. Upper bounds are inclusive; the last band is unbounded."""
    clamped_band = least(greatest(col("price") / band_width, lit(1)), lit(n_bands))
    valid_lines = lines.where(
        col("price").isNotNull() & col("payment_method").isNotNull()
    )
    counts = count_rows(
        valid_lines,
        [ceil(clamped_band).cast("int").alias("price_band"), "payment_method"],
    )
    return counts.withColumn("share", share_of_group("n", ["price_band"]))


def seasonality(lines: DataFrame, grain: str = "quarter") -> DataFrame:
    """Count lines per main category and ``quarter``, ``month`` or ``weekday`` (null if undated) across all years."""
    return count_rows(
        lines,
        [calendar_period(col("purchase_date"), grain).alias(grain), "main_category"],
    )


def compute_calendar_seasonality(
    lines: DataFrame, grains: Sequence[str] = ("month", "weekday")
) -> DataFrame:
    """Compute seasonality at several grains in one scan, with each period's share of its main category."""
    periods = map_from_arrays(
        lit(list(grains)),
        array(*(calendar_period(col("purchase_date"), grain) for grain in grains)),
    )
    counts = (
        count_rows(lines, ["purchase_date", "main_category"])
        .select(explode(periods).alias("grain", "period"), "main_category", "n")
        .groupBy("grain", "period", "main_category")
        .agg(F.sum("n").alias("n"))
    )
    return counts.withColumn("share", share_of_group("n", ["grain", "main_category"]))


def aggregate_daily_category_sales(lines: DataFrame) -> DataFrame:
    """Aggregate lines, spend and refunded lines per day and main category. Supports streaming input."""
    refund_count = count_if(is_refund(col("purchase_status"))).alias("refunded_lines")
    return lines.groupBy("purchase_date", "main_category").agg(
        _count_lines(), _sum_spend(), refund_count
    )


def compute_monthly_category_trend(lines: DataFrame) -> DataFrame:
    """Compute monthly sales per main category, with month-over-month and year-over-year line count ratios."""
    monthly_groups = _drop_null_dates(lines).groupBy(
        month_start("purchase_date").alias("purchase_month"), "main_category"
    )
    month_window = Window.partitionBy("main_category").orderBy(
        year("purchase_month") * 12 + month("purchase_month")
    )

    def compute_ratio(months_back: int) -> Column:
        return col("n_lines") / F.sum("n_lines").over(
            month_window.rangeBetween(-months_back, -months_back)
        )

    return monthly_groups.agg(_count_lines(), _sum_spend()).withColumns(
        {"month_ratio": compute_ratio(1), "year_ratio": compute_ratio(12)}
    )


def detect_daily_sales_spikes(
    lines: DataFrame, baseline_days: int = 28, factor: float = 2
) -> DataFrame:
    """Find days when a main category's line count exceeds ``factor`` times its trailing mean over days with sales."""
    daily_counts = count_rows(
        _drop_null_dates(lines), ["main_category", "purchase_date"], "n_lines"
    )
    trailing_window = (
        Window.partitionBy("main_category")
        .orderBy(unix_date("purchase_date"))
        .rangeBetween(-baseline_days, -1)
    )
    with_baseline = daily_counts.withColumn(
        "baseline", avg("n_lines").over(trailing_window)
    )
    return with_baseline.where(col("n_lines") > factor * col("baseline"))


def compute_refund_rates(lines: DataFrame) -> DataFrame:
    """Compute refund rates at four levels: by main ``category``, by ``payment`` method, by ``both`` and in ``total``."""
    status = col("purchase_status")
    group_cols = ["main_category", "payment_method"]
    # Pre-aggregate at the finest grain, since a cube over the raw lines would expand each into four rows.
    base_counts = lines.groupBy(*group_cols).agg(
        _count_lines(),
        count_if(status == defaults.REFUNDED).alias("full_refunds"),
        count_if(status == defaults.PARTLY_REFUNDED).alias("partial_refunds"),
    )
    count_cols = ["n_lines", "full_refunds", "partial_refunds"]
    level = _grouping_level(["both", "category", "payment", "total"], grouping_id())
    totals = base_counts.cube(*group_cols).agg(
        level, *(F.sum(name).alias(name) for name in count_cols)
    )
    rate = (col("full_refunds") + col("partial_refunds")) / col("n_lines")
    return totals.select("level", *group_cols, *count_cols, rate.alias("refund_rate"))


def rollup_category_sales(lines: DataFrame) -> DataFrame:
    """Roll up lines, buyers, products and spend per ``leaf`` category, per ``main`` category and in ``total``."""
    category_cols = ["main_category", "category"]
    materialized = materialize_columns(
        lines.select(
            *category_cols,
            "id",
            "item_id",
            "price",
            spark_partition_id().alias("split"),
        )
    )
    n_lines = materialized.count()
    # Leaf and buyer pairs are nearly unique per line, so map-side aggregation would hold a whole input partition
    # in memory. The partition id stays in the key as a salt to spread a skewed buyer over many tasks.
    dedup_cols = [*category_cols, "id", "split"]
    buyer_categories = repartition_by_row_count(
        materialized.select(dedup_cols), dedup_cols, n_lines
    ).distinct()
    product_sales = materialized.groupBy(*category_cols, "item_id").agg(
        _count_lines(), _sum_spend()
    )
    # Distinct counts under a rollup would expand each line into nine rows. Instead, count each buyer and product
    # under its first leaf in a group, so that the counts are additive and only the leaves are rolled up.
    buyer_counts = _count_first_occurrences(
        repartition_by_row_count(buyer_categories, ["id"], n_lines), "id", category_cols
    )
    product_counts = _count_first_occurrences(
        product_sales, "item_id", category_cols, "n_lines", "spend"
    )
    rollup_level = bit_count(grouping_id())

    def get_distinct_count(id_col: str) -> Column:
        return get(
            array(*(F.sum(f"{id_col}_{depth}") for depth in (2, 1, 0))), rollup_level
        )

    groups = buyer_counts.unionByName(product_counts, allowMissingColumns=True).rollup(
        *category_cols
    )
    return groups.agg(
        _grouping_level(["leaf", "main", "total"], rollup_level),
        F.sum("n_lines").alias("n_lines"),
        get_distinct_count("id").alias("buyers"),
        get_distinct_count("item_id").alias("products"),
        F.sum("spend").alias("spend"),
    ).select("level", *category_cols, "n_lines", "buyers", "products", "spend")


def top_products_per_category(
    purchases: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by line count in each main category, breaking ties by lowest id.

    Items are aggregated before the join with ``products``, so best sellers do not skew it.
    """
    valid_items = explode_items(purchases).where(col("item_id").isNotNull())
    enriched_counts = join_products(
        valid_items.groupBy("item_id").agg(_count_lines(), _count_distinct_buyers()),
        products,
    )
    product_sales = enriched_counts.groupBy("main_category", "item_id", "buyers").agg(
        F.sum("n_lines").alias("n_lines"),
        sum_or_zero(col("n_lines") * col("price")).alias("spend"),
    )
    top_products = top_per_group(
        product_sales, ["main_category"], [desc("n_lines"), "item_id"], k
    )
    return top_products.select(
        "main_category", "place", "item_id", "n_lines", "buyers", "spend"
    )


def product_abc_classes(
    purchases: DataFrame,
    catalog: DataFrame,
    a_share: float = 0.8,
    b_share: float = 0.95,
) -> DataFrame:
    """Rank products with positive spend and assign ABC classes by cumulative share of total spend.

    Class A is the smallest set of top products that reaches ``a_share`` of spend, B extends that to ``b_share``,
    and C is the long tail. Spend is in integer cents so that ties are exact; they are broken by lowest id.
    """
    product_counts = count_rows(
        explode_items(purchases), [col("item_id").alias("product_id")]
    )
    spend = F.sum(col("n") * to_cents(col("price"))).alias("spend_cents")
    product_spend = (
        product_counts.join(catalog, "product_id").groupBy("product_id").agg(spend)
    )
    positive_spend = product_spend.where(col("spend_cents") > 0).withColumn(
        "descending", -col("spend_cents")
    )
    ranked = with_running_total(
        positive_spend, [], ["descending", "product_id"], col("spend_cents")
    )
    preceding_share = (col("running") - col("spend_cents")) / col("total")
    return ranked.select(
        "product_id",
        "spend_cents",
        (col("running") / col("total")).alias("running_share"),
        when(preceding_share < a_share, "A")
        .when(preceding_share < b_share, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def _count_first_occurrences(
    df: DataFrame, id_col: str, group_cols: Sequence[str], *sum_cols: str
) -> DataFrame:
    """Group by ``group_cols``, summing ``sum_cols`` and adding a count ``<id_col>_<depth>`` for every depth from 0.

    Among groups that share the first ``depth`` columns, each non-null id counts only in its first in sort order.
    """
    id_window = Window.partitionBy(id_col).orderBy(*group_cols)
    prefixes = {
        f"{id_col}_{depth}": [id_col, *group_cols[:depth]]
        for depth in range(len(group_cols) + 1)
    }
    first_flags = {
        name: col(id_col).isNotNull()
        & ~reduce(
            and_, (lag(key).over(id_window).eqNullSafe(col(key)) for key in prefix)
        )
        for name, prefix in prefixes.items()
    }
    aggregations = [
        *(count_if(name).alias(name) for name in first_flags),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    return df.withColumns(first_flags).groupBy(*group_cols).agg(*aggregations)


def _drop_null_dates(lines: DataFrame) -> DataFrame:
    return lines.where(col("purchase_date").isNotNull())


def _count_lines() -> Column:
    return count("*").alias("n_lines")


def _count_distinct_buyers() -> Column:
    return count_distinct("id").alias("buyers")


def _sum_spend() -> Column:
    return sum_or_zero("price").alias("spend")


def _grouping_level(names: list[str], index: Column) -> Column:
    return get(lit(names), index.cast("int")).alias("level")
