"""Buyer behavior analyses: category mix, profiles, RFM scores, retention and repurchase intervals.

Purchase lines can be heavily skewed toward one account, such as the shared walk-in account. Every analysis
here therefore aggregates per buyer before using the buyer as a join key or window partition key.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    lag,
    lit,
    row_number,
    stack,
    struct,
    when,
)

from tillscope.functions.dates import days_since, month_start, calendar_months_between
from tillscope.functions.labels import is_refund
from tillscope.functions.numbers import to_cents, sum_or_zero
from tillscope.operators.joins import repartition_by_row_count
from tillscope.operators.quantiles import count_cuts_exceeded, quantile_cuts
from tillscope.operators.ranking import count_rows, share_of_group, top_per_group
from tillscope.workspace import materialize, materialize_columns


def compute_segment_category_mix(lines: DataFrame, segment: DataFrame) -> DataFrame:
    """Aggregate lines, buyers and spend per main category for members and non-members of ``segment``."""
    members = segment.select("id").distinct().withColumn("member", lit(True))
    category_mix = (
        lines.groupBy("id", "main_category")
        .agg(count("*").alias("n_lines"), F.sum("price").alias("spend"))
        .join(members, "id", "left")
        .groupBy(col("member").isNotNull().alias("high_value"), "main_category")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count("id").alias("buyers"),
            sum_or_zero("spend").alias("spend"),
        )
    )
    return category_mix.withColumn(
        "line_share", share_of_group("n_lines", ["high_value"])
    )


def get_top_categories_by_province(
    lines: DataFrame, users: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` main categories by line count in each province. ``users`` must have one row per id."""
    counts = (
        count_rows(lines, ["id", "main_category"], "n_lines")
        .join(users.select("id", "province"), "id")
        .groupBy("province", "main_category")
        .agg(F.sum("n_lines").alias("n_lines"))
        .withColumn("share", share_of_group("n_lines", ["province"]))
    )
    top_categories = top_per_group(
        counts, ["province"], [desc("n_lines"), "main_category"], k
    )
    return top_categories.select(
        "province", "place", "main_category", "n_lines", "share"
    )


def count_lines_by_buyer_category(lines: DataFrame) -> DataFrame:
    """Return line counts as ``id, main_category, n_lines``, materialized for reuse across analyses."""
    return materialize_columns(count_rows(lines, ["id", "main_category"], "n_lines"))


def build_purchase_profiles(
    lines: DataFrame, category_counts: DataFrame | None = None
) -> DataFrame:
    """Build one row per buyer with totals, first and last dates, and the most frequent category and payment method.

    Optionally pass the result of :func:`count_lines_by_buyer_category` as ``category_counts``. The tasks that
    compute totals and distinct purchase counts then avoid keeping a group for each buyer and category.
    """
    # Every purchase has a line at position 0, so only those lines need to carry the purchase id through the shuffle.
    first_line_purchase_id = when(col("item_pos") == 0, col("purchase_id"))
    # Stack each line into a category row and a payment method row to avoid a second scan.
    dimensions = stack(
        lit(2),
        "main_category",
        lit(None),
        lit(None),
        lit(None),
        "payment_method",
        first_line_purchase_id,
    )
    stacked = lines.where(col("id").isNotNull()).select(
        "id",
        "price",
        "purchase_status",
        "purchase_date",
        dimensions.alias("category", "payment", "purchase_id"),
    )
    rows_to_aggregate = (
        stacked if category_counts is None else stacked.where(col("category").isNull())
    )
    subtotals = rows_to_aggregate.groupBy("id", "category", "payment").agg(
        count_distinct("purchase_id").alias("purchases"),
        count("*").alias("n_lines"),
        F.sum("price").alias("spend"),
        count_if(is_refund(col("purchase_status"))).alias("refunded_lines"),
        F.min("purchase_date").alias("first_date"),
        F.max("purchase_date").alias("last_date"),
    )
    if category_counts is not None:
        precomputed = category_counts.withColumnRenamed(
            "main_category", "category"
        ).dropna()
        # Merging the subtotals requires a sort. A buyer has about as many payment method rows as category rows.
        subtotals = repartition_by_row_count(
            subtotals.unionByName(precomputed, allowMissingColumns=True),
            ["id"],
            2 * category_counts.count(),
        )

    def sum_payment_rows(metric: str) -> Column:
        return sum_or_zero(when(col("category").isNull(), col(metric))).alias(metric)

    def get_most_frequent(column: str) -> Column:
        return F.min(when(col(column).isNotNull(), struct(-col("n_lines"), column)))[
            column
        ]

    return subtotals.groupBy("id").agg(
        *map(sum_payment_rows, ("purchases", "n_lines", "spend", "refunded_lines")),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        get_most_frequent("category").alias("top_category"),
        get_most_frequent("payment").alias("top_payment"),
    )


def compute_rfm_scores(lines: DataFrame, as_of: date, levels: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``levels`` on recency, frequency and monetary value up to ``as_of``.

    A score is 1 plus the number of quantile cut points that the metric strictly exceeds (recency is negated),
    so equal values score the same and buyers need not be sorted. Spend is in integer cents so that ties are exact.
    """
    buyers = materialize(
        lines.where(col("id").isNotNull() & (col("purchase_date") <= as_of))
        .groupBy("id")
        .agg(
            days_since(F.max("purchase_date"), as_of).alias("recency_days"),
            count_distinct("purchase_id").alias("purchases"),
            sum_or_zero(to_cents(col("price"))).alias("spend_cents"),
        )
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("purchases"),
        "m_score": col("spend_cents"),
    }
    probabilities = [i / levels for i in range(1, levels)]
    buyer_metrics = buyers.withColumns(metrics)
    cuts = quantile_cuts(buyer_metrics, list(metrics), probabilities)
    return buyer_metrics.withColumns(
        {name: 1 + count_cuts_exceeded(name, cuts, probabilities) for name in metrics}
    )


def compute_cohort_retention(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the share of each registration cohort that buys in each month. ``users`` must have one row per id."""
    registered = users.where(col("registered").isNotNull())
    cohorts = materialize(
        registered.select("id", month_start("registered").alias("cohort_month"))
    )
    active_months = purchases.select(
        "id", month_start("purchase_date").alias("month")
    ).distinct()
    cohort_activity = active_months.join(cohorts, "id").withColumn(
        "months_since", calendar_months_between(col("cohort_month"), col("month"))
    )
    return (
        count_rows(
            cohort_activity.where(col("months_since") >= 0),
            ["cohort_month", "months_since"],
            "buyers",
        )
        .join(count_rows(cohorts, ["cohort_month"], "cohort_size"), "cohort_month")
        .withColumn("retention", col("buyers") / col("cohort_size"))
        .select("cohort_month", "months_since", "cohort_size", "buyers", "retention")
    )


def compute_repurchase_intervals(lines: DataFrame) -> DataFrame:
    """Summarize the days between a buyer's consecutive purchase dates in each main category.

    The date range bounds both the window partition size and the distinct gap values held for exact percentiles.
    """
    purchase_days = (
        lines.select("id", "main_category", "purchase_date").dropna().distinct()
    )
    buyer_category_window = Window.partitionBy("id", "main_category").orderBy(
        "purchase_date"
    )
    gaps = purchase_days.select(
        "main_category",
        datediff(
            "purchase_date", lag("purchase_date").over(buyer_category_window)
        ).alias("days"),
        row_number().over(buyer_category_window).alias("visit"),
    ).where(col("visit") > 1)
    return gaps.groupBy("main_category").agg(
        count("*").alias("n_gaps"),
        count_if(col("visit") == 2).alias("repeat_buyers"),
        avg("days").alias("mean_days"),
        expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)")
        .cast("int")
        .alias("median_days"),
        expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY days)")
        .cast("int")
        .alias("p90_days"),
    )
