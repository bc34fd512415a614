"""User attribute history, point-in-time analyses and drift detection."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    greatest,
    lag,
    last,
    last_day,
    lead,
    lit,
    pmod,
    sequence,
    struct,
)

from tillscope.analyses.users import clean_users, get_latest_records
from tillscope.functions.dates import month_start, calendar_months_between, parse_date
from tillscope.functions.numbers import finite, sum_or_zero
from tillscope.operators.quantiles import count_cuts_exceeded, quantile_cuts
from tillscope.operators.ranking import count_rows

TRACKED_COLUMNS = ("age", "income", "credit_score", "province")


def build_user_history(records: DataFrame, as_of: date) -> DataFrame:
    """Build an SCD Type 2 history of cleaned user attributes, with ``valid_from`` and ``valid_to`` dates.

    ``valid_to`` is the date of the next change, or null for the current version. Unchanged and undated
    records are dropped. Records are deduplicated to one per user and day before the window, so the date
    range bounds the partition size even for heavily skewed accounts.
    """
    dated = records.withColumn("valid_from", parse_date(col("event_time"))).where(
        col("valid_from").isNotNull()
    )
    daily_records = clean_users(get_latest_records(dated, per=["valid_from"]), as_of)
    user_window = Window.partitionBy("id").orderBy("valid_from")
    attributes = struct(*TRACKED_COLUMNS)
    changes = daily_records.withColumn(
        "changed", ~attributes.eqNullSafe(lag(attributes).over(user_window))
    ).where("changed")
    return changes.select(
        "id",
        "valid_from",
        lead("valid_from").over(user_window).alias("valid_to"),
        *TRACKED_COLUMNS
    )


def build_month_end_snapshots(
    records: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Build a snapshot of each user at each month end, as ``as_of, id, income, credit_score, reg_days``.

    Each snapshot uses the latest record up to that date, however old; undated records are dropped. Records are
    deduplicated to one per user and month before the window, then forward-filled until the next version.
    """
    first_month_end = last_day(lit(first_month))
    last_month_end = last_day(lit(last_month))
    dated = records.withColumn("month_end", last_day(parse_date(col("event_time"))))
    eligible = dated.where(col("month_end") <= last_month_end).withColumn(
        "month_end", greatest("month_end", first_month_end)
    )
    versions = clean_users(get_latest_records(eligible, per=["month_end"]), last_month)
    next_version_date = lead("month_end").over(
        Window.partitionBy("id").orderBy("month_end")
    )
    version_spans = versions.withColumn(
        "n",
        calendar_months_between(
            col("month_end"), coalesce(next_version_date, add_months(last_month_end, 1))
        ),
    )
    as_of = last_day(add_months("month_end", col("later"))).alias("as_of")
    reg_days = (col("reg_days") + datediff(as_of, lit(last_month))).alias("reg_days")
    snapshots = version_spans.withColumn(
        "later", explode(sequence(lit(0), col("n") - 1))
    )
    return snapshots.select(as_of, "id", "income", "credit_score", reg_days)


def aggregate_sales_by_credit_band(
    lines: DataFrame, history: DataFrame, band_width: int = 50
) -> DataFrame:
    """Aggregate lines, buyers and spend by the buyer's credit score band as of the purchase date.

    Using the current score instead would attribute old purchases to a score reached later. The band is null
    where no score had been recorded yet. Lines without a buyer or a date are dropped.
    """
    daily_sales = (
        lines.where(col("id").isNotNull() & col("purchase_date").isNotNull())
        .groupBy("id", col("purchase_date").alias("day"))
        .agg(count("*").alias("n_lines"), F.sum("price").alias("spend"))
    )
    # Wrap the score in a struct so that a change to null still overrides the previous value in the forward fill.
    score_changes = history.select(
        "id", col("valid_from").alias("day"), struct("credit_score").alias("standing")
    )
    changes_first_window = Window.partitionBy("id").orderBy(
        "day", col("standing").isNull()
    )
    score = (
        last("standing", ignorenulls=True)
        .over(changes_first_window)["credit_score"]
        .cast("bigint")
    )
    return (
        daily_sales.unionByName(score_changes, allowMissingColumns=True)
        .withColumn("credit_band", score - pmod(score, lit(band_width)))
        .where(col("standing").isNull())
        .groupBy("credit_band")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count_distinct("id").alias("buyers"),
            sum_or_zero("spend").alias("spend"),
        )
    )


def compute_attribute_drift(
    users: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Measure monthly distribution drift in cleaned records, as ``record_month, column_name, n, drift``.

    Values are binned at the exact quantiles of all dated records. ``drift`` is the total variation distance
    between the monthly and overall distributions, from 0 to 1. It detects a source that starts sending valid
    but shifted values, such as monthly instead of yearly incomes, which row-level checks cannot catch.
    """
    month = month_start(parse_date(col("event_time"))).alias("record_month")
    values = users.select(month, *(finite(col(name)).alias(name) for name in columns))
    values = values.where(col("record_month").isNotNull())
    probabilities = [i / bins for i in range(1, bins)]
    cuts = quantile_cuts(values, columns, probabilities)
    binned = values.withColumns(
        {name: count_cuts_exceeded(name, cuts, probabilities) for name in columns}
    )
    unpivoted = binned.unpivot(
        "record_month", list(columns), "column_name", "bin"
    ).where(col("bin").isNotNull())
    counts = count_rows(unpivoted, ["record_month", "column_name", "bin"])

    def sum_counts(*partition_cols: str) -> Column:
        return F.sum("n").over(Window.partitionBy("column_name", *partition_cols))

    excess_share = greatest(
        col("n") / sum_counts("record_month") - sum_counts("bin") / sum_counts(), lit(0)
    )
    monthly_groups = counts.withColumn("excess", excess_share).groupBy(
        "record_month", "column_name"
    )
    return monthly_groups.agg(F.sum("n").alias("n"), F.sum("excess").alias("drift"))
