"""Monthly demand forecasting per main category, based on trend and seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillscope.functions.dates import month_start, calendar_months_between
from tillscope.operators.ranking import count_rows


def forecast_category_demand(
    lines: DataFrame, first_month: date, history_months: int, horizon: int = 3
) -> DataFrame:
    """Return ``main_category, purchase_month, actual, forecast`` for the ``horizon`` months after the history.

    The history covers ``history_months`` starting at ``first_month``. A linear trend passes through the mean of
    its last twelve months, with a slope given by the mean year-over-year change; seasonality biases neither
    estimate. The forecast is the trend times a seasonal index: the ratio of sales to trend in the same calendar
    month of earlier years.
    """
    if history_months < 1 or horizon < 1:
        raise ValueError("history_months and horizon must be at least 1")
    start = month_start(lit(first_month))
    t = col("t")
    category_window = Window.partitionBy("main_category")

    def mask_future(value: Column) -> Column:
        return when(t < history_months, value)

    sales = mask_future(col("actual"))
    in_last_year = t.between(history_months - 12, history_months - 1)
    level, midpoint = (
        avg(when(in_last_year, value)).over(category_window) for value in (sales, t)
    )
    slope = zeroifnull(avg("yearly_change").over(category_window)) / 12
    month_window = Window.partitionBy("main_category", t % 12)
    seasonality = try_divide(
        F.sum(sales).over(month_window),
        F.sum(mask_future(col("trend"))).over(month_window),
    )
    return (
        _count_monthly_lines(lines, start, history_months, history_months + horizon)
        .withColumn(
            "yearly_change", sales - lag(sales, 12).over(category_window.orderBy("t"))
        )
        .withColumn("trend", greatest(level + slope * (t - midpoint), lit(0)))
        .withColumn("forecast", col("trend") * coalesce(seasonality, lit(1)))
        .where(t >= history_months)
        .select(
            "main_category",
            add_months(start, t).alias("purchase_month"),
            "actual",
            "forecast",
        )
    )


def _count_monthly_lines(
    lines: DataFrame, start: Column, history_months: int, n_months: int
) -> DataFrame:
    """Count line items per category and month offset ``t`` from ``start``, zero-filling missing months.

    Only categories with sales in the history period are included.
    """
    counts = count_rows(
        lines,
        [
            "main_category",
            calendar_months_between(start, col("purchase_date")).alias("t"),
        ],
    )
    return (
        counts.where(col("t").between(0, n_months - 1))
        .groupBy("main_category")
        .agg(
            map_from_entries(collect_list(struct("t", "n"))).alias("sold"),
            F.min("t").alias("first_sale"),
        )
        .where(col("first_sale") < history_months)
        .withColumn("t", explode(sequence(lit(0), lit(n_months - 1))))
        .select("main_category", "t", zeroifnull(col("sold")[col("t")]).alias("actual"))
    )
