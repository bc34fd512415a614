"""Named queries that stream all available data from the raw tables and return the output table.

Rerunning a query with the same ``output_dir`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from tillscope.analyses.associations import mine_rules
from tillscope.defaults import REFUND_RULES, REPORTING_DATE
from tillscope.plans.inputs import ShopTables, resolve_output_dir
from tillscope.sources.json_files import stringify_arrays
from tillscope.streaming import purchases, users


def stream_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the data quality report from incoming user records."""
    records = ShopTables(spark, data_dir, streaming=True).user_records()
    return users.quality_report(
        records, resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_current_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest row per user from incoming records."""
    records = ShopTables(spark, data_dir, streaming=True).user_records()
    return users.current_users(
        records, resolve_output_dir(spark, output_dir), REPORTING_DATE
    ).catch_up()


def stream_high_value_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter incoming user records by high-value thresholds fixed on the first run."""
    records = ShopTables(spark, data_dir, streaming=True).user_records()
    historical_records = ShopTables(spark, data_dir).user_records()
    return users.high_value_users(
        records,
        historical_records,
        resolve_output_dir(spark, output_dir),
        REPORTING_DATE,
    ).catch_up()


def stream_purchase_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming purchase lines to the fact table."""
    lines = ShopTables(spark, data_dir, streaming=True).lines()
    return purchases.purchase_lines(
        lines, resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_distinct_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming purchase records by ``purchase_id``."""
    records = (
        ShopTables(spark, data_dir, streaming=True)
        .purchase_records()
        .drop("received_at")
    )
    return purchases.distinct_purchases(
        records, resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_daily_category_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily sales per main category, updating past dates for late-arriving purchases."""
    lines = ShopTables(spark, data_dir, streaming=True).lines()
    return purchases.daily_category_sales(
        lines, resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_high_value_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running counts by payment method for items priced above 5000."""
    lines = ShopTables(spark, data_dir, streaming=True).catalog_lines()
    return purchases.high_value_payments(
        lines, resolve_output_dir(spark, output_dir)
    ).catch_up()


def stream_refund_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mine refund association rules from incrementally updated baskets, without rescanning old purchases."""
    lines = ShopTables(spark, data_dir, streaming=True).lines()
    baskets = purchases.refund_baskets(
        lines, resolve_output_dir(spark, output_dir)
    ).catch_up()
    return stringify_arrays(mine_rules(baskets, REFUND_RULES))
