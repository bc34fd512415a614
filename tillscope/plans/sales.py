"""Named queries on sales, payments, refunds and buyers."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.analyses import buyers, estimates, history, sales
from tillscope.defaults import REPORTING_DATE
from tillscope.jobs.customer_table import run_customer_table
from tillscope.jobs.net_sales import run_net_sales
from tillscope.jobs.purchase_analysis import sort_seasonal_counts, sort_payment_counts
from tillscope.operators.quantiles import percentile_table
from tillscope.plans.inputs import ShopTables, resolve_output_dir, write_and_read_json
from tillscope.sources.tables import USER_RECORDS


def net_sales_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated ledger of purchase lines and reconcile monthly raw spend with net sales."""
    return run_net_sales(
        spark,
        ShopTables(spark, data_dir).purchase_files(),
        resolve_output_dir(spark, output_dir),
    ).reconciliation


def customer_table_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per customer with their attributes, segment, purchase behaviour and top recommendation."""
    purchase_files = ShopTables(spark, data_dir).purchase_files()
    output_path = resolve_output_dir(spark, output_dir)
    return run_customer_table(
        spark, USER_RECORDS.path(data_dir), purchase_files, output_path, REPORTING_DATE
    )


def high_value_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count items priced above 5000 by payment method and write the result as JSON Lines."""
    return write_and_read_json(
        sort_payment_counts(
            sales.high_value_payments(ShopTables(spark, data_dir).catalog_lines())
        ),
        output_dir,
    )


def payment_mix_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's share of items per price band."""
    return sales.compute_payment_mix_by_price_band(
        ShopTables(spark, data_dir).catalog_lines()
    )


def seasonality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count purchased items by calendar quarter and main category and write the result as JSON Lines."""
    return write_and_read_json(
        sort_seasonal_counts(sales.seasonality(ShopTables(spark, data_dir).lines())),
        output_dir,
    )


def calendar_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each main category's item distribution by month of year and day of week."""
    return sales.compute_calendar_seasonality(ShopTables(spark, data_dir).lines())


def monthly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales per main category with month-over-month and year-over-year comparisons."""
    return sales.compute_monthly_category_trend(ShopTables(spark, data_dir).lines())


def daily_sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a main category's sales exceed twice its mean over the preceding four weeks."""
    return sales.detect_daily_sales_spikes(ShopTables(spark, data_dir).lines())


def refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refund rates by main category and payment method, with subtotals and a grand total."""
    return sales.compute_refund_rates(ShopTables(spark, data_dir).lines())


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines, buyers, products and spend at every level of the category hierarchy."""
    return sales.rollup_category_sales(ShopTables(spark, data_dir).lines())


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each main category."""
    tables = ShopTables(spark, data_dir)
    return sales.top_products_per_category(tables.purchases(), tables.products())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative spend: the top 80%, the next 15% and the remainder."""
    tables = ShopTables(spark, data_dir)
    return sales.product_abc_classes(tables.purchases(), tables.catalog())


def sales_by_credit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the buyer's credit score band as of the purchase date."""
    tables = ShopTables(spark, data_dir)
    return history.aggregate_sales_by_credit_band(
        tables.catalog_lines(),
        history.build_user_history(tables.user_records(), REPORTING_DATE),
    )


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the category mix of high-value users with that of all other users."""
    tables = ShopTables(spark, data_dir)
    return buyers.compute_segment_category_mix(
        tables.lines(), tables.high_value_users()
    )


def province_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most purchased main categories per province."""
    tables = ShopTables(spark, data_dir)
    return buyers.get_top_categories_by_province(tables.lines(), tables.current_users())


def user_purchase_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise purchase behaviour in one row per buyer."""
    return buyers.build_purchase_profiles(ShopTables(spark, data_dir).lines())


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return buyers.compute_rfm_scores(
        ShopTables(spark, data_dir).catalog_lines(), REPORTING_DATE
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that purchases in each month from sign-up onward."""
    tables = ShopTables(spark, data_dir)
    return buyers.compute_cohort_retention(tables.purchases(), tables.current_users())


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repurchase intervals in days for each main category."""
    return buyers.compute_repurchase_intervals(ShopTables(spark, data_dir).lines())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of purchased item prices per main category."""
    lines = ShopTables(spark, data_dir).lines()
    return percentile_table(lines, ["price"], [20, 50, 80, 95], ["main_category"]).drop(
        "column_name"
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct buyer counts per main category."""
    return estimates.estimate_distinct_buyers(ShopTables(spark, data_dir).lines())


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that each account for at least 0.5% of purchased items, with estimated counts."""
    return estimates.estimate_best_sellers(ShopTables(spark, data_dir).purchases())
