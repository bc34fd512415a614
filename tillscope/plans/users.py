"""Named queries on user records: data quality, cleaning, profiling and the high-value segment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillscope.analyses import history, quality, segments, users
from tillscope.defaults import HISTOGRAM_BINS, REPORTING_DATE
from tillscope.jobs.segment_history import run_segment_history
from tillscope.jobs.user_analysis import run_user_analysis
from tillscope.jobs.user_validation import run_user_validation
from tillscope.operators.histograms import compute_bin_edges, histogram
from tillscope.operators.quantiles import percentile_table
from tillscope.operators.statistics import describe_numeric_columns
from tillscope.plans.inputs import ShopTables, resolve_output_dir
from tillscope.sources.tables import USER_RECORDS
from tillscope.workspace import materialize

# First and last months of the segment backfill.
HISTORY_MONTHS = (date(2023, 1, 1), date(2024, 12, 1))


def user_analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full user analysis job and return a summary of its output."""
    output_path = resolve_output_dir(spark, output_dir)
    return run_user_analysis(
        spark, USER_RECORDS.path(data_dir), output_path, REPORTING_DATE
    ).summary()


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, outliers and invalid types in the raw user records, one row per check."""
    return quality.quality_report(ShopTables(spark, data_dir).user_records_as_found())


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality check results as one wide row, counting a missing activity flag as invalid."""
    return quality.build_quality_summary(
        ShopTables(spark, data_dir).user_records_as_found()
    )


def quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality check results and failure rates by month."""
    return quality.build_monthly_quality_report(
        ShopTables(spark, data_dir).user_records_as_found()
    )


def validate_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid user records with typed columns, quarantine the rest and return per-record validation results."""
    records = ShopTables(spark, data_dir).user_records_as_found()
    return run_user_validation(
        records, resolve_output_dir(spark, output_dir)
    ).verdicts()


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean age and income in every user record and add the purchase summary, province and account age."""
    return ShopTables(spark, data_dir).clean_users()


def extract_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price extracted from each record's raw text alongside the value parsed from its JSON."""
    return users.extract_average_price(ShopTables(spark, data_dir).user_records())


def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each user."""
    return ShopTables(spark, data_dir).current_users()


def describe_user_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of each numeric attribute in the cleaned records."""
    return describe_numeric_columns(
        ShopTables(spark, data_dir).clean_users(), users.NUMERIC_ATTRIBUTES
    )


def user_attribute_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between user attributes, across all records and within the high-value segment."""
    cleaned_users = ShopTables(spark, data_dir).clean_users()
    return segments.compute_attribute_correlations(
        cleaned_users, segments.compute_thresholds(cleaned_users)
    )


def user_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user count, median income and mean credit score by province and ten-year age band."""
    return users.aggregate_user_demographics(
        ShopTables(spark, data_dir).current_users()
    )


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each user's attributes with its effective date range (SCD Type 2)."""
    return history.build_user_history(
        ShopTables(spark, data_dir).user_records(), REPORTING_DATE
    )


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in age, income and credit score against their overall distributions."""
    return history.compute_attribute_drift(
        ShopTables(spark, data_dir).clean_users(), ["age", "income", "credit_score"]
    )


def high_value_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records in the top 20% for income, credit score and registration recency, using exact quantiles."""
    return ShopTables(spark, data_dir).high_value_users()


def high_value_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-value segment using approximate quantiles, which avoid shuffling the values."""
    return ShopTables(spark, data_dir).high_value_users(exact=False)


def approx_quantile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles of the three attributes that define the high-value segment."""
    candidates = segments.filter_candidates(ShopTables(spark, data_dir).clean_users())
    return percentile_table(candidates, segments.ATTRIBUTES, range(10, 100, 10))


def top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten provinces with the most members of the high-value segment."""
    return segments.top_provinces(ShopTables(spark, data_dir).high_value_users())


def segment_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of income, credit score and account age within the high-value segment."""
    segment = _segment_attributes(spark, data_dir)
    return histogram(
        segment, compute_bin_edges(segment, segments.ATTRIBUTES, HISTOGRAM_BINS)
    )


def segment_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of income and credit score within the high-value segment."""
    segment = _segment_attributes(spark, data_dir)
    return segments.compute_income_credit_density(
        segment, compute_bin_edges(segment, segments.ATTRIBUTES, HISTOGRAM_BINS)
    )


def segment_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute high-value thresholds and segment size separately for each province."""
    return segments.segment_by_province(ShopTables(spark, data_dir).clean_users())


def segment_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute high-value thresholds and segment size for cutoffs from the top 5% to the top 50%."""
    return segments.sweep_thresholds(ShopTables(spark, data_dir).clean_users())


def address_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and high-value users by region, city and district, including municipalities and autonomous regions."""
    cleaned_users = ShopTables(spark, data_dir).clean_users()
    return segments.rollup_by_address(
        cleaned_users, segments.compute_thresholds(cleaned_users)
    )


def segment_history_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill month-end high-value segment snapshots for 2023 and 2024, and report thresholds, size and turnover."""
    output_path = resolve_output_dir(spark, output_dir)
    return run_segment_history(
        spark, USER_RECORDS.path(data_dir), output_path, *HISTORY_MONTHS
    ).report


def _segment_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        ShopTables(spark, data_dir).high_value_users().select(*segments.ATTRIBUTES)
    )
